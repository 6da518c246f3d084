"""Test that lane assignment avoids overlapping bars and uses the minimum number of lanes."""

import random
from collections import Counter

from spanline.analytics import lanes
from spanline.queries import browse, tables
from tests.support import row_multiset, create_df, run_sql


def check_layout_and_count_bars(rows):
    """Assert the layout is minimal with no overlaps, and return bar counts by (view, year)."""
    occupancy = Counter(
        (r.genre_mbid, y, r.lane) for r in rows for y in range(r.y0, r.y1 + 1)
    )
    bar_counts = Counter(key[:2] for key in occupancy)
    peak = Counter()
    for (view, _), n in bar_counts.items():
        peak[view] = max(peak[view], n)
    assert set(occupancy.values()) == {1}
    assert all(0 <= r.lane < r.n_lanes == peak[r.genre_mbid] for r in rows)
    return bar_counts


def test_dense_intervals_get_valid_lanes_regardless_of_row_order(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(lanes, "_BARS_PER_RUN", 7)
    rng = random.Random(4)
    starts = [rng.randrange(12) for _ in range(1_500)]
    rows = [
        (rng.choice([None, "g"]), i, y, y + rng.randrange(4))
        for i, y in enumerate(starts)
    ]
    bars = create_df(spark, "genre_mbid string, i long, y0 short, y1 short", rows)
    assignments = lanes.assign_lanes(bars).collect()
    assert Counter(row[:4] for row in assignments) == Counter(rows)
    check_layout_and_count_bars(assignments)
    assert row_multiset(lanes.assign_lanes(bars.repartition(3))) == Counter(
        map(tuple, assignments)
    )


def test_genre_view_bar_counts_match_density_on_stored_tables(spark, data_dir):
    bar_counts = check_layout_and_count_bars(
        browse.timeline_lanes(spark, data_dir).collect()
    )
    density = run_sql(data_dir, tables.GENRE_DENSITY_SQL).to_pylist()
    expected = {(row["genre_mbid"], row["year"]): row["present"] for row in density}
    assert {key: n for key, n in bar_counts.items() if key[0] is not None} == expected
