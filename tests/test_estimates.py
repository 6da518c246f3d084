"""Test predictions against held-out labels and approximations against exact counts."""

from spanline.analytics import estimates
from spanline.analytics.coverage import (
    estimate_density_completeness,
    find_density_cutoff_year,
)
from spanline.params import BuildParams
from spanline.queries import learned, profile
from spanline.queries.shared_sql import with_build_ctes
from tests.support import (
    artist,
    row_multiset,
    make_build,
    collect_by_key,
    release,
    run_sql,
)


def test_genre_predictions_beat_majority_class_baseline(spark, data_dir):
    report = learned.genre_suggestion_accuracy(spark, data_dir).first()
    assert report.n_test >= 300
    assert report.accuracy >= 1.3 * report.baseline_accuracy > 0


def test_held_out_genres_do_not_leak_into_training(spark):
    # IDs ending in 0 are held out. If leaked, their labels would outnumber the training labels.
    artists = [
        artist(f"north{k}f", genres=["folk"], begin_area="North") for k in range(3)
    ]
    artists += [
        artist(f"south{k}f", genres=["punk"], begin_area="South") for k in range(4)
    ]
    artists += [
        artist(f"held{k}0", genres=["secret"], begin_area="North") for k in range(9)
    ]
    artists += [artist("new", begin_area="North"), artist("blank")]
    build = make_build(spark, artists)
    predictions = estimates.predict_top_genre(
        build.profiles, build.releases, build.params
    )
    assert collect_by_key(
        predictions, "mbid", "role", "actual_genre", "suggested_genre"
    ) == {
        **{f"held{k}0": ("test", "secret", "folk") for k in range(9)},
        "new": ("untagged", None, "folk"),
        "blank": ("untagged", None, "punk"),
    }


def test_empty_training_set_yields_no_genre_prediction_or_year_offset(spark):
    build = make_build(
        spark,
        [artist("a0", "1990", genres=["g"]), artist("b")],
        [release("r", "1995", "a0"), release("s", "1850", "b")],
    )
    predictions = estimates.predict_top_genre(
        build.profiles, build.releases, build.params
    )
    assert row_multiset(predictions, "suggested_genre", "confidence") == {
        (None, None): 2
    }
    estimated = estimates.estimate_formation_year(
        build.profiles, build.releases, build.params
    )
    assert collect_by_key(estimated, "mbid", "role", "y0_estimate") == {
        "a0": ("test", 1995),
        "b": ("inferred", 1850),
    }


def test_formation_year_estimates_beat_first_album_baseline(spark, data_dir):
    report = learned.formation_year_error(spark, data_dir).first()
    assert report.n_test >= 100
    assert report.rmse <= 0.95 * report.baseline_rmse


def test_held_out_years_do_not_leak_into_training(spark):
    begin_years = {
        "af": "1987",
        "bf": "1987",
        "cf": "1987",
        "held0": "1900",
        "new": None,
    }
    build = make_build(
        spark,
        [artist(mbid, begin) for mbid, begin in begin_years.items()],
        [release(mbid, "1990", mbid) for mbid in begin_years],
    )
    estimated = estimates.estimate_formation_year(
        build.lazy_profiles, build.releases, build.params
    )
    assert collect_by_key(estimated, "mbid", "y0_estimate") == {
        "held0": 1987,
        "new": 1987,
    }


def test_musician_estimates_are_close_to_exact_counts(spark, data_dir):
    query = with_build_ctes("""
        SELECT genre_mbid, y0 // 10 * 10 AS decade, count(DISTINCT person_mbid) AS n
        FROM bands JOIN band_genres USING (mbid) JOIN members ON band_mbid = mbid
        WHERE y0 IS NOT NULL GROUP BY CUBE (genre_mbid, decade)""")
    exact = {
        (r["genre_mbid"], r["decade"]): r["n"]
        for r in run_sql(data_dir, query).to_pylist()
    }
    rows = profile.approx_musicians_per_genre(spark, data_dir).collect()
    estimated = {(genre, decade): n for genre, decade, n in rows}
    assert estimated.keys() == exact.keys()
    assert all(abs(estimated[key] - n) <= max(0.05 * n, 2) for key, n in exact.items())


def cutoff_with_recent_groups(spark, n_tagged, n_untagged):
    """Return (cutoff_year, n_years_cut) for synthetic groups that are each active for one year.

    Each year in 2000-2004 has ten tagged groups; each year in 2005-2008 has the given counts.
    """
    per_year = {
        y: (10, 0) if y <= 2004 else (n_tagged, n_untagged) for y in range(2000, 2009)
    }
    artists = [
        artist(f"{year}-{k}", str(year), str(year), genres=["g"] if k < tagged else [])
        for year, (tagged, untagged) in per_year.items()
        for k in range(tagged + untagged)
    ]
    build = make_build(spark, artists, params=BuildParams(dump_year=2008))
    completeness = estimate_density_completeness(
        build.bands, build.density, build.params
    )
    row = find_density_cutoff_year(completeness).first()
    return row.cutoff_year, row.n_years_cut


def test_cutoff_distinguishes_missing_tags_from_real_decline(spark):
    assert cutoff_with_recent_groups(spark, n_tagged=3, n_untagged=7) == (2004, 4)
    assert cutoff_with_recent_groups(spark, n_tagged=3, n_untagged=0) == (2008, 0)
