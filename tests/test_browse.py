"""Test window rankings, name search, duplicate names and contemporary counts on edge cases."""

import random
from collections import Counter

from spanline.analytics import browse
from spanline.params import BuildParams
from tests.support import row_multiset, collect_by_key, create_df


def generate_spans():
    rng = random.Random(3)
    start_years = [rng.randrange(2000, 2012) for _ in range(60)]
    return [
        (
            i,
            f"b{i}",
            y0,
            y0 + rng.choice([0, 0, 1, 4]),
            rng.randrange(3),
            rng.choice("gh"),
        )
        for i, y0 in enumerate(start_years)
    ]


SPANS = generate_spans()
SPAN_SCHEMA = (
    "i long, mbid string, y0 short, y1 short, n_albums short, genre_mbid string"
)


def test_top_bands_per_window_match_reference(spark):
    expected = []
    for y_from in range(1990, 2014):
        active_bands = sorted(
            (-n, i) for i, _, y0, y1, n, _ in SPANS if y0 <= y_from + 2 and y1 >= y_from
        )
        n_hidden = max(len(active_bands) - 2, 0)
        expected += [
            (y_from, rank, i, n_hidden)
            for rank, (_, i) in enumerate(active_bands[:2], 1)
        ]
    params = BuildParams(min_year=1990, dump_year=2015)
    top_bands_df = browse.rank_top_bands_by_window(
        create_df(spark, SPAN_SCHEMA, SPANS), params, width=3, n_shown=2
    )
    assert row_multiset(top_bands_df, "y_from", "rank", "i", "n_hidden") == Counter(
        expected
    )


def test_contemporary_counts_match_pairwise_comparison(spark, as_if_large):
    expected = []
    for i, _, y0, y1, _, genre in SPANS:
        other_spans = [(start, end, g) for j, _, start, end, _, g in SPANS if j != i]
        contemporary_genres = [
            g for start, end, g in other_spans if end >= y0 and start <= y1
        ]
        n_before = sum(end < y0 for _, end, _ in other_spans)
        n_after = sum(s > y1 for s, _, _ in other_spans)
        expected.append(
            (
                i,
                n_before,
                len(contemporary_genres),
                n_after,
                contemporary_genres.count(genre),
            )
        )
    assert row_multiset(
        browse.count_contemporaries(create_df(spark, SPAN_SCHEMA, SPANS))
    ) == Counter(expected)


def test_search_matches_literal_substrings_anywhere_in_name(spark, as_if_large):
    names = [
        "Rúbo rubo",
        "x" * 3000 + "RU\u0301BO",
        "a%b",
        "Bøla",
        "two\nlines 🎸",
        "",
        None,
    ]
    terms = [" rubo ", "%", ".*", "bola", "o\nl", "🎸", "  ", None, "\u0301", "ru"]
    matches_df = browse.search_names(
        create_df(spark, "i long, name string", enumerate(names)),
        create_df(spark, "search_terms", enumerate(terms)),
    )
    expected = [(0, 0), (0, 1), (1, 2), (4, 4), (5, 4), (9, 0), (9, 1)]
    assert row_multiset(matches_df, "term_id", "i") == Counter(expected)


def test_duplicate_names_require_exact_match_and_ignore_nulls(spark):
    names = ["a", "a", "A", "a ", "é", "e\u0301", "", "", "", None, None]
    duplicates_df = browse.find_duplicate_names(
        create_df(spark, "i long, name string", enumerate(names))
    )
    assert collect_by_key(duplicates_df, "i", "n_same_name") == {
        0: 2,
        1: 2,
        6: 3,
        7: 3,
        8: 3,
    }
