"""Test that Bloom filtering before an exact operation reduces cost without changing results."""

import pytest

from spanline.operators import screening
from spanline.params import BAND_TYPES
from spanline.storage import key_filter
from spanline.storage.key_filter import KeyBloomFilter
from spanline.storage.scratch import stage
from tests.support import artist, create_df
from tests.test_screening import RAW_ARTISTS


@pytest.mark.parametrize(("max_words", "most_passed"), [(10**6, 1_300), (1, 10_000)])
def test_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_passed
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    df = spark.range(10_000)
    bloom_filter = KeyBloomFilter.of(df.where("id % 10 = 0"), ["id"])
    passed_ids = [row.id for row in bloom_filter.passed(df, ["id"]).collect()]
    rejected_ids = [row.id for row in bloom_filter.ruled_out(df, ["id"]).collect()]
    assert sorted(passed_ids + rejected_ids) == list(range(10_000))
    assert all(k % 10 for k in rejected_ids) and len(passed_ids) <= most_passed


def test_screening_large_table_stages_only_candidate_duplicates(
    spark, monkeypatch, as_if_large
):
    unique_artists = [artist(f"band{k}") for k in range(500)]
    raw = stage(create_df(spark, "raw_artists", RAW_ARTISTS + unique_artists), "raw")
    n_staged = []
    monkeypatch.setattr(
        screening,
        "stage",
        lambda df, name: n_staged.append(df.count()) or stage(df, name),
    )
    screened = screening.screen_and_materialize(raw, BAND_TYPES)
    assert sorted(screened.collect()) == sorted(
        screening.screen_records(raw, BAND_TYPES).collect()
    )
    assert sum(n_staged) < 30
