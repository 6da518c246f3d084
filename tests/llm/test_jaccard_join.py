"""Test the parity-sketch Jaccard join against an all-pairs comparison of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spanline.llm import jaccard_join
from spanline.llm.arrays import lengths_to_offsets
from spanline.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from spanline.llm.parity import JaccardSimilarity, hamming_distances
from spanline.llm.words import build_shingle_sets
from tests.llm.corpus import (
    row_multiset,
    documents,
    connected_components,
    edge_case_rows,
    random_text,
)


def shingles(text):
    words = tuple((text or "").encode().lower().split())
    return frozenset(words[k : k + 5] for k in range(max(len(words) - 4, bool(words))))


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(1, 2)
        ).split()
    return " ".join(words)


def corpus():
    rng, texts = random.Random(5), []
    for n_words in (6, 9, 20, 36, 68, 130, 260, 520, 2100):
        base = mutated = random_text(rng, n_words)
        for _ in range(12):
            mutated = apply_random_edits(rng, mutated, 1 + n_words // 45)
            truncated = " ".join(base.split()[: int(n_words * rng.uniform(0.5, 1))])
            texts += [
                apply_random_edits(rng, base, rng.randint(0, 1 + n_words // 20)),
                mutated,
                truncated,
            ]
    shared_passage = random_text(rng, 60)
    texts += [
        f"{random_text(rng, rng.randint(0, 30))} {shared_passage}" for _ in range(80)
    ]
    texts += [random_text(rng, 50) for _ in range(40)]
    texts += [
        "a b",
        "A\tB\r\n",
        "a b c",
        "É",
        "é",
        "x " * 50,
        "x " * 5,
        "x\u00a0y",
        "x y",
    ]
    texts += [None, ""]
    rng.shuffle(texts)
    return [(3 * k - 100, text) for k, text in enumerate(texts)]


@pytest.mark.parametrize(("percent", "large"), [(75, False), (75, True), (90, False)])
def test_links_and_components_match_brute_force(
    spark, request, monkeypatch, percent, large
):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(jaccard_join, "SHINGLES_PER_TILE_SIDE", 3_000)
    shingle_sets = {doc_id: shingles(text) for doc_id, text in corpus()}
    canonical_ids = {
        members: doc_id for doc_id, members in reversed(shingle_sets.items()) if members
    }
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    pairs = (
        (a, b, n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for a, b, n in overlaps
        if n
    )
    links = [pair for pair in pairs if 100 * pair[2] >= percent * pair[3]]
    component_ids = connected_components(shingle_sets, links)

    join = JaccardJoin.of(
        documents(spark, corpus()), JaccardSimilarity(percent=percent)
    )
    expected = [
        (k, len(members), component_ids[k], canonical_ids.get(members, k))
        for k, members in shingle_sets.items()
    ]
    assert row_multiset(join.components().collect()) == row_multiset(expected)
    assert row_multiset(join.links().collect()) == row_multiset(
        link for link in links if {*link[:2]} <= {*canonical_ids.values()}
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{k}" for k in range(40_004)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:30_004])),
        (3, " ".join(words[-30_003:])),
    ]
    rows += [(4, "a b c d e f g h"), (5, "a b c d e f g"), (5, "a b c d e f g")]
    docs = documents(
        spark, rows + edge_case_rows(10, "one row twice, and once without an id")
    )
    expected = docs.where("doc_id IS NULL OR doc_id NOT IN (2, 5)").distinct()
    assert row_multiset(drop_near_duplicates(docs).collect()) == row_multiset(
        expected.collect()
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard_join._verify

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.where("NOT hosts").count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    base = random_text(random.Random(6), 80)
    rows = [(k, f"{base} copy{k % 6_000}") for k in range(9_000)]
    components = JaccardJoin.of(documents(spark, rows)).components()
    assert components.groupBy("component_id").count().collect() == [(0, 9_000)]
    assert candidate_counts == [5_999, 0]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_set_sizes_count_distinct_shingles():
    texts = [text for _, text in corpus()]
    _, offsets = build_shingle_sets(pa.array(texts), 5)
    assert np.diff(offsets).tolist() == [len(shingles(text)) for text in texts]


def test_hamming_distance_never_exceeds_the_symmetric_difference():
    hashes = np.random.default_rng(7).integers(0, 2**64, 3_000, np.uint64)
    for n_exclusive in (0, 1, 40, 1_000):
        set_hashes = np.concatenate(
            [hashes[:2_000], hashes[n_exclusive : 2_000 + n_exclusive]]
        )
        sketches = JaccardSimilarity().sketches(
            set_hashes, lengths_to_offsets([2_000, 2_000]), 2_048
        )
        assert (
            1.6 * n_exclusive
            <= hamming_distances(sketches[:1], sketches[1])[0]
            <= 2 * n_exclusive
        )


def test_similar_sets_hashed_to_one_block_share_a_signature():
    skewed_hashes = np.array([1, 2, 4, 1, 2, 4, 8], np.uint64)
    signatures = JaccardSimilarity().signatures(
        skewed_hashes, lengths_to_offsets([3, 4])
    )
    rows = np.repeat(signatures.rows, np.diff(signatures.offsets))
    assert set(signatures.keys[rows == 0]) & set(signatures.keys[rows == 1])
