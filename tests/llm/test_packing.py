"""Test that sequence packing preserves every token in order and chooses minimum-cost cuts."""

import random
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from spanline.llm import packing
from spanline.llm.packing import (
    PackingCosts,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from tests.llm.corpus import documents, edge_case_rows, random_text

RNG = random.Random(2)
ROWS = [
    *((7 * k - 50, random_text(RNG, RNG.randint(1, 300))) for k in range(150)),
    (2_000, random_text(RNG, 30_000)),
    (2**62, "no sentence ends here " * 2_000),
    *edge_case_rows(3_000, "Twice. And again."),
]


def collect_sorted_pieces(pieces):
    return sorted(pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset))


@pytest.mark.parametrize("seed", range(30))
def test_cut_cost_matches_brute_force_minimum(seed):
    rng = random.Random(seed)
    positions = np.cumsum([0, *rng.choices(range(1, 8), k=10)]).tolist()
    penalties = dict(zip(positions, rng.choices([0, 2, 9], k=11)))

    def compute_cost(cuts):
        return sum(
            12 - (b - a) + penalties[b] if b - a <= 12 else 10**6
            for a, b in pairwise(cuts)
        )

    candidate_cuts = (
        [0, *inner, positions[-1]]
        for n in range(10)
        for inner in combinations(positions[1:-1], n)
    )
    assert compute_cost(
        find_optimal_cuts(positions, list(penalties.values()), 12)
    ) == min(map(compute_cost, candidate_cuts))


@pytest.mark.parametrize("tokens_per_plan", [packing.TOKENS_PER_PLAN, 20_000])
def test_sequences_contain_every_token_once_and_in_order(
    spark, library_ids, monkeypatch, tokens_per_plan
):
    monkeypatch.setattr(packing, "TOKENS_PER_PLAN", tokens_per_plan)
    pieces = collect_sorted_pieces(
        pack_documents(documents(spark, ROWS), shard_bytes=100_000)
    )
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0]))
    docs = [(doc_id, [*library_ids(text), 1]) for doc_id, text in sorted_rows]
    expected = [
        (doc_id, k, len(ids), token)
        for doc_id, ids in docs
        for k, token in enumerate(ids)
    ]
    assert expected == [
        (piece.doc_id, k, piece.doc_tokens, token)
        for piece in pieces
        for k, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    ]
    sequences = [
        list(group) for _, group in groupby(pieces, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        end_offsets = np.cumsum([piece.length for piece in sequence]).tolist()
        assert [piece.offset for piece in sequence] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= 2048
    assert len(expected) / (2048 * len(sequences)) > 0.95


def test_result_is_independent_of_input_partitioning(spark):
    docs = documents(spark, ROWS[:150])
    baseline, repartitioned = (
        pack_documents(df, shard_bytes=20_000) for df in (docs, docs.repartition(7))
    )
    assert collect_sorted_pieces(baseline) == collect_sorted_pieces(repartitioned)


@pytest.mark.parametrize("hot_id, n_texts", [(None, 400), (77, 1)])
def test_hot_key_is_distributed_across_shards(spark, library_ids, hot_id, n_texts):
    rng = random.Random(3)
    texts = [random_text(rng, 30) for _ in range(1_200)]
    rows = [
        (k, texts[k]) if k % 3 else (hot_id, texts[k % n_texts]) for k in range(1_200)
    ]
    pieces = collect_sorted_pieces(
        pack_documents(documents(spark, rows).repartition(8), shard_bytes=8_000)
    )

    tokens_per_shard = Counter()
    packed_tokens = Counter()
    for piece in pieces:
        tokens_per_shard[piece.sequence_id >> 32] += piece.length
        indexed_tokens = enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
        packed_tokens.update((piece.doc_id, *token) for token in indexed_tokens)
    assert packed_tokens == Counter(
        (k, *token) for k, text in rows for token in enumerate([*library_ids(text), 1])
    )
    doc_ids = [piece.doc_id or 0 for piece in pieces]
    assert doc_ids == sorted(doc_ids)
    assert max(tokens_per_shard.values()) < tokens_per_shard.total() / 5


def test_splits_sentence_only_when_padding_saved_exceeds_penalty(spark):
    rows = [(1, "a b c d e f g h i j"), (2, "a b c d e f g h i j k l. a b c d e f g")]
    docs = documents(spark, rows)
    for penalty, cut in [(8, 5), (20, 13)]:
        costs = PackingCosts(
            length=16, between_sentences=2, within_sentence=penalty, stride=1
        )
        pieces = pack_documents(docs, costs=costs)
        spans = [
            (piece.doc_id, piece.start, piece.length)
            for piece in collect_sorted_pieces(pieces)
        ]
        assert spans == [(1, 0, 11), (2, 0, cut), (2, cut, 21 - cut)]
    sequences = (
        assemble_sequences(pieces, length=16, pad_id=7).orderBy("sequence_id").collect()
    )
    assert [len(s.ids) // 4 for s in sequences] == [16, 16, 8]
    assert np.frombuffer(sequences[0].ids, "<u4")[10:].tolist() == [1, 7, 7, 7, 7, 7]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).collect() == []
