"""Test winnowing-based decontamination against a brute-force n-gram comparison."""

import random
import re

import pytest

from spanline.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if ngram_item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_item_ids - {None}
        item_ids = tuple(sorted(map(str, matched_ids)))
        yield doc_id, len(words), len(hit_positions), frozenset(
            hit_positions
        ), item_ids, bool(hit_positions)


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def collect_contamination(spark, rows, items):
    for row in find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).collect():
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))
        hit_positions = frozenset(k for span in row.spans for k in range(*span))
        yield row.doc_id, row.n_words, row.n_hit, hit_positions, tuple(
            row.item_ids
        ), row.contaminated


@pytest.mark.parametrize("large", [False, True])
def test_matches_brute_force_across_item_lengths_in_repetitive_text(
    spark, request, written_plans, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(4)

    def make_text(n_words):
        return " ".join(
            rng.choices(["a", "B,", "b", "É", "é", "c_d", "\u212a"], k=n_words)
        )

    items = [(n, make_text(n)) for n in range(3, 30)]
    items += [(100, "Lone"), (101, "two words"), (9, "x " * 14), (102, "?!")]
    items += edge_case_rows(200, make_text(12))
    rows = [
        (k, f"{make_text(20)} {items[k % len(items)][1]} {make_text(k % 3)}")
        for k in range(120)
    ]
    rows += [
        (300, "x " * 9),
        (301, "X-" * 40),
        (5, "lone"),
        (302, f"{random_text(rng, 50_000)} lone"),
    ]
    rows += edge_case_rows(400, items[20][1])
    assert row_multiset(collect_contamination(spark, rows, items)) == row_multiset(
        brute_force_contamination(rows, items)
    )
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_drops_ten_word_overlaps_at_any_offset_but_keeps_nine_word_overlaps(spark):
    item_words = [f"w{k}" for k in range(40)]
    rows = [
        (
            100 * length + start,
            " ".join(["before", *item_words[start : start + length], "after"]),
        )
        for length in (9, 10)
        for start in range(31)
    ]
    docs = documents(spark, [*rows, *edge_case_rows(0, " ".join(item_words))])
    clean_docs = drop_contaminated(docs, benchmark(spark, [(1, " ".join(item_words))]))
    assert row_multiset(clean_docs.collect()) == row_multiset(
        docs.where("doc_id < 1000 AND doc_id != 3").collect()
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "some item")]), ([(1, "some text")], [])]
)
def test_empty_tables(spark, rows, items):
    assert row_multiset(collect_contamination(spark, rows, items)) == row_multiset(
        brute_force_contamination(rows, items)
    )
