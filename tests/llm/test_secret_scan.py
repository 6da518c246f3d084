"""Test secret detection against a Python regex reference. All credentials here are fake."""

import random
import re

import pytest

from spanline.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus import row_multiset, documents, edge_case_rows

HEX = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"
ACCESS_KEY = "AKIA" + "MADEUP0FOR1TESTS"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
TEXT_FRAGMENTS = [
    "token",
    "Api_Key",
    "PASSWD",
    "ſecret",
    " ",
    "=",
    ": ",
    '"',
    "\n",
    "😀",
    "é",
    "short",
    "x9Yz.8w7",
    HEX,
    HEX[:23],
    ACCESS_KEY,
    ACCESS_KEY[:19],
    "token=token = ",
]


def reference_spans(text, whole_match=False):
    spans = [
        (match.start(0 if whole_match else group), rank, match.end(group), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, end, kind in sorted(spans))


def documents_with_source(spark, rows):
    return documents(spark, rows, "source string")


@pytest.mark.parametrize("large", [False, True])
def test_base_spans_match_regex_reference(spark, request, written_plans, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(3)
    rows = [(k, "".join(rng.choices(TEXT_FRAGMENTS, k=25))) for k in range(300)]
    rows += [(0, f"same id, other text {HEX}"), (400, f"é words {HEX} " * 5_000)]
    rows += edge_case_rows(500, f"token = '{HEX}'")
    results = scan_secrets(
        documents_with_source(spark, [(*row, rng.choice(["a", None])) for row in rows])
    ).collect()
    spans = [
        (k, tuple((s.kind, s.start, s.end) for s in secrets if s.base))
        for k, secrets in results
    ]
    assert row_multiset(spans) == row_multiset(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    vendor_token = "ghp_" + "MadeUp4Tests7qW2eR5tY8uI"
    example_token = "ghp_" + "MadeUp4Docs1aS3dF6gH9jK"
    rows = [(k, f"{ACCESS_KEY} {example_token}", f"owner{k % 3}") for k in range(5)]
    rows += [(k, HEX, "one owner") for k in range(10, 30)]
    rows += [(40, "password: changeme", None), (41, f"use {vendor_token}", None)]
    rows += [(42, "db://admin:m4deUp9x@host", None)]
    secrets_by_doc = dict(
        scan_secrets(documents_with_source(spark, rows + rows[-1:])).collect()
    )
    verdicts = {
        doc_id: [(s.kind, s.verdict, s.n_repositories, s.n_owners) for s in secrets]
        for doc_id, secrets in secrets_by_doc.items()
    }
    assert verdicts[0] == [("access", "example", 5, 3)]
    assert verdicts[10] == [("hex", "live", 20, 1)]
    assert verdicts[40] == [("assign", "weak", 1, 1)]
    assert verdicts[41] == [("vendor", "live", 1, 1)]
    assert verdicts[42] == [("login", "live", 1, 1)]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    before_and_after = [
        (f'😀 token = "{HEX}" end', '😀 token = "<SECRET>" end'),
        (f"{HEX} and secret=X{HEX}Y{HEX}Z", "<SECRET> and secret=<SECRET>"),
        (f"é {HEX}" * 3_000, "é <SECRET>" * 3_000),
        *[(f"see {ACCESS_KEY}",) * 2] * 5,
        *((text, text) for text in ("clean", "", None)),
    ]

    def build_df(pair_index):
        texts = enumerate(pair[pair_index] for pair in before_and_after)
        rows = [
            (k or None, t, "a" if k < 3 else str(k), t and len(t) or None)
            for k, t in texts
        ]
        return documents(spark, rows + rows[:2], "source string, n_chars bigint")

    redacted_df = redact_secrets(build_df(0), length_col="n_chars")
    assert redacted_df.dtypes == build_df(1).dtypes
    assert row_multiset(redacted_df.collect()) == row_multiset(build_df(1).collect())


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_secrets(documents_with_source(spark, [])).isEmpty()
        and redact_secrets(documents_with_source(spark, [])).isEmpty()
    )
