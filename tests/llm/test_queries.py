"""Test the corpus queries on the Parquet test dataset."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spanline.llm import queries
from spanline.queries.registry import get_query_sql
from tests.llm.test_secret_scan import reference_spans
from tests.support import assert_same_table, read_input_rows


@pytest.fixture(scope="module")
def docs(data_dir):
    return {row["doc_id"]: row for row in read_input_rows(data_dir, "documents")}


def pair_with_documents(result, docs):
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    return [(row, docs[row.doc_id]) for row in rows]


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.warc_round_trip])
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(get_query_sql(query)))
    assert_same_table(query(spark, data_dir).toArrow(), expected)


def test_secret_digests(spark, data_dir, docs):
    for row, doc in pair_with_documents(queries.secret_scan(spark, data_dir), docs):
        labels = [
            ":".join(map(str, span))
            for span in reference_spans(doc["text"], whole_match=True)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(labels)
        assert set(labels) <= set(row.spans.split(","))


def test_assignment_span_starts_at_key(spark, tmp_path):
    # These are dummy credentials.
    expected_spans = {
        "😀 Token = 'made-up'": "assign:2:18",
        "secret:" + "0f" * 12: "assign:0:31,hex:7:31",
        "db://me:token=m4deUp9x@host": "assign:8:22,login:8:22",
        "password=short": "",
    }
    columns = {"doc_id": range(4), "text": list(expected_spans), "source": ["web"] * 4}
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    rows = sorted(queries.secret_scan(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows] == list(expected_spans.values())
    assert rows[2].base_sha256 == hashlib.sha256(b"assign:8:22").hexdigest()


def test_held_out_language_accuracy(spark, data_dir, docs):
    rows = pair_with_documents(queries.document_languages(spark, data_dir), docs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row, _ in rows
    )
    is_correct = [row.lang_pred == doc["lang"] for row, doc in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_licence_scan_detects_expected_families(spark, data_dir, docs):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public",
    }
    phrases |= {"MIT": "MIT License", "proprietary": "All rights reserved"}
    rows = pair_with_documents(queries.licence_scan(spark, data_dir), docs)
    for row, doc in rows:
        families = [
            family for family, phrase in phrases.items() if phrase in doc["text"]
        ]
        assert row.families == ",".join(families) and row.licence in (
            families or ["unknown"]
        )
    assert any(row.families for row, _ in rows)


def test_piece_checksums_and_token_counts(spark, data_dir, docs, library_ids):
    token_ids = {doc_id: [*library_ids(doc["text"]), 1] for doc_id, doc in docs.items()}
    for row, _ in pair_with_documents(queries.token_counts(spark, data_dir), docs):
        assert row.n_tokens + 1 == len(token_ids[row.doc_id])
    pieces = queries.packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        piece_tokens = token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(i.to_bytes(4, "little") for i in piece_tokens)
        )
    n_tokens = sum(piece.length for piece in pieces)
    assert n_tokens == sum(map(len, token_ids.values()))
    assert n_tokens > 0.98 * 2048 * len({piece.sequence_id for piece in pieces})
