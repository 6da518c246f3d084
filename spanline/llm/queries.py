"""Queries that run each corpus operator on a full table. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.llm.decontamination import find_contamination
from spanline.llm.embedding_dedup import group_near_duplicates
from spanline.llm.jaccard_join import JaccardJoin
from spanline.llm.language_id import train_identifier
from spanline.llm.licence_model import UNKNOWN
from spanline.llm.licence_scan import scan_licences, train_classifier
from spanline.llm.packing import pack_documents
from spanline.llm.secret_scan import DETECTORS, scan_secrets
from spanline.llm.token_counts import count_tokens
from spanline.llm.warc import read_archives, write_archives
from spanline.storage.scratch import new_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``pages`` or ``embeddings`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than 1,024 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans and counts of live and example credentials.

    A base detector's span covers the full match, so assignment spans include the key.
    """
    kinds = F.array(*(F.lit(detector.kind) for detector in DETECTORS))

    def count_secrets(field: str, value: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret[field] == value)
        return F.size(matches).cast("bigint").alias(f"n_{value}")

    def build_span(secret: Column) -> Column:
        start = F.when(secret["base"], secret["match_start"]).otherwise(secret["start"])
        return F.struct(
            start.alias("start"),
            F.array_position(kinds, secret["kind"]).alias("rank"),
            F.concat_ws(":", secret["kind"], start, secret["end"]).alias("label"),
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, build_span))["label"], ","
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in ("assign", "access", "hex")),
        F.sha2(format_spans(F.filter("secrets", lambda s: s["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *(count_secrets("verdict", verdict) for verdict in ("live", "example")),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 10-grams from benchmark items."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_doc, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS n, array_to_string(words[i:i + 9], ' ') AS run
    FROM split, unnest(range(1, greatest(len(words) - 9, 1) + 1)) t(i)
    WHERE NOT is_doc AND len(words) > 0
), runs AS (
    SELECT doc_id, n, unnest(starts) AS i,
        unnest([array_to_string(words[j:j + n - 1], ' ') FOR j IN starts]) AS run
    FROM (
        SELECT *, range(1, len(words) - n + 2) AS starts
        FROM split, (SELECT DISTINCT n FROM windows) WHERE is_doc)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT *, unnest(range(i, i + n)) AS word FROM runs JOIN windows USING (n, run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE is_doc
"""


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return JaccardJoin.of(read_table(spark, data_dir, "documents")).components()


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and most probable confirmed notice."""
    docs = read_table(spark, data_dir, "documents")
    confirmed_notices = F.filter("notices", lambda notice: notice["confirmed"])
    fields = ("probability", "family", "similarity", "start", "end")
    top_notice = F.array_max(
        F.transform(
            confirmed_notices,
            lambda notice: F.struct(*(notice[f].alias(f) for f in fields)),
        )
    )
    return scan_licences(docs, train_classifier(docs)).select(
        "doc_id",
        F.coalesce(top_notice["family"], F.lit(UNKNOWN)).alias("licence"),
        *(top_notice[name].alias(name) for name in fields if name != "family"),
        F.array_join("families", ",").alias("families"),
        F.size(confirmed_notices).cast("bigint").alias("n_notices"),
        (F.size("notices") - F.size(confirmed_notices))
        .cast("bigint")
        .alias("n_unconfirmed"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back each record's metadata."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), new_folder(spark, "warc")
    )
    headers = F.col("headers")
    is_response = F.col("record_type") == "response"
    declared_bytes = F.regexp_extract("http_headers", r"Content-Length: (\d+)", 1).cast(
        "bigint"
    )
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return read_archives(archives).select(
        headers["warc-page-id"].cast("bigint").alias("page_id"),
        F.when(is_response, F.octet_length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(is_response, F.sha1("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        headers["warc-refers-to-page-id"].cast("bigint").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
    )


WARC_ROUND_TRIP_SQL = r"""
WITH payloads AS (SELECT page_id, url, coalesce(html, '') AS payload FROM pages),
stored AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
    coalesce(nullif(url, ''), 'about:blank').replace(chr(13), '%0D').replace(chr(10), '%0A')
        .replace(chr(9), '%09').replace(' ', '%20') AS url
FROM stored
"""


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity threshold of 0.95, keeping the first per cluster."""
    return group_near_duplicates(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict the language of all of them."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = train_identifier(docs.where(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    return with_checksums(
        pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each piece's token ids so that a data loader can verify them."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
