"""Detect credentials and distinguish live secrets from examples by their distinct owner count.

Uses only built-in Spark functions. Candidates leave a task as SHA-256 digests, never as plaintext.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanline.llm.frames import (
    ROW_KEY,
    join_staged_table,
    join_findings,
    column,
    row_key,
    select_texts,
)
from spanline.storage.scratch import stage


@dataclass(frozen=True)
class Detector:
    """A regex that captures candidate secrets of at least ``min_length`` characters in ``group``.

    The group must end the match. ``base`` detectors report all candidates; others only live ones.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = True


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
    Detector(
        "login", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1, min_length=6, base=False
    ),
    Detector("bearer", "Bearer +([A-Za-z0-9+/_.=-]{20,})", group=1, base=False),
    # Documented token prefixes for widely used services.
    Detector(
        "vendor",
        r"(?=[Agsx])\b(?:gh[opsu]_|glpat-|xox[abp]-|sk-|sk_live_|AIza)[A-Za-z0-9_-]{20,}",
        base=False,
    ),
)

# Matches common placeholder words, or the same character five times in a row.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|(.)\1{4}"
)
_MIN_DISTINCT_CHARACTERS = 6
_POSITION_COLUMNS = ["start", "rank", "end", "match_start"]
_SPAN_COLUMNS = [
    *_POSITION_COLUMNS,
    "kind",
    "base",
    "verdict",
    "n_repositories",
    "n_owners",
]


@dataclass(frozen=True)
class SecretPolicy:
    """Detectors, ownership columns and the thresholds for classifying a secret as an example.

    Repositories are counted per owner. Null owners count as one, as do null repositories.
    """

    detectors: Sequence[Detector] = DETECTORS
    owner_col: str = "source"
    repository_col: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def _is_likely_secret(value: Column) -> Column:
    n_distinct_chars = F.size(F.array_distinct(F.split(value, "")))
    has_digit_or_mixed_case = value.rlike("[0-9]") | value.rlike("[a-z][A-Z]")
    return (
        has_digit_or_mixed_case
        & (n_distinct_chars >= _MIN_DISTINCT_CHARACTERS)
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _find_matches(detector: Detector, rank: int) -> Column:
    """Return a text's matches, each with its end offset relative to the previous match's end."""
    pattern = F.lit(detector.pattern)

    def build_match_struct(part: Column, index: Column) -> Column:
        value = part["value"]
        return F.struct(
            F.lit(rank).alias("rank"),
            index.alias("index"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            F.length(value).alias("length"),
            F.length(part["match"]).alias("match_length"),
            F.unhex(F.sha2(value, 256)).alias("digest"),
            _is_likely_secret(value).alias("looks_live"),
        )

    parts = F.arrays_zip(
        F.split("text", detector.pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, detector.group).alias("value"),
    )
    matches = F.transform(
        F.filter(parts, lambda part: part["match"].isNotNull()), build_match_struct
    )
    return F.when(F.col("text").rlike(detector.pattern), matches).otherwise(F.array())


def _candidates(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    def get_detector_attr(name: str) -> Column:
        return F.array(*(F.lit(getattr(detector, name)) for detector in detectors))[
            F.col("rank")
        ]

    all_matches = F.concat(
        *(_find_matches(detector, rank) for rank, detector in enumerate(detectors))
    )
    key_cols = [*ROW_KEY, "repository", "owner"]
    matches = (
        texts.withColumns(row_key()).select(*key_cols, F.inline(all_matches)).distinct()
    )
    end = F.sum("advance").over(Window.partitionBy(*key_cols, "rank").orderBy("index"))
    annotated_matches = matches.withColumns(
        {
            "end": end,
            "kind": get_detector_attr("kind"),
            "base": get_detector_attr("base"),
        }
    )
    candidates = annotated_matches.where(
        F.col("length") >= get_detector_attr("min_length")
    )
    start_cols = {
        "start": F.expr("end - length"),
        "match_start": F.expr("end - match_length"),
    }
    return candidates.withColumns(start_cols).drop("index", "advance", "match_length")


def _collect_secrets_by_row(texts: DataFrame, policy: SecretPolicy) -> DataFrame:
    candidates = stage(_candidates(texts, policy.detectors), "candidates")
    repositories = candidates.select("digest", "owner", "repository").distinct()
    counts_by_owner = repositories.groupBy("digest", "owner").count()
    counts_by_digest = counts_by_owner.groupBy("digest").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
    is_example = (F.col("n_owners") >= policy.example_owners) & (
        F.col("n_repositories") >= policy.example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("weak")
    )
    classified = join_staged_table(
        candidates, stage(counts_by_digest, "spread"), ["digest"]
    ).withColumn("verdict", verdict)
    sorted_spans = F.array_sort(F.collect_set(F.struct(*_SPAN_COLUMNS)))
    secrets = F.transform(sorted_spans, lambda span: span.dropFields("rank")).alias(
        "secrets"
    )
    return stage(
        classified.where("base OR verdict = 'live'").groupBy(*ROW_KEY).agg(secrets),
        "secrets",
    )


def _select_texts_with_ownership(
    docs: DataFrame, policy: SecretPolicy, id_col: str, text_col: str
) -> DataFrame:
    owner = column(policy.owner_col)
    repository = column(policy.repository_col)
    return select_texts(
        docs,
        id_col,
        text_col,
        owner=owner.cast("string"),
        repository=repository.cast("string"),
    )


def scan_secrets(
    docs: DataFrame,
    policy: SecretPolicy = SecretPolicy(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the list of ``secrets`` for every row.

    Each secret has ``start`` and exclusive ``end`` offsets in code points, its detector's ``kind``
    and ``base``, corpus-wide ``n_repositories`` and ``n_owners`` counts for its value, and a
    ``verdict``: ``example`` if widely copied, otherwise ``live`` if it looks generated, otherwise
    ``weak``. Matches of the same kind are leftmost and non-overlapping. The list is sorted by start
    offset, then detector order. Ownership counts are computed in stages, each with map-side
    aggregation, so even a value present in a third of all rows does not cause skew.

    ``start`` is the offset of the value. ``match_start`` is the offset of the full match,
    including any key prefix such as ``token =``.

    Null or empty texts have no secrets, and long texts are not truncated. Rows with null or
    duplicate ids each get the secrets in their own text, and duplicate rows do not inflate the
    ownership counts. Other columns are ignored, and empty input produces empty output.
    """
    texts = _select_texts_with_ownership(docs, policy, id_col, text_col)
    row_keys = texts.withColumns(row_key()).select("doc_id", *ROW_KEY)
    scan_results = join_staged_table(
        row_keys, _collect_secrets_by_row(texts, policy), ROW_KEY, "left"
    )
    return scan_results.select(
        "doc_id", F.coalesce("secrets", F.array()).alias("secrets")
    )


def _mask_secrets(df: DataFrame, text: Column, mask: str) -> DataFrame:
    """Add a ``masked`` column that replaces each merged span of ``secrets`` with ``mask``.

    With starts and ends sorted independently, unmasked text runs from the k-th end to the next
    start. Slicing a character array keeps the cost linear regardless of the number of secrets.
    """
    has_secrets = F.size("secrets") > 0
    df = df.withColumns(
        {
            "characters": F.when(has_secrets, F.split(text, "")),
            "gaps": F.arrays_zip(
                F.array_prepend(F.array_sort("secrets.end"), 0).alias("start"),
                F.array_append(F.col("secrets.start"), F.length(text)).alias("end"),
            ),
        }
    )
    unmasked_segments = F.transform(
        F.filter("gaps", lambda gap: gap["start"] <= gap["end"]),
        lambda gap: F.array_join(
            F.slice("characters", gap["start"] + 1, gap["end"] - gap["start"]), ""
        ),
    )
    return df.withColumn(
        "masked", F.when(has_secrets, F.array_join(unmasked_segments, mask))
    )


def redact_secrets(
    docs: DataFrame,
    policy: SecretPolicy = SecretPolicy(),
    *,
    mask: str = "<SECRET>",
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Mask every secret not classified as an example, preserving all rows and columns.

    Overlapping secrets are replaced by a single mask. If given, ``length_col`` is updated to the
    new character count for redacted rows. Other rows, including those with null text, are
    unchanged. See ``scan_secrets`` for detection details.
    """
    secrets = _collect_secrets_by_row(
        _select_texts_with_ownership(docs, policy, id_col, text_col), policy
    )
    secrets_to_mask = F.filter("secrets", lambda secret: secret["verdict"] != "example")
    spans = F.arrays_zip(
        secrets_to_mask["start"].alias("start"), secrets_to_mask["end"].alias("end")
    )
    docs_with_spans = join_findings(
        docs, secrets.withColumn("secrets", spans), id_col, text_col, "left"
    )
    row = F.col("row")
    updates = {text_col: F.col("masked"), length_col: F.length("masked")}
    output_cols = [
        F.coalesce(updates[n], row[n]) if n in updates else row[n] for n in docs.columns
    ]
    return (
        _mask_secrets(docs_with_spans, row[text_col], mask)
        .select(output_cols)
        .toDF(*docs.columns)
    )
