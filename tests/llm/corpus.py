"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "hash",
    "key",
    "count",
    "size",
    "start",
    "secrets",
    "spans",
    "words",
    "shard",
    "set_id",
    "node",
    "vector",
    "payload",
    "host",
    "path",
    "score",
    "rejected",
    "masked",
    "_row_id",
    "_row_hash",
    "n_tokens",
    "notices",
    "held_out",
    "a.b",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, ``extra_schema`` and the conflicting columns."""
    schema = "doc_id bigint, text string" + (
        f", {extra_schema}" if extra_schema else ""
    )
    return with_conflicting_columns(spark.createDataFrame(list(rows), schema))


def edge_case_rows(first_id: int, text: str) -> list[tuple]:
    """Return rows covering null, empty and blank text, a duplicate row and a null id."""
    ids = range(first_id, first_id + 4)
    return [*zip(ids, [None, "", " \n\t", text]), (ids[3], text), (None, text)]


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi tu ren sa vi on"
) -> str:
    parts = syllables.split()
    words = ("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words))
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def row_multiset(rows: Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows))


def connected_components(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
