"""Finding benchmark text in training documents by winnowing, with built-in functions only.

Every run of words of a guaranteed length keeps its lowest k-gram hash as a fingerprint
(Schleimer, Wilkerson and Aiken, 2003). A document and an item that share such a run keep the same
one, so joining fingerprints misses nothing. Each hit is then extended to the windows around it,
and those are compared word for word.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanline.llm.frames import (
    ROW_KEY,
    ascii_lower,
    join_staged_table,
    join_findings,
    row_key,
    select_texts,
)
from spanline.storage.scratch import stage

# After lower-casing, a word is a run of digits, small letters and characters beyond ASCII.
_WORD = r"[a-z0-9\x80-\x{10FFFF}]+"
_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class _Winnower:
    """Fingerprints for windows of the given ``lengths``, guaranteed for the shortest of them."""

    lengths: tuple[int, ...]

    @property
    def choices(self) -> int:
        """The number of neighbouring k-grams of which one is kept."""
        return 1 + min(self.lengths) // 3

    @property
    def k(self) -> int:
        return min(self.lengths) - self.choices + 1

    def fingerprints(self, hashes: Column) -> Column:
        """Turn the hashes of a text's words into its ``k``, ``position`` and ``fingerprint``s."""

        def keep_minima(grams: Column) -> Column:
            # With the position in its low bits, a minimum says where it is and ties go left.
            ranked = F.transform(
                grams, lambda h, i: h.bitwiseAND(~_POSITION_MASK).bitwiseOR(i)
            )
            minima = _bind_array(
                ranked, lambda r: _reduce_sliding_windows(r, self.choices, _least)
            )
            return F.transform(F.array_distinct(minima), lambda m: self._mark(grams, m))

        return _bind_array(
            _reduce_sliding_windows(hashes, self.k, F.xxhash64), keep_minima
        )

    def _mark(self, grams: Column, minimum: Column) -> Column:
        position = minimum.bitwiseAND(_POSITION_MASK).cast("int")
        return _fingerprint_struct(F.lit(self.k), position, grams[position])

    def windows_around(self, hits: Column, words: Column) -> Column:
        """List the windows that may have chosen one of the ``hits`` as their first fingerprint."""
        own = F.filter(hits, lambda hit: hit["k"] == self.k)["position"]
        around = F.flatten(
            F.transform(own, lambda at: F.sequence(at - self.choices + 1, at))
        )
        starts = F.filter(F.array_distinct(around), lambda start: start >= 0)
        return F.concat(
            *(_windows_at(starts, words, length) for length in self.lengths)
        )


def _bind_array(value: Column, use: Callable[[Column], Column]) -> Column:
    """Bind an array to a variable, so that it is not computed again for each of its elements."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def _least(*values: Column) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _reduce_sliding_windows(
    values: Column, width: int, combine: Callable[..., Column]
) -> Column:
    firsts = F.slice(values, 1, F.greatest(F.size(values) - width + 1, F.lit(0)))
    return F.transform(
        firsts,
        lambda first, i: combine(first, *(values[i + d] for d in range(1, width))),
    )


def _fingerprint_struct(k: Column, position: Column, value: Column) -> Column:
    return F.struct(
        k.alias("k"), position.alias("position"), value.alias("fingerprint")
    )


def _windows_at(starts: Column, words: Column, length: Column | int) -> Column:
    return F.transform(
        F.filter(starts, lambda start: start + length <= F.size(words)),
        lambda start: F.struct(
            start.alias("start"),
            (start + length).alias("end"),
            F.array_join(F.slice(words, start + 1, length), " ").alias("window"),
        ),
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD), 0)


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _build_item_windows(items: DataFrame, window: int) -> DataFrame:
    def windows(words: Column) -> Column:
        starts = F.transform(words, lambda _, i: i)
        return _windows_at(starts, words, F.least(F.size(words), F.lit(window)))

    listed = items.select(
        F.col("item_id").cast("string"),
        F.inline(_bind_array(_tokenize(F.col("text").cast("string")), windows)),
    )
    return listed.selectExpr("item_id", "window", "end - start AS length").distinct()


def _build_winnowers(windows: DataFrame, window: int) -> list[_Winnower]:
    """Give full windows a winnower, and shorter items one for each doubling of their length."""
    tiers: dict[int, list[int]] = {}
    for (length,) in sorted(windows.select("length").distinct().collect()):
        tiers.setdefault(0 if length == window else length.bit_length(), []).append(
            length
        )
    return [_Winnower(tuple(lengths)) for lengths in tiers.values()] or [
        _Winnower((window,))
    ]


def _compute_item_fingerprints(
    windows: DataFrame, winnowers: list[_Winnower]
) -> DataFrame:
    def first(hashes: Column) -> Column:
        fitting = (
            F.when(
                F.col("length").isin(*w.lengths),
                w.fingerprints(hashes)[0]["fingerprint"],
            )
            for w in winnowers
        )
        return F.coalesce(*fitting)

    fingerprint = _bind_array(_hash_words(F.split("window", " ")), first)
    return windows.select(
        fingerprint.alias("fingerprint"), F.lit(True).alias("hit")
    ).distinct()


def _scan(texts: DataFrame, wanted: DataFrame, winnowers: list[_Winnower]) -> DataFrame:
    """Return each text's hits, and one more row without ``k`` that stands for the text itself."""
    own_row = _fingerprint_struct(F.lit(None).cast("int"), F.lit(0), F.col("_row_hash"))
    kept = F.concat(
        F.array(own_row), *(w.fingerprints(F.col("hashes")) for w in winnowers)
    )
    hashed = texts.select(
        "doc_id", *ROW_KEY, _hash_words(_tokenize(F.col("text"))).alias("hashes")
    )
    counted = hashed.withColumn("n_words", F.size("hashes").cast("bigint"))
    marks = counted.select("doc_id", *ROW_KEY, "n_words", F.inline_outer(kept))
    hits = join_staged_table(marks, wanted, ["fingerprint"], "left").where(
        "hit OR k IS NULL"
    )
    return hits.drop("fingerprint", "hit")


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or touching spans that are sorted by start."""

    def merge(starts: Column, ends: Column) -> Column:
        opening = F.filter(
            starts, lambda s, i: F.coalesce(s > F.get(ends, i - 1), F.lit(True))
        )
        closing = F.filter(
            ends, lambda e, i: F.coalesce(e < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            opening, closing, lambda s, e: F.struct(s.alias("start"), e.alias("end"))
        )

    return _bind_array(
        spans["start"],
        lambda starts: _bind_array(
            F.sort_array(spans["end"]), lambda e: merge(starts, e)
        ),
    )


def _find_overlaps(
    texts: DataFrame, items: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the word count of every row, and the spans and items of the contaminated ones."""
    if window < 1:
        raise ValueError("window must be at least one word")
    texts = texts.withColumns(row_key())
    windows = stage(_build_item_windows(items, window), "windows")
    winnowers = _build_winnowers(windows, window)
    wanted = stage(_compute_item_fingerprints(windows, winnowers), "fingerprints")
    scanned = stage(_scan(texts, wanted, winnowers), "hits")

    by_row = scanned.where("k IS NOT NULL").groupBy(*ROW_KEY)
    hits = stage(
        by_row.agg(F.collect_set(F.struct("k", "position")).alias("hits")), "suspects"
    )
    extended = _bind_array(
        _tokenize(F.col("text")),
        lambda words: F.concat(
            *(w.windows_around(F.col("hits"), words) for w in winnowers)
        ),
    )
    candidates = join_staged_table(texts, hits, ROW_KEY).select(
        *ROW_KEY, F.inline(extended)
    )
    confirmed = join_staged_table(candidates, windows.drop("length"), ["window"])
    found = confirmed.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    counts = scanned.where("k IS NULL").select("doc_id", *ROW_KEY, "n_words")
    return counts, stage(
        found.withColumn("spans", _merge_spans(F.col("spans"))), "overlaps"
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compare every row with the benchmark ``items``, a table of ``item_id`` and ``text``.

    A window is ``window`` consecutive words of an item, or all words of a shorter one. Returns
    ``doc_id``, ``n_words``, the maximal ``spans`` of words (``start``, exclusive ``end``) inside
    occurrences of windows, their total ``n_hit``, the ``item_ids`` of those windows as sorted
    strings, and ``contaminated``. All texts are split into words once, and only those with a hit
    a second time.

    A null or empty text has no words, and such an item has no window. Long texts are searched
    whole. Rows with null or repeated ids each get the result of their own text. Repeated items
    count once; an item without id marks words but is not listed. Other columns are ignored. No
    documents give no rows, and no items give no hits.
    """
    counts, overlaps = _find_overlaps(
        select_texts(docs, id_col, text_col), items, window
    )
    spans = F.coalesce("spans", F.array())
    n_hit = F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]
    )
    return join_staged_table(counts, overlaps, ROW_KEY, "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("spans").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return, with all their columns, the rows in which ``find_contamination`` finds nothing."""
    _, overlaps = _find_overlaps(select_texts(docs, id_col, text_col), items, window)
    return join_findings(
        docs, overlaps.select(*ROW_KEY), id_col, text_col, "left_anti"
    ).select("row.*")
