"""Allowing and blocking URLs by long lists, with built-in functions only.

A URL is looked up under a few keys: its canonical form, and each host suffix and path prefix that
a rule could have. A blocked Bloom filter of bounded size discards nearly all keys where the pages
lie. Only the possible hits are shuffled to an exact hash join, which removes the false positives.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanline.llm.frames import ROW_KEY, ascii_lower, join_staged_table, column, row_key
from spanline.operators.skew import skew_join
from spanline.storage.scratch import stage

# A block is four 64-bit words, of which a key sets two bits each. The filter is at most 32 MB;
# beyond 16 million entries it lets more keys through, which the join still removes.
MAX_BLOCKS = 1 << 20
_WORD_COLUMNS = [f"word_{k}" for k in range(4)]
# Query parameters that only say where a visitor came from.
_TRACKING_PARAM_PATTERN = "(?i)^(utm_[a-z]+|gclid|fbclid|ref)(=|$)"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def url_host(url: Column) -> Column:
    """Return what follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lowered."""
    return ascii_lower(
        F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, 1), F.lit(""))
    )


def url_path(url: Column) -> Column:
    """Return what follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, 2), F.lit(""))


def canonicalize_url(url: Column) -> Column:
    """Reduce a URL to what names its page, or to null if it has no host.

    Scheme, user, ``www.``, default port, fragment, tracking parameters and surplus slashes and
    dots go. The other parameters are sorted.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443|:)?$", "")
    path = F.regexp_replace(url_path(url), r"/\.?(?=/|$)", "")
    parameters = F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    kept = F.sort_array(
        F.filter(parameters, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN))
    )
    query = F.nullif(F.array_join(kept, "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter in which all bits of a key lie in one block, so one row answers a probe."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys: DataFrame, bits_per_key: float = 16) -> "BlockedBloomFilter":
        """Build the filter of a column ``key``. The blocks are combined before the shuffle."""
        n_blocks = min(
            int(keys.count() * bits_per_key) // (64 * len(_WORD_COLUMNS)) + 1,
            MAX_BLOCKS,
        )
        words = (F.bit_or(mask).alias(word) for word, mask in cls._masks().items())
        return cls(
            keys.groupBy(cls._block(n_blocks).alias("block")).agg(*words), n_blocks
        )

    @staticmethod
    def _block(n_blocks: int) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(n_blocks))

    @staticmethod
    def _masks() -> dict[str, Column]:
        bit = "shiftleft(1L, int(shiftright(xxhash64(key, 1), {}) & 63))".format
        return {
            w: F.expr(f"{bit(12 * k)} | {bit(12 * k + 6)}")
            for k, w in enumerate(_WORD_COLUMNS)
        }

    def possible_hits(self, probes: DataFrame) -> DataFrame:
        """Keep all rows whose ``key`` is in the filter, and a few others."""
        all_set = [
            F.col(word).bitwiseAND(mask) == mask for word, mask in self._masks().items()
        ]
        condition = reduce(and_, all_set, self._block(self.n_blocks) == F.col("block"))
        return probes.join(F.broadcast(self.blocks), condition, "left_semi")


def _rule_key(host: Column, path: Column) -> Column:
    """Join host and path by a character that neither of them nor a canonical URL can hold."""
    return F.concat(host, F.lit("#"), path)


def _build_lookup_table(rules: DataFrame, listed: DataFrame) -> DataFrame:
    """Return one row per ``key``. Of a rule that both allows and blocks, the block counts."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    verdict = F.when(
        F.col("verdict").isin("allow", "block"), F.col("verdict") == "block"
    )
    from_rules = rules.where("host != '' AND verdict IS NOT NULL").select(
        _rule_key(host, path).alias("key"),
        verdict.otherwise(F.raise_error("a rule must allow or block")).alias("blocks"),
        F.size(F.split(host, r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
    )
    from_list = listed.select(
        canonicalize_url(F.col("url")).alias("key"), F.lit(True).alias("blocks")
    )
    entries = from_rules.unionByName(from_list.dropna(), allowMissingColumns=True)
    return entries.groupBy("key").agg(
        *(F.max(name).alias(name) for name in entries.columns[1:])
    )


def _probe_keys(entries: DataFrame) -> Column:
    """List a page's keys. Only the label counts and path lengths that rules have are tried."""
    shapes = entries.agg(
        F.collect_set("n_labels"), F.collect_set("path_length")
    ).first()
    label_counts, path_lengths = (
        F.lit(sorted(shape)).cast("array<int>") for shape in shapes
    )
    suffixes = F.transform(
        label_counts,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    lengths = F.filter(path_lengths, lambda n: n <= F.length("path"))
    by_suffix = F.transform(
        F.array_distinct(suffixes),
        lambda suffix: F.transform(
            lengths, lambda n: _rule_key(suffix, F.left("path", n))
        ),
    )
    return F.array_append(F.flatten(by_suffix), canonicalize_url(F.col("url")))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    listed: DataFrame,
    *,
    bits_per_key: float = 16,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` for every row.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of ``allow`` or ``block``. A rule fits its
    host and all subdomains where the path starts with its own. The longest fitting ``rule``, its
    host and path together, decides; on a tie a block wins, then the rule that sorts last. Without
    one, a page is blocked if its canonical URL is that of a ``url`` in the table ``listed``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Long URLs are
    compared whole. Rules without host or verdict and listed URLs without host are ignored, and a
    rule's null path fits any. Rows with null or repeated ids each get the verdict of their own
    URL. Other columns are ignored. No pages give no rows, and empty lists allow all.
    """
    entries = stage(_build_lookup_table(rules, listed), "entries")
    url = F.col("url")
    parsed = pages.select(
        column(id_col).cast("bigint").alias("page_id"),
        column(url_col).cast("string").alias("url"),
    ).withColumns(
        {"host": url_host(url), "path": url_path(url), **row_key("page_id", "url")}
    )

    probes = parsed.select(*ROW_KEY, F.explode(_probe_keys(entries)).alias("key"))
    possible = stage(
        BlockedBloomFilter.of(entries, bits_per_key).possible_hits(probes), "possible"
    )
    hits = skew_join(possible, entries, "key", strategy="shuffle_hash")
    rule = F.replace("key", F.lit("#"))
    is_rule = F.col("n_labels").isNotNull()
    best = F.max(
        F.when(is_rule, F.struct(F.length(rule), "blocks", rule.alias("rule")))
    )
    decided = hits.groupBy(*ROW_KEY).agg(
        best.alias("best"), F.bool_or(~is_rule).alias("listed")
    )
    decided = stage(
        decided.select(*ROW_KEY, "best.rule", "best.blocks", "listed"), "decided"
    )

    judged = join_staged_table(parsed, decided, ROW_KEY, "left").fillna(False, "listed")
    verdict = F.when(F.coalesce("blocks", "listed"), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "listed"
    )
