"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, identifying each by its lowest document id.
2. Count sketch blocks (see ``parity``) across the corpus to find those unique to one set. A set
   whose unique blocks exceed its budget cannot match any other. This prunes most of a corpus.
3. Apply prefix filtering: bucket the remaining sets by their rarest blocks, keeping just enough
   blocks for the pigeonhole principle to hold.
4. Compare every set with one leader from its buckets, which resolves a group of near-duplicates
   of any size in linear work.
5. Compare sets that still share a bucket with another component against it, in bounded tiles.

Each pair is filtered by size, then by sketch Hamming distance, then verified on the full sets.
Shingles are 64-bit hashes and sets have 128-bit digests; nothing else is approximate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanline.llm import arrays
from spanline.llm.frames import (
    join_staged_table,
    column,
    limit_arrow_batch_size,
    row_key,
    get_shuffle_partitions,
    select_texts,
)
from spanline.llm.linking import group_by_tile, label_components_by_min_node
from spanline.llm.parity import Signatures, JaccardSimilarity, hamming_distances
from spanline.llm.words import build_shingle_sets
from spanline.operators.skew import assign_salt
from spanline.storage.scratch import stage

SHINGLES_PER_CENSUS_PART = 4_000_000
SHINGLES_PER_TILE_SIDE = 250_000
# Fixed per-set overhead, in shingles, which keeps each side of a tile under 1,000 sets.
_SET_WEIGHT = 256
_MIN_SETS_PER_SLICE = 64
_DIGEST = ["digest_a", "digest_b"]


def _hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return arrays.reduce_rows(np.add, shingles, offsets).view(np.int64)


def _iter_shingled_chunks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple]:
    """Yield chunks of rows without their text, each with its ragged shingle sets."""
    for batch in batches:
        for rows in arrays.chunks(batch["text"]):
            yield batch[rows].drop_columns("text"), *build_shingle_sets(
                batch["text"][rows], width
            )


def _assign_set_ids(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute the ``size``, digest and ``set_id`` of each row's shingle set."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, shingles, offsets in _iter_shingled_chunks(batches, similarity.width):
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "size": np.diff(offsets),
                    "digest_a": _hash_shingle_sets(shingles, offsets),
                    "digest_b": _hash_shingle_sets(
                        arrays.splitmix64(shingles), offsets
                    ),
                }
            )

    schema = "doc_id bigint, size bigint, digest_a bigint, digest_b bigint"
    digests = stage(texts.mapInArrow(compute_digests, schema), "profiles")
    by_digest = digests.where("size > 0").groupBy(*_DIGEST)
    duplicates = by_digest.agg(
        F.min("doc_id").alias("set_id"), F.max("doc_id").alias("last")
    )
    duplicates = stage(duplicates.where("set_id < last").drop("last"), "copied")
    set_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("set_id", "doc_id"))
    return stage(
        join_staged_table(digests, duplicates, _DIGEST, "left").withColumn(
            "set_id", set_id
        ),
        "members",
    )


def _find_shared_keys(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort by key. Return keys, owners, run offsets and a mask of runs with multiple owners."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    runs = arrays.run_offsets(keys)
    owner_changes = np.flatnonzero(
        (keys[1:] == keys[:-1]) & (owners[1:] != owners[:-1])
    )
    is_shared = np.zeros(len(runs) - 1, bool)
    is_shared[np.searchsorted(runs, owner_changes, side="right") - 1] = True
    return keys, owners, runs, is_shared


def _partition_block_keys(
    signatures: Signatures, names: np.ndarray, n_partitions: int
) -> pa.Table:
    """Hash-partition a chunk's distinct block keys and deduct them from their owners' budgets.

    Each key is packed as its partition plus 32 more bits. A key already shared within the chunk
    is not deducted and is emitted once, with owner 0, however many rows contain it.
    """
    names, sketch_indices = np.unique(
        np.append(np.uint64(0), names), return_inverse=True
    )
    key_owners = np.repeat(sketch_indices[1:], np.diff(signatures.offsets))
    keys, owners, runs, is_shared = _find_shared_keys(signatures.keys, key_owners)
    keys = keys[runs[:-1]]
    owners = np.where(is_shared, 0, owners[runs[:-1]])
    budget_deltas = -np.bincount(owners, minlength=len(names))
    budget_deltas[sketch_indices[1:]] += signatures.budgets
    owner_ids = names[1:].view(np.int64)
    budget_columns = {
        "part": owner_ids % n_partitions,
        "owner": owner_ids,
        "amount": budget_deltas[1:],
    }

    sort_keys = (keys >> 32).view(np.int64) % n_partitions * len(names) + owners
    order = np.argsort(sort_keys)
    runs = arrays.run_offsets(sort_keys[order])
    partitions, owners = np.divmod(sort_keys[order[runs[:-1]]], len(names))
    partition_runs = arrays.run_offsets(partitions)
    key_columns = {
        "part": partitions[partition_runs[:-1]],
        "keys": arrays.ragged_to_binary(
            keys.astype("<u4")[order], runs[partition_runs]
        ),
        "owners": arrays.ragged_to_binary(names[owners], partition_runs),
        "counts": arrays.ragged_to_binary(np.diff(runs).astype("<u4"), partition_runs),
    }
    return pa.concat_tables(
        [pa.table(budget_columns), pa.table(key_columns)], promote_options="default"
    )


def _reduce_block_keys(part: pa.Table) -> pa.Table:
    """Pass budget rows through, and add back 1 for each deducted key that another sketch shares."""
    counts, _ = arrays.arrow_to_ragged(part["counts"], "<u4")
    owners = np.repeat(arrays.arrow_to_ragged(part["owners"], "<i8")[0], counts)
    _, owners, runs, is_shared = _find_shared_keys(
        arrays.arrow_to_ragged(part["keys"], "<u4")[0], owners
    )
    shared_key_owners = owners[np.repeat(is_shared, np.diff(runs)) & (owners != 0)]
    adjustments = pa.table(
        {"owner": shared_key_owners, "amount": np.ones_like(shared_key_owners)}
    )
    return pa.concat_tables([part.select(["owner", "amount"]).drop_null(), adjustments])


def _find_candidate_sketches(
    texts: DataFrame, similarity: JaccardSimilarity, n_partitions: int
) -> DataFrame:
    """Return the ``owner`` of each sketch whose number of unique blocks is within its budget.

    An owner is the set's digest with the band in its lowest bit. Duplicates of a set sum to a
    multiple of its remaining budget (``balance``), and key collisions can only increase it.
    """

    def emit_block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shingles, offsets in _iter_shingled_chunks(batches, similarity.width):
            signatures = similarity.signatures(shingles, offsets)
            owner_ids = (
                _hash_shingle_sets(shingles, offsets)[signatures.rows] & ~1
                | signatures.bands & 1
            )
            yield from _partition_block_keys(
                signatures, owner_ids.view(np.uint64), n_partitions
            ).to_batches()

    schema = "part bigint, owner bigint, amount bigint, keys binary, owners binary, counts binary"
    partitions = group_by_tile(texts.mapInArrow(emit_block_keys, schema), "part")
    budget_deltas = partitions.applyInArrow(
        _reduce_block_keys, "owner bigint, amount bigint"
    )
    return (
        budget_deltas.groupBy("owner")
        .agg(F.sum("amount").alias("balance"))
        .where("balance >= 0")
    )


def _find_candidate_sets(
    texts: DataFrame, members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``set_id``, ``size`` and ``shingles`` of sets that pass the unique-block filter."""
    total_shingles = members.agg(F.sum("size")).first()[0] or 0
    n_partitions = max(
        get_shuffle_partitions(texts), total_shingles // SHINGLES_PER_CENSUS_PART + 1
    )
    candidate_digests = _find_candidate_sketches(
        texts, similarity, n_partitions
    ).selectExpr("owner | 1 AS digest")
    canonical_docs = members.where("size > 0 AND doc_id = set_id")
    canonical_docs = canonical_docs.selectExpr("doc_id", "digest_a | 1 AS digest")
    candidate_ids = stage(
        canonical_docs.join(candidate_digests, "digest", "left_semi").select("doc_id"),
        "contenders",
    )

    def emit_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, shingles, offsets in _iter_shingled_chunks(batches, similarity.width):
            sets = {
                "size": np.diff(offsets),
                "shingles": arrays.ragged_to_binary(shingles, offsets),
            }
            yield pa.record_batch({"set_id": rows["doc_id"], **sets})

    candidate_texts = join_staged_table(texts, candidate_ids, ["doc_id"], "left_semi")
    return stage(
        candidate_texts.mapInArrow(
            emit_shingle_sets, "set_id bigint, size bigint, shingles binary"
        ),
        "sets",
    )


def _build_prefix_buckets(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """List the ``bucket``s of each set's rarest shared blocks, with the number of ``rarer`` ones.

    Blocks shared by the same sets form one bucket. All sketches use the same bucket order, so two
    matching sets share a bucket where neither has more rarer blocks than the size of their
    symmetric difference.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.chunks(batch["shingles"]):
                signatures = similarity.signatures(
                    *arrays.arrow_to_ragged(batch["shingles"][rows], "<u8")
                )
                sketches = {
                    "set_id": batch["set_id"][rows].take(signatures.rows),
                    "band": signatures.bands,
                    "budget": signatures.budgets,
                    "keys": arrays.ragged_to_lists(
                        signatures.keys.view(np.int64), signatures.offsets
                    ),
                }
                yield pa.record_batch(sketches)

    sketches = sets.mapInArrow(
        compute_signatures,
        "set_id bigint, band bigint, budget bigint, keys array<bigint>",
    )
    blocks = sketches.selectExpr(
        "* EXCEPT (keys)", "size(keys) AS n_keys", "explode(keys) AS key"
    )
    bucket_id = F.xxhash64(F.min("set_id"), F.bit_xor(F.xxhash64("set_id"))).alias(
        "bucket"
    )
    shared_keys = (
        blocks.groupBy("key")
        .agg(F.count("*").alias("n_sets"), bucket_id)
        .where("n_sets > 1")
    )
    # Staging makes both sides of the join plain shuffles, so AQE can split skewed keys.
    sketch_cols = ["set_id", "band", "budget", "n_keys"]
    bucket_counts = (
        blocks.join(stage(shared_keys, "shared"), "key")
        .groupBy(*sketch_cols, "n_sets", "bucket")
        .count()
    )
    frequency_window = Window.partitionBy(*sketch_cols).orderBy(
        F.desc("n_sets"), "bucket"
    )
    ranked = bucket_counts.withColumn(
        "rarer", F.col("n_keys") - F.sum("count").over(frequency_window)
    )
    return stage(
        ranked.where("rarer <= budget").select("bucket", "set_id", "rarer"), "buckets"
    )


def _assign_leaders(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign each set a ``leader``: the set in its buckets with the fewest unique blocks."""
    unique_counts = buckets.groupBy("set_id").agg(F.min("rarer").alias("n_sole"))
    best = F.min(F.struct("n_sole", F.col("set_id").alias("leader"))).alias("best")
    bucket_leaders = stage(
        buckets.join(unique_counts, "set_id").groupBy("bucket").agg(best), "leading"
    )
    set_leaders = (
        buckets.join(bucket_leaders, "bucket")
        .groupBy("set_id")
        .agg(F.min("best").alias("best"))
    )
    sizes = sets.groupBy("set_id").agg(F.max("size").alias("size"))
    return stage(
        set_leaders.join(sizes, "set_id").select("set_id", "size", "best.leader"),
        "leaders",
    )


def _build_comparison_groups(
    buckets: DataFrame, groups: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Pair each ``group`` (build side) with the sets that share a bucket with it (probe side).

    For any two groups, the smaller probes the larger. A ``settled`` group is known to be
    connected, so its members are not compared with each other.
    """
    group_cols = ["group", "settled"]
    group_sizes = stage(groups.groupBy(*group_cols).count(), "groups")
    groups = stage(join_staged_table(groups, group_sizes, group_cols), "grouped")
    bucket_members = join_staged_table(buckets, groups, ["set_id"]).withColumn(
        "home", F.struct("count", *group_cols)
    )
    bucket_groups = bucket_members.groupBy("bucket", "count", *group_cols).agg(
        F.max("size").alias("largest"), F.min("rarer").alias("fewest")
    )
    bucket_groups = bucket_groups.select(
        "bucket", F.struct("count", *group_cols).alias("host"), "largest", "fewest"
    )
    candidates = bucket_members.join(stage(bucket_groups, "present"), "bucket").where(
        F.expr("home < host OR (home = host AND NOT settled)")
        & similarity.allows(
            F.greatest("rarer", "fewest"), F.col("size"), F.col("largest")
        )
    )
    probe_side = candidates.select(
        F.xxhash64("host.group", "host.settled"), "set_id", "size"
    )
    build_side = groups.select(F.xxhash64(*group_cols).alias("arena"), "set_id", "size")
    return _union_build_and_probe(build_side, probe_side.distinct())


def _union_build_and_probe(build_side: DataFrame, probe_side: DataFrame) -> DataFrame:
    return build_side.withColumn("hosts", F.lit(True)).union(
        probe_side.withColumn("hosts", F.lit(False))
    )


def _find_links_in_tile(
    tile: pa.Table, similarity: JaccardSimilarity, spanning: bool
) -> pa.Table:
    """Compare a tile's probe and build sides. If ``spanning``, skip pairs already connected."""
    ids = tile["set_id"].to_numpy()
    is_build = tile["hosts"].to_numpy()
    shingles, offsets = arrays.arrow_to_ragged(tile["shingles"], "<u8")
    sizes = np.diff(offsets)
    sketches = similarity.sketches(shingles, offsets, 2 * int(sizes.mean()))
    components, links = ids.copy(), []
    for a in np.flatnonzero(~is_build & (sizes > 0)):
        size_mask = similarity.allows(np.abs(sizes - sizes[a]), sizes, sizes[a])
        candidates = np.flatnonzero(
            is_build & size_mask & (components != components[a])
        )
        distances = hamming_distances(sketches[candidates], sketches[a])
        distance_mask = similarity.allows(distances, sizes[candidates], sizes[a])
        candidates = candidates[distance_mask][np.argsort(distances[distance_mask])]
        while len(candidates):
            b, candidates = candidates[0], candidates[1:]
            pair_shingles = [shingles[offsets[k] : offsets[k + 1]] for k in (a, b)]
            n_shared = len(np.intersect1d(*pair_shingles, assume_unique=True))
            if similarity.allows(
                sizes[a] + sizes[b] - 2 * n_shared, sizes[a], sizes[b]
            ):
                links.append(
                    (*sorted(ids[[a, b]]), n_shared, sizes[a] + sizes[b] - n_shared)
                )
                if spanning:
                    components[components == components[a]] = components[b]
                    candidates = candidates[components[candidates] != components[b]]
    columns = np.array(links, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), names=["a", "b", "n_shared", "n_union"])


def _verify(
    seats: DataFrame, sets: DataFrame, similarity: JaccardSimilarity, spanning: bool
) -> DataFrame:
    """Slice both sides of each comparison group and compare every build and probe slice pair.

    Slice size is bounded, and also limited to one shuffle partition's share of the input.
    """
    seats = stage(seats, "seats")
    weight = F.col("size") + _SET_WEIGHT
    partition_weight = (
        seats.agg(F.sum(weight)).first()[0] or 0
    ) // get_shuffle_partitions(seats)
    slice_weight = min(
        max(partition_weight, _MIN_SETS_PER_SLICE * _SET_WEIGHT), SHINGLES_PER_TILE_SIDE
    )

    def count_slices(side: str) -> Column:
        side_weight = F.when(F.expr(side), weight)
        return F.nullifzero(
            F.least(F.ceil(F.sum(side_weight) / slice_weight), F.count(side_weight))
        )

    def assign_slices(side: str, n_slices_col: str) -> Column:
        salt = assign_salt(["set_id"], n_slices_col)
        all_slices = F.sequence(F.lit(0), F.col(n_slices_col) - 1)
        return F.explode(F.when(F.expr(side), F.array(salt)).otherwise(all_slices))

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile, similarity, spanning)

    grids = seats.groupBy("arena").agg(
        count_slices("hosts").alias("n_i"), count_slices("!hosts").alias("n_j")
    )
    tiles = join_staged_table(seats, stage(grids.dropna(), "grids"), ["arena"])
    tiles = tiles.withColumn("i", assign_slices("hosts", "n_i")).withColumn(
        "j", assign_slices("!hosts", "n_j")
    )
    tiles = stage(tiles.select("arena", "i", "j", "hosts", "set_id"), "tiles")
    grouped = group_by_tile(
        join_staged_table(sets.drop("size"), tiles, ["set_id"]), "arena", "i", "j"
    )
    schema = "a bigint, b bigint, n_shared bigint, n_union bigint"
    return stage(grouped.applyInArrow(verify_tile, schema), "links")


@dataclass(frozen=True)
class JaccardJoin:
    """Join candidates for one corpus, used to compute connected components or all matching pairs.

    Null texts and texts without words have an empty shingle set and never match; rows with a null
    id never match either. Long texts are compared in full, and the threshold is inclusive.
    Rows that share an id are one node. Other columns are ignored; empty input gives empty output.
    """

    similarity: JaccardSimilarity
    members: DataFrame
    sets: DataFrame
    buckets: DataFrame
    leaders: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: JaccardSimilarity = JaccardSimilarity(),
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "JaccardJoin":
        """Sketch a corpus and find the candidate sets.

        The texts are read three times and never copied, so ``docs`` should be a stored table.
        """
        texts = limit_arrow_batch_size(select_texts(docs, id_col, text_col))
        members = _assign_set_ids(texts, similarity)
        sets = _find_candidate_sets(texts, members, similarity)
        buckets = _build_prefix_buckets(sets, similarity)
        return cls(similarity, members, sets, buckets, _assign_leaders(buckets, sets))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id`` for every row.

        ``component_id`` is the lowest id in the row's connected component, and ``set_id`` is the
        lowest id with an identical shingle set.
        """
        followers = self.leaders.where("set_id != leader").select(
            "leader", "set_id", "size"
        )
        comparisons = _union_build_and_probe(
            self.leaders.selectExpr("set_id AS arena", "set_id", "size"), followers
        )
        leader_components = label_components_by_min_node(
            _verify(comparisons, self.sets, self.similarity, True)
        )

        groups = join_staged_table(
            self.leaders,
            leader_components.toDF("set_id", "component"),
            ["set_id"],
            "left",
        )
        groups = groups.selectExpr(
            "set_id",
            "size",
            "coalesce(component, leader) AS group",
            "component IS NOT NULL AS settled",
        )
        comparisons = _build_comparison_groups(self.buckets, groups, self.similarity)
        remaining_links = _verify(comparisons, self.sets, self.similarity, True).select(
            "a", "b"
        )
        labels = label_components_by_min_node(
            remaining_links.union(leader_components)
        ).toDF("set_id", "component")
        return join_staged_table(self.members, labels, ["set_id"], "left").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, set_id) AS component_id",
            "set_id",
        )

    def links(self) -> DataFrame:
        """Return every matching pair of ``set_id``s, ``a < b``, with ``n_shared`` and ``n_union``.

        Unlike ``components``, this is quadratic in the size of a group of near-duplicates.
        """
        groups = self.leaders.selectExpr(
            "set_id", "size", "leader AS group", "false AS settled"
        )
        comparisons = _build_comparison_groups(self.buckets, groups, self.similarity)
        return _verify(comparisons, self.sets, self.similarity, False).distinct()


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id in each ``JaccardJoin`` component, preserving all columns.

    Rows with a null id and texts without words are kept. If a retained id is repeated with the
    same text, those rows are deduplicated to one.
    """
    join = JaccardJoin.of(docs, similarity, id_col=id_col, text_col=text_col)
    id_counts = (
        join.components()
        .dropna()
        .groupBy(F.col("doc_id").alias("id"), "component_id")
        .count()
    )
    duplicates = id_counts.where("id != component_id OR count > 1")
    duplicates = stage(
        duplicates.selectExpr("id", "id = component_id AS repeated"), "surplus"
    )
    keys = row_key(id_col, text_col)
    rows = docs.select(
        F.struct("*").alias("row"),
        column(id_col).alias("id"),
        keys["_row_hash"].alias("hash"),
    )
    unique_rows = join_staged_table(rows, duplicates.select("id"), ["id"], "left_anti")
    repeated_ids = duplicates.where("repeated").select("id")
    if repeated_ids.isEmpty():
        return unique_rows.select("row.*")
    deduplicated_rows = join_staged_table(
        rows, repeated_ids, ["id"], "left_semi"
    ).dropDuplicates(["id", "hash"])
    return unique_rows.unionByName(deduplicated_rows).select("row.*")
