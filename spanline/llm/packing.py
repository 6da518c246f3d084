"""Pack documents into fixed-length training sequences in document id order."""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.llm.arrays import (
    chunks,
    ragged_to_binary,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    arrow_to_ragged,
)
from spanline.llm.bpe import BytePairModel, EncodedBatch
from spanline.llm.frames import (
    limit_arrow_batch_size,
    get_shuffle_partitions,
    select_texts,
)
from spanline.operators.indexing import with_offsets
from spanline.storage.scratch import stage

# Shard size increases to stay within this limit, capping the broadcast shard boundaries at 8 MB.
MAX_SHARDS = 1_000_000
# A task plans at most this many tokens plus one document at a time, regardless of shard size.
TOKENS_PER_PLAN = 8_000_000

_PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)


@dataclass(frozen=True)
class PackingCosts:
    """Sequence length and the penalties for splitting a document, measured in padding tokens.

    Within a sentence, candidate cut points occur every ``stride`` tokens.
    """

    length: int = 2048
    between_sentences: int = 16
    within_sentence: int = 64
    stride: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.length:
            raise ValueError("stride must lie between 1 and length")


def find_optimal_cuts(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Return the minimum-cost cuts among ascending ``positions``, including the first and last.

    Each window holds at most ``length`` tokens and costs its padding plus the penalty of its
    closing cut. The total token count is fixed, so charging the full ``length`` per window is
    equivalent. The best predecessor is then a sliding-window minimum, which a monotonic queue
    provides in amortised constant time. Ties resolve to the latest predecessor.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for k in range(1, len(positions)):
        position = positions[k]
        while position - queue[0][1] > length:
            queue.popleft()
        cost, _, predecessors[k] = queue[0]
        cost += length + penalties[k]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, k))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[k] for k in reversed(cut_indices)]


def _plan_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, costs: PackingCosts
) -> np.ndarray:
    boundaries = np.sort(np.concatenate([doc_offsets, sentence_ends]))
    n_stride_cuts = (np.diff(boundaries) - 1) // costs.stride
    steps = concat_ranges(np.ones_like(n_stride_cuts), n_stride_cuts)
    stride_cuts = np.repeat(boundaries[:-1], n_stride_cuts) + costs.stride * steps
    positions = np.concatenate([doc_offsets, sentence_ends, stride_cuts])
    penalties = np.repeat(
        [0, costs.between_sentences, costs.within_sentence],
        [len(doc_offsets), len(sentence_ends), len(stride_cuts)],
    )
    order = np.argsort(positions)
    return np.array(
        find_optimal_cuts(
            positions[order].tolist(), penalties[order].tolist(), costs.length
        )
    )


def _build_token_columns(
    encoded: EncodedBatch, end_id: int, id_type: str
) -> dict[str, pa.Array]:
    """Return each text's token ids and the token offsets of its internal sentence boundaries."""
    token_offsets = encoded.token_offsets()
    doc_offsets = token_offsets[encoded.text_offsets]
    ids = np.insert(encoded.ids().astype(id_type), doc_offsets[1:], end_id)

    last_bytes = encoded.data[encoded.byte_offsets[1:] - 1]
    is_sentence_end = np.concatenate([[False], np.isin(last_bytes, list(b".!?\n"))])
    is_sentence_end[encoded.text_offsets] = False
    sentence_ends = np.flatnonzero(is_sentence_end)
    end_offsets = np.searchsorted(sentence_ends, encoded.text_offsets)
    relative_ends = (
        token_offsets[sentence_ends] - doc_offsets[offsets_to_row_indices(end_offsets)]
    )
    return {
        "ids": ragged_to_binary(ids, doc_offsets + np.arange(len(doc_offsets))),
        "sentence_ends": ragged_to_binary(relative_ends.astype("<u4"), end_offsets),
    }


def _iter_shard_runs(
    batches: Iterable[pa.RecordBatch], bytes_per_id: int
) -> Iterator[pa.Table]:
    """Regroup sorted rows into single-shard runs, independent of the input batch size."""
    buffered, current_shard, n_tokens = [], None, 0
    for batch in batches:
        sizes = pc.binary_length(batch["ids"]).to_pylist()
        start_row = 0
        for row, row_shard in enumerate(batch["shard"].to_pylist()):
            if n_tokens and (row_shard != current_shard or n_tokens >= TOKENS_PER_PLAN):
                yield pa.Table.from_batches([*buffered, batch[start_row:row]])
                buffered, start_row, n_tokens = [], row, 0
            current_shard = row_shard
            n_tokens = n_tokens + sizes[row] // bytes_per_id
        buffered.append(batch[start_row:])
    if n_tokens:
        yield pa.Table.from_batches(buffered)


def _pack_run(
    run: pa.Table, first_sequence_id: int, id_type: str, costs: PackingCosts
) -> pa.RecordBatch:
    ids, doc_offsets = arrow_to_ragged(run["ids"], id_type)
    sentence_ends, end_offsets = arrow_to_ragged(run["sentence_ends"], "<u4")
    cuts = _plan_cuts(
        doc_offsets,
        sentence_ends + doc_offsets[offsets_to_row_indices(end_offsets)],
        costs,
    )
    piece_offsets = np.sort(np.concatenate([doc_offsets, cuts]))
    piece_offsets = piece_offsets[run_offsets(piece_offsets)[:-1]]
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    sequence_indices = np.searchsorted(cuts, starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": run["doc_id"].combine_chunks().take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "ids": ragged_to_binary(ids.astype("<u4"), piece_offsets),
        }
    )


def _compute_shard_boundaries(texts: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the ids at which the cumulative corpus size crosses a multiple of the shard size.

    An id appears once for each of its rows that ends a shard.
    """
    sizes = texts.select(
        "order",
        (F.octet_length("text") + 1).alias("size"),
        F.spark_partition_id().alias("origin"),
    )
    sizes = stage(sizes, "sizes")
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    shard_size = max(shard_bytes, total_bytes // MAX_SHARDS + 1)
    byte_ranges = with_offsets(sizes, sizes.columns, {"byte": "size"})
    boundary_rows = byte_ranges.where(
        f"byte_start div {shard_size} < byte_stop div {shard_size}"
    )
    return np.sort(boundary_rows.select("order").toArrow()["order"].to_numpy())


def _assign_shards(rows: pa.RecordBatch, shard_boundaries: np.ndarray) -> np.ndarray:
    """Return each row's shard, using the salt to distribute ids that end multiple shards."""
    sort_keys = rows["order"].to_numpy()
    first_shard, stop_shard = (
        np.searchsorted(shard_boundaries, sort_keys, side) for side in ("left", "right")
    )
    return first_shard + rows["salt"].to_numpy() % np.maximum(
        stop_shard - first_shard, 1
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    costs: PackingCosts = PackingCosts(),
    end_id: int = 1,
    shard_bytes: int = 2 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. A
    piece stores ``length`` tokens from position ``start`` as little-endian 32-bit ``ids``, placed
    at ``offset`` in sequence ``sequence_id``. Sequence id order preserves document id order.

    The corpus is split into shards of consecutive ids with about ``shard_bytes`` of text each, and
    tokens are shuffled once. Within a shard, dynamic programming minimises padding plus cut
    penalties. A sequence id is ``shard << 32`` plus a counter, so the ids are not contiguous.

    Null or empty texts encode to just ``end_id``, and long texts span multiple sequences. Null ids
    sort first. Rows with duplicate ids are all packed, ordered by token bytes within each shard.
    If they fill multiple shards, they are salted by text and input partition to avoid skew. This
    is the only case where the result depends on input partitioning. Other columns are ignored, and
    empty input produces empty output.
    """
    texts = limit_arrow_batch_size(select_texts(docs, id_col, text_col))
    texts = texts.withColumn("order", F.coalesce("doc_id", F.lit(-(2**63))))
    tokenizer = BytePairModel(tokenizer_path)
    id_type = "<u2" if max(tokenizer.n_ids - 1, end_id) < 1 << 16 else "<u4"
    shard_boundaries = _compute_shard_boundaries(texts, shard_bytes)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunks(batch["text"]):
                tokens = _build_token_columns(
                    tokenizer.encode(batch["text"][row_slice]), end_id, id_type
                )
                shards = _assign_shards(batch[row_slice], shard_boundaries)
                yield pa.record_batch(
                    {"shard": shards, "doc_id": batch["doc_id"][row_slice], **tokens}
                )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for run in _iter_shard_runs(batches, np.dtype(id_type).itemsize):
            pieces = _pack_run(
                run,
                max(next_sequence_id, run["shard"][0].as_py() << 32),
                id_type,
                costs,
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    tokens = texts.withColumn(
        "salt", F.xxhash64("text", F.spark_partition_id())
    ).mapInArrow(
        tokenize_batches,
        "shard bigint, doc_id bigint, ids binary, sentence_ends binary",
    )
    sharded_tokens = tokens.repartition(get_shuffle_partitions(docs), "shard")
    return sharded_tokens.sortWithinPartitions("shard", "doc_id", "ids").mapInArrow(
        pack_batches, _PIECES
    )


def assemble_sequences(
    pieces: DataFrame, *, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into ``sequence_id``, ``n_tokens``, ``doc_ids`` and padded 32-bit ``ids``.

    A sequence is padded to ``length`` unless its token count is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_ids = F.rpad(ids, 4 * length, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )
