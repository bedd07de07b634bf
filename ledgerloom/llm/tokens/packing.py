"""Pack documents into training sequences using best-fit decreasing (Ding et al., ICML 2024).

Only documents longer than a sequence are split. The pieces are hash-partitioned into pools of bounded size.
Each task packs one pool, longest piece first, placing each piece in the fullest sequence that can still hold it.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    desc,
    flatten,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.support.arrays import (
    from_lists,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    split_batches_by_key,
    to_lists,
)
from ledgerloom.llm.support.frames import cache_per_worker
from ledgerloom.llm.support.words import sanitize_text, limit_batch_bytes
from ledgerloom.llm.tokens.encoding import BatchEncoder, Encoding, compute_checksums
from ledgerloom.plans.skew import HotKeys

PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)
DOCUMENTS_PER_POOL = 20_000


class OpenSequences:
    """Partially filled sequences, indexed by a segment tree over their remaining capacity.

    Leaf `r` holds `r` if any sequence has exactly that capacity remaining, and 0 otherwise. Each internal node
    holds the maximum of its children. Best-fit lookups and updates both take O(log capacity) time.
    """

    def __init__(self, capacity: int):
        self._capacity, self._opened = capacity, 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fitting sequence and return the zero-based sequence index and the piece's offset."""
        if self._tree[1] >= length:
            remaining = self._tightest(length)
            sequence_index = self._with_room[remaining].pop()
            self._update(remaining)
        else:
            remaining = self._capacity
            sequence_index = self._opened
            self._opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(sequence_index)
            self._update(remaining - length)
        return sequence_index, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _update(self, remaining: int) -> None:
        tree, node = self._tree, self._leaves + remaining
        tree[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    capacity: int = 2048,
    with_ids: bool = True,
    pool_documents: int = DOCUMENTS_PER_POOL,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with its `sequence_id` and `offset`.

    Each row also has `doc_id`, the `piece` index, the `start` and `length` of its tokens within the document,
    their checksum `ids_crc32` and, if `with_ids` is set, the token `ids`. Pieces in a sequence are contiguous
    from offset 0. Every piece of a document except the last fills a whole sequence.

    A null or empty text yields one piece containing only the end-of-document token. Rows with a null or
    duplicate `doc_id` are packed normally, and other columns are ignored. Empty input yields no pieces.

    Pieces of equal length are ordered by `doc_id`, `piece` and checksum, so the result is independent of input
    partitioning, except that rows with a hot `doc_id` are salted by their input partition.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text"))
    doc_count = docs.count()
    pools = max(1, math.ceil(doc_count / pool_documents))
    salt = when(
        HotKeys.find(texts, ["doc_id"], doc_count).lane_count() > 1,
        spark_partition_id(),
    )
    pool_id = pmod(xxhash64("doc_id", "piece", "ids_crc32", salt), lit(pools)).cast(
        "int"
    )
    pieces = texts.mapInArrow(
        partial(_cut, cache_per_worker(docs.sparkSession, encoding.load), capacity),
        PIECE_SCHEMA,
    )
    pieces = pieces if with_ids else pieces.drop("ids")
    output_schema = pieces.withColumns(
        {name: lit(0).cast("long") for name in ("sequence_id", "offset")}
    ).schema
    return (
        pieces.withColumn("pool", pool_id)
        .repartitionById(pools, "pool")
        .sortWithinPartitions("pool", desc("length"), "doc_id", "piece", "ids_crc32")
        .mapInArrow(partial(_pack_pieces, capacity, pools), output_schema)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its unpadded `ids`, and its pieces' `doc_ids` and `offsets` for masking."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            flatten("parts.ids").alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _cut(
    load: Callable[[], BatchEncoder], capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = load()
    for batch in limit_batch_bytes(batches):
        ids, offsets = from_lists(encode(batch["text"]))
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = parent_indices(sizes_to_offsets(piece_counts))
        piece_indices = concat_ranges(0, piece_counts)
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": piece_lengths,
                "ids_crc32": compute_checksums(ids, sizes_to_offsets(piece_lengths)),
                "ids": to_lists(ids, sizes_to_offsets(piece_lengths)),
            }
        )


def _pack_pieces(
    capacity: int, pools: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a sorted stream of pieces, keeping only the remaining capacity of open sequences in memory."""
    sequences_by_pool = defaultdict(partial(OpenSequences, capacity))
    for batch in split_batches_by_key(batches, "pool"):
        pool_id = batch["pool"][0].as_py()
        sequence_indices, offsets = np.array(
            [
                sequences_by_pool[pool_id].place(length)
                for length in batch["length"].to_pylist()
            ]
        ).T
        with_sequence_ids = batch.drop_columns("pool").append_column(
            "sequence_id", pa.array(sequence_indices * pools + pool_id)
        )
        yield with_sequence_ids.append_column("offset", pa.array(offsets))
