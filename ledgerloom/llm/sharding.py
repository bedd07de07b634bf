"""Deterministic shuffling and sharding using a Feistel permutation of row numbers (Black and Rogaway, 2002).

Rows are numbered in ID order. The permutation maps row number `n` to a position, and position `p` is slot
`p // num_shards` of shard `p % num_shards`. Both directions are pure arithmetic, so a data loader needs only the
seed and the row count to locate a row or determine which row comes next.
"""

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, asc, asc_nulls_last, col, expr

from ledgerloom.llm.support.arrays import mix64
from ledgerloom.llm.support.frames import EAGER_SHUFFLE_CLEANUP_CONF, Carried, row_hash
from ledgerloom.plans.ordering import with_row_numbers
from ledgerloom.session import using_settings
from ledgerloom.storage import Folder, OwnedFolder

FEISTEL_ROUNDS = 8
WRITE_PASSES = 3


@dataclass(frozen=True)
class Permutation:
    """A seeded pseudorandom permutation of the integers in `[0, size)`."""

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        return self._walk(row_numbers, self._keys())

    def row_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers (the inverse of `positions`)."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return mix64(np.arange(FEISTEL_ROUNDS), self.seed)

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply cycle walking: re-encrypt each value until it is in range. The cipher's domain is under `4 * size`."""
        values = np.array(indices, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._encipher(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

    def _encipher(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel rounds. The halves are swapped at the end, so reversing the keys decrypts."""
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        left = values >> half_bits
        right = values % 2**half_bits
        for key in round_keys:
            left, right = right, left ^ (mix64(right, key) % 2**half_bits)
        return right << half_bits | left


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add `row_no`, `shard` and `slot`. Slots are contiguous from 0, and shard sizes differ by at most one row.

    The result depends on the rows and the seed, not on row order or partitioning. Only `doc_id` is required, and
    text content is unrestricted. Null IDs sort last, ties are broken by row hash, and each duplicate row gets its
    own slot. Existing columns with the output names are overwritten. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    carried = Carried.of(docs, "doc_id")
    hashed_df = carried.rows.withColumn("hash", row_hash(carried.rows))
    numbered = with_row_numbers(hashed_df, asc_nulls_last("doc_id"), asc("hash"))
    permutation = Permutation(numbered.count, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    sharded_df = numbered.rows.withColumn("position", permute("row_no")).withColumns(
        {
            "shard": (col("position") % num_shards).cast("int"),
            "slot": expr(f"position div {num_shards}"),
        }
    )
    return carried.restore(sharded_df, "row_no", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory, with one `shard=N` partition per shard.

    The number of tasks writing a shard scales with its size. Reading its files in name order yields its slots in
    ascending order.

    Shards are sorted in several passes, each of which cleans up its shuffle files. This avoids a third full copy on
    disk alongside the numbered rows and the output. The directory appears only after all passes complete.
    """
    spark = sharded_df.sparkSession
    target_dir = Folder(spark, path)
    if target_dir.exists():
        raise FileExistsError(path)
    staging_dir = OwnedFolder(spark, f"{target_dir.uri()}.pending-{uuid.uuid4().hex}")
    try:
        with using_settings(spark, EAGER_SHUFFLE_CLEANUP_CONF):
            for pass_index in range(WRITE_PASSES):
                sorted_df = sharded_df.filter(
                    col("shard") % WRITE_PASSES == pass_index
                ).orderBy("shard", "slot")
                sorted_df.write.parquet(
                    staging_dir.uri(), mode="append", partitionBy="shard"
                )
        staging_dir.rename(path)
    finally:
        staging_dir.remove()
