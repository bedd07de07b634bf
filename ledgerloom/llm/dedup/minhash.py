"""MinHash LSH banding of shingle sets (Broder, 1997), with exact Jaccard verification of candidate pairs."""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, size

from ledgerloom.llm.support.arrays import (
    UnionFind,
    factorize,
    from_lists,
    mix64,
    parent_indices,
    run_offsets,
)
from ledgerloom.llm.support.components import match_within_buckets
from ledgerloom.llm.support.frames import materialize
from ledgerloom.plans.scratch import MaterializedTable
from ledgerloom.plans.skew import lookup_join

# Sets with more shingles than this are weighted proportionally, so fewer of them fit in a block.
TYPICAL_SHINGLE_COUNT = 500
MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are candidates if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that reaches `recall` for pairs at exactly `similarity`."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of band keys for each non-empty list of shingle hashes."""
        hashes32, keys = shingles.astype(np.uint32), []
        multipliers = mix64(np.arange(self.bands * self.rows)).astype(np.uint32) | 1
        for band, band_multipliers in enumerate(
            multipliers.reshape(self.bands, self.rows)
        ):
            key = np.full(len(offsets) - 1, band, np.uint64)
            for multiplier in band_multipliers:
                key = mix64(
                    key, np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
                )
            keys.append(key)
        return np.column_stack(keys).view(np.int64)


def find_jaccard_edges(
    members: DataFrame, similarity: float, block_size: int
) -> MaterializedTable:
    """Return edges connecting `node` values that share a `bucket` and whose `shingles` meet the Jaccard threshold."""
    load = greatest(size("shingles") / TYPICAL_SHINGLE_COUNT, lit(1.0)) / block_size
    return match_within_buckets(
        members,
        partial(_match_tiles, similarity),
        load,
        partial(_prune_candidates, similarity),
    )


def _prune_candidates(similarity: float, members: DataFrame) -> DataFrame:
    """Drop sets with too many unique shingles to reach the threshold, such as filled-in copies of the same form.

    Shingles unique to either set count toward the union but not the intersection, which bounds Jaccard similarity.
    """
    shingles = members.dropDuplicates(["node"]).select(
        "node", explode("shingles").alias("shingle")
    )
    frequencies = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), count("*").alias("holders")
    )
    unique_counts = materialize(
        frequencies.filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("private"))
    ).rows
    candidates = members.join(unique_counts, "node", "left").fillna(0, "private")
    min_unique_counts = materialize(
        candidates.groupBy("bucket").agg(F.min("private").alias("fewest"))
    )
    upper_bound = (size("shingles") - col("private")) / (
        size("shingles") + col("fewest")
    )
    return (
        lookup_join(candidates, min_unique_counts, ["bucket"])
        .filter(upper_bound >= similarity)
        .select(members.columns)
    )


def _match_tiles(similarity: float, tiles: pa.RecordBatch) -> pa.RecordBatch:
    shingles, offsets = from_lists(tiles["shingles"])
    nodes, node_indices = np.unique(tiles["node"].to_numpy(), return_inverse=True)
    union_find = UnionFind(len(nodes))
    for start, stop in pairwise(run_offsets(tiles["tile"].to_numpy())):
        sizes = np.diff(offsets[start : stop + 1])
        intersections = _intersection_sizes(
            shingles[offsets[start] : offsets[stop]],
            offsets[start : stop + 1] - offsets[start],
        )
        left, right = np.nonzero(
            intersections / (sizes[:, None] + sizes - intersections) >= similarity
        )
        union_find.join(node_indices[start + left], node_indices[start + right])
    return union_find.links(nodes)


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a tile's pairwise intersection sizes as its shared-shingle incidence matrix times its transpose."""
    n_sets = len(offsets) - 1
    codes = factorize(shingles)
    is_shared = np.bincount(codes) > 1
    rows = parent_indices(offsets)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    intersections = np.zeros((n_sets, n_sets), np.int32)
    width = max(1, min(MAX_MATRIX_CELLS // n_sets, is_shared.sum()))
    for chunk in range(math.ceil(is_shared.sum() / width)):
        incidence = np.zeros((n_sets, width), np.float32)
        in_chunk = columns // width == chunk
        incidence[rows[in_chunk], columns[in_chunk] % width] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections
