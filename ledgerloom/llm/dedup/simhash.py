"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Fingerprints within Hamming distance d differ by at most d / 2 bits in one of their two segments. Each fingerprint
therefore probes a small Hamming ball around each segment, and candidates are verified against the full distance.
The hash tables are partitioned into cells by half of a segment's bits, using enough partitionings that every
probe falls within some cell. Hamming balls are thus enumerated inside tasks and never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnull,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ledgerloom.llm.support.arrays import (
    UnionFind,
    factorize,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_size,
)
from ledgerloom.llm.support.components import (
    match_within_buckets,
    aggregate_over_components,
)
from ledgerloom.llm.support.frames import Carried, row_hash, materialize
from ledgerloom.llm.support.words import map_texts, to_list
from ledgerloom.plans.scratch import MaterializedTable
from ledgerloom.plans.skew import lookup_join, salted_join

SEGMENT_BITS = 32
SHINGLE_SEED = 42
# Number of shingles, probes or table matches that a task processes at a time.
CHUNK_SIZE = 500_000


@dataclass(frozen=True)
class SimHashPolicy:
    """SimHash settings. `block_size` is the number of fingerprints indexed per task and does not affect results."""

    shingle_words: int = 4
    max_distance: int = 4
    block_size: int = 1_000_000


@dataclass(frozen=True)
class ProbePlan:
    """One partitioning of a segment's hash table: the cell bitmask and the XOR masks that probe the other bits."""

    shift: int
    cell_bits: int
    flips: tuple[int, ...]


def fingerprint(text: Column | str = "text", shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash, setting each bit that is set in over half of its XXH64 shingle hashes.

    Shingles are ASCII-lowercased, space-joined words, weighted by frequency. Text shorter than `shingle_words` is
    a single shingle. Null text and text without words have fingerprint 0.
    """
    return map_texts(
        partial(map, partial(_compute_fingerprints, shingle_words)), "long", text
    )


def group_near_duplicates(
    docs: DataFrame, policy: SimHashPolicy = SimHashPolicy()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the smallest id in the near-duplicate connected component.

    Produces one row per input row, including duplicates, and ignores other columns. Null and blank texts have
    fingerprint 0 and match like any other. Null ids are included, but `component_id` is null only if every id in
    the component is null.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", policy.shingle_words).alias("node"))
    )
    labels = _min_per_component(fingerprints.rows, col("doc_id"), policy)
    labelled = salted_join(
        fingerprints.rows, labels, ["node"], fact_count=fingerprints.count
    )
    return labelled.select(
        "doc_id",
        col("node").alias("fingerprint"),
        col("smallest").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, policy: SimHashPolicy = SimHashPolicy()
) -> DataFrame:
    """Keep only the row with the smallest id in each `group_near_duplicates` component, with all its columns.

    Null ids sort last, ties are broken by row hash, and identical rows are deduplicated. All null and blank
    texts belong to one group. Empty input produces empty output.
    """
    carried = Carried.of(docs, "doc_id", "text")
    rank = struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        row_hash(carried.rows).alias("hash"),
    )
    ranked = carried.rows.withColumn("rank", rank)
    fingerprints = materialize(
        ranked.groupBy(
            "rank", fingerprint("text", policy.shingle_words).alias("node")
        ).count()
    )
    labels = _min_per_component(fingerprints.rows, col("rank"), policy)
    labelled = salted_join(
        fingerprints.rows, labels, ["node"], fact_count=fingerprints.count
    )
    is_canonical = (col("rank") == col("smallest")).alias("wins")
    # Most rows are canonical and have no exact duplicate, so the lookup table only holds the exceptions.
    duplicates = materialize(
        labelled.filter(~is_canonical | (col("count") > 1)).select(
            "rank", is_canonical
        ),
        twins=count_if("wins"),
    )
    deduplicated = lookup_join(ranked, duplicates, ["rank"], "anti")
    if duplicates.metrics["twins"]:
        canonical_copies = lookup_join(
            ranked, materialize(duplicates.rows.filter("wins")), ["rank"], "semi"
        )
        deduplicated = deduplicated.unionByName(
            canonical_copies.dropDuplicates(["rank"])
        )
    return carried.restore(deduplicated)


def find_hamming_edges(
    fingerprints: DataFrame, policy: SimHashPolicy = SimHashPolicy()
) -> MaterializedTable:
    """Return edges connecting distinct fingerprints in `node` that are within the policy's Hamming distance."""
    plans = build_probe_plans(policy.max_distance)
    cells = [
        shiftrightunsigned("node", probe_plan.shift).bitwiseAND(probe_plan.cell_bits)
        for probe_plan in plans
    ]
    members = fingerprints.select(
        "node", posexplode(array(*cells)).alias("route", "cell")
    )
    members = members.select("node", "route", xxhash64("route", "cell").alias("bucket"))
    return match_within_buckets(
        members,
        partial(_match_cells, plans, policy.max_distance),
        lit(1 / policy.block_size),
    )


def build_probe_plans(max_distance: int) -> list[ProbePlan]:
    """Build probe plans whose XOR masks together cover both segments' Hamming balls exactly once."""
    plans = []
    # The radii sum to max_distance - 1, so a matching pair cannot exceed both (pigeonhole principle).
    for shift, radius in (
        (0, max_distance // 2),
        (SEGMENT_BITS, (max_distance - 1) // 2),
    ):
        bits = [1 << position for position in range(SEGMENT_BITS)]
        flips = [
            sum(flipped_bits)
            for distance in range(radius + 1)
            for flipped_bits in combinations(bits, distance)
        ]
        bit_groups = [sum(bits[start :: 2 * radius]) for start in range(2 * radius)]
        for free_groups in combinations(bit_groups, radius) if flips else ():
            cell_bits = sum(bits) - sum(free_groups)
            plans.append(
                ProbePlan(
                    shift,
                    cell_bits,
                    tuple(flip for flip in flips if not flip & cell_bits),
                )
            )
            flips = [flip for flip in flips if flip & cell_bits]
    return plans


def _min_per_component(
    fingerprints: DataFrame, value: Column, policy: SimHashPolicy
) -> DataFrame:
    """Return each fingerprint's component minimum as `smallest`, deduplicating fingerprints before the search."""
    distinct = materialize(
        fingerprints.groupBy("node").agg(F.min(value).alias("smallest"))
    ).rows
    return aggregate_over_components(
        distinct, find_hamming_edges(distinct, policy), smallest=F.min
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    lowercased = to_list(pc.ascii_lower(texts).cast(pa.large_binary()))
    normalized = [b" ".join([*text.split(), b""]) for text in lowercased]
    buffer = b"".join(normalized)
    word_counts = np.array([text.count(b" ") for text in normalized])
    word_starts = np.concatenate(
        [[0], np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord(" ")) + 1]
    )
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    text_indices = parent_indices(sizes_to_offsets(shingle_counts))
    shingle_starts = concat_ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)

    bit_counts = np.zeros((len(texts), 64))
    for offset in range(0, len(text_indices), CHUNK_SIZE):
        chunk_text_indices = text_indices[offset : offset + CHUNK_SIZE]
        chunk_starts = shingle_starts[offset : offset + CHUNK_SIZE]
        bounds = zip(
            word_starts[chunk_starts].tolist(),
            (word_starts[chunk_starts + widths[chunk_text_indices]] - 1).tolist(),
        )
        hashes = [
            xxhash.xxh64_intdigest(buffer[start:end], SHINGLE_SEED)
            for start, end in bounds
        ]
        bit_counts += _bit_counts(
            np.array(hashes, "<u8"), chunk_text_indices, len(texts)
        )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _bit_counts(hashes: np.ndarray, text_indices: np.ndarray, texts: int) -> np.ndarray:
    """Count how often each bit is set in each text's hashes, using one histogram per byte position."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = text_indices * 256
    histograms = (
        np.bincount(bin_offsets + byte, minlength=texts * 256)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    return np.hstack(
        [histogram.reshape(texts, 256) @ byte_to_bits for histogram in histograms]
    )


def _match_cells(
    plan: Sequence[ProbePlan], max_distance: int, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    nodes = tiles["node"].to_numpy()
    plan_indices = tiles["route"].to_numpy()
    fingerprints = nodes.view(np.uint64)
    tile_codes = factorize(tiles["tile"].to_numpy())
    union_find = UnionFind(len(nodes))
    for plan_index, probe_plan in enumerate(plan):
        rows = np.flatnonzero(plan_indices == plan_index)
        keys = tile_codes[rows] << SEGMENT_BITS | (nodes[rows] >> probe_plan.shift) & (
            2**SEGMENT_BITS - 1
        )
        order = np.argsort(keys)
        rows = rows[order]
        for query_indices, match_indices in _probe_table(
            keys[order], np.array(probe_plan.flips)
        ):
            left = rows[query_indices]
            right = rows[match_indices]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            union_find.join(left[is_match], right[is_match])
    return union_find.links(nodes)


def _probe_table(
    keys: np.ndarray, flips: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs into the sorted `keys` whose XOR is in `flips`. Each pair is probed from the lower key."""
    for chunk in slice_by_size(np.full(len(keys), len(flips)), CHUNK_SIZE):
        probes = keys[chunk, None] ^ flips
        is_forward = probes >= keys[chunk, None]
        query_indices = np.nonzero(is_forward)[0] + chunk.start
        probe_keys = probes[is_forward]
        starts = np.searchsorted(keys, probe_keys)
        is_hit = keys[np.minimum(starts, len(keys) - 1)] == probe_keys
        query_indices = query_indices[is_hit]
        starts = starts[is_hit]
        sizes = np.searchsorted(keys, probe_keys[is_hit], "right") - starts
        for hit_chunk in slice_by_size(sizes, CHUNK_SIZE):
            yield np.repeat(query_indices[hit_chunk], sizes[hit_chunk]), concat_ranges(
                starts[hit_chunk], sizes[hit_chunk]
            )
