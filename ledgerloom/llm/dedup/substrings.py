"""Substring deduplication across documents, using paragraph-level MinHash LSH.

Paragraphs that collide in an LSH band are verified by the exact Jaccard similarity of their shingles, and each
connected component is kept only in its earliest document.

Paragraph matching misses passages that are quoted inside a longer paragraph or span several short ones. To catch
these, an extra band holds the MinHash of every sliding window of `passage_words` words (winnowing; Schleimer,
Wilkerson and Aiken, SIGMOD 2003). This fingerprint changes only about every 18 words, and identical windows always
collide. Colliding windows are then compared in full. A shorter text is one window, so its duplicates are found too.

The first pass reduces the corpus to hashes. Only documents with a collision are processed again.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    isnotnull,
    when,
    xxhash64,
)

from ledgerloom.llm.dedup.minhash import Banding, find_jaccard_edges
from ledgerloom.llm.dedup.sketches import HashedTexts, distinct_lists, is_in_list
from ledgerloom.llm.support.arrays import parent_indices, list_sums, to_lists
from ledgerloom.llm.support.components import (
    filter_bucket_collisions,
    aggregate_over_components,
)
from ledgerloom.llm.support.frames import Carried, document_rank, materialize
from ledgerloom.llm.support.words import (
    WORD,
    apply_text_edits,
    sanitize_text,
    limit_batch_bytes,
    to_list,
)
from ledgerloom.plans.scratch import MaterializedTable
from ledgerloom.plans.skew import lookup_join

SKETCH_SCHEMA = "doc long, paragraphs array<struct<node: long, bands: array<long>>>, anchors array<long>"
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
COUNT_COLUMNS = ("n_repeated_words", "n_removed_words", "n_removed_paragraphs")


@dataclass(frozen=True)
class SubstringPolicy:
    """Configuration for substring deduplication.

    A paragraph is a line, or a run of shorter lines, with at least `paragraph_words` words. A shorter text counts as
    one paragraph. Short fragments next to a paragraph, such as headings, are removed only as part of a duplicate
    passage or a fully duplicated text. Fragments that repeat on their own are left to line deduplication.

    The LSH bands are tuned to find a pair at exactly `min_similarity` with probability `min_recall`. `block_size` is
    the number of paragraphs that a task compares at once; it does not affect the result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    min_recall: float = 0.999
    max_hashes: int = 64
    paragraph_words: int = 20
    passage_words: int = 50
    anchor_words: int = 16
    block_size: int = 500

    def __post_init__(self):
        if (
            self.paragraph_words < self.shingle_words
            or self.passage_words < self.anchor_words
        ):
            raise ValueError("a paragraph must hold a shingle, and a passage an anchor")


def drop_repeated_substrings(
    docs: DataFrame, policy: SubstringPolicy = SubstringPolicy()
) -> DataFrame:
    """Remove paragraphs and passages from `text` that also occur in a document with a smaller id. All rows are kept.

    Adds `n_repeated_words` (shared with any other document), `n_removed_words`, `n_removed_paragraphs` and
    `removed_spans` (code point offsets into the original text). Words are compared exactly, ignoring whitespace.

    Repeats within a document are not removed, and rows with the same id, including duplicate rows, count as one
    document. Rows with a null id rank last, ordered by text hash. Null text stays null, and a later duplicate of an
    entire text becomes empty. Other columns pass through unchanged. Empty input produces empty output.
    """
    carried = Carried.of(docs, "doc_id", "text")
    keyed_df = carried.rows.withColumns(
        {"doc": document_rank(), "text_hash": xxhash64("text")}
    )
    duplicate_spans = _find_duplicate_spans(
        keyed_df.select("doc", "text_hash", sanitize_text("text")), policy
    )
    deduped_df = lookup_join(
        keyed_df, duplicate_spans, ["doc", "text_hash"], "left"
    ).withColumns(
        {
            "text": apply_text_edits(_remove_spans, "removed_spans"),
            "removed_spans": coalesce("removed_spans", array()),
        }
    )
    return carried.restore(
        deduped_df.fillna(0, COUNT_COLUMNS), *COUNT_COLUMNS, "removed_spans"
    )


def _find_duplicate_spans(
    texts_df: DataFrame, policy: SubstringPolicy
) -> MaterializedTable:
    banding = Banding.tuned(policy.min_similarity, policy.min_recall, policy.max_hashes)
    sketches = materialize(
        texts_df.mapInArrow(partial(_compute_sketches, policy, banding), SKETCH_SCHEMA)
    )
    paragraphs_df = sketches.rows.select("doc", inline("paragraphs"))
    candidate_nodes_df = materialize(_find_candidate_paragraphs(paragraphs_df)).rows
    doc_nodes_df = materialize(
        paragraphs_df.select("doc", "node").join(candidate_nodes_df, "node", "semi")
    ).rows
    anchors_df = filter_bucket_collisions(
        sketches.rows.select("doc", explode("anchors").alias("bucket")), "doc"
    )
    anchors_df = materialize(
        anchors_df.groupBy("doc").agg(collect_set("bucket").alias("anchors"))
    ).rows
    sketches.discard()

    candidate_ids = materialize(
        doc_nodes_df.select("doc").union(anchors_df.select("doc")).distinct()
    )
    candidate_docs = materialize(
        lookup_join(texts_df, candidate_ids, ["doc"], "semi").join(
            anchors_df, "doc", "left"
        )
    )
    match_tables = [
        materialize(
            _resolve_duplicate_paragraphs(
                candidate_docs.rows, candidate_nodes_df, doc_nodes_df, policy
            )
        ),
        materialize(_resolve_duplicate_windows(candidate_docs.rows, policy)),
    ]
    joined_df = candidate_docs.rows.join(match_tables[0].rows, "doc", "left").join(
        match_tables[1].rows, "doc", "left"
    )
    long_fields = ", ".join(
        f"{name} long" for name in ("doc", "text_hash", *COUNT_COLUMNS)
    )
    spans_df = joined_df.mapInArrow(
        partial(_cut, policy),
        f"{long_fields}, removed_spans array<struct<start: long, end: long>>",
    )
    duplicate_spans = materialize(
        spans_df.filter(col("n_repeated_words") > 0).dropDuplicates(
            ["doc", "text_hash"]
        )
    )
    for table in (candidate_docs, *match_tables):
        table.discard()
    return duplicate_spans


def _find_candidate_paragraphs(paragraphs_df: DataFrame) -> DataFrame:
    """Return `first`, `last` and `buckets` for each distinct paragraph in several documents or with an LSH collision."""
    collisions_df = filter_bucket_collisions(
        paragraphs_df.select("node", explode("bands").alias("bucket")), "node"
    )
    buckets_df = collisions_df.groupBy("node").agg(
        collect_set("bucket").alias("buckets")
    )
    nodes_df = paragraphs_df.groupBy("node").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last")
    )
    return nodes_df.join(buckets_df, "node", "left").filter(
        (col("first") < col("last")) | isnotnull("buckets")
    )


def _resolve_duplicate_paragraphs(
    candidate_docs_df: DataFrame,
    candidate_nodes_df: DataFrame,
    doc_nodes_df: DataFrame,
    policy: SubstringPolicy,
) -> DataFrame:
    """Return each document's `shared_paragraphs` and the subset to remove, `lost_paragraphs`.

    A paragraph is removed if its connected component also occurs in an earlier document.
    """
    shingles_df = candidate_docs_df.select("text").mapInArrow(
        partial(_shingle_sets, policy), "node long, shingles array<long>"
    )
    colliding_df = candidate_nodes_df.filter(isnotnull("buckets")).select(
        "node", "buckets"
    )
    candidates = materialize(
        shingles_df.dropDuplicates(["node"]).join(colliding_df, "node")
    )
    bucket_members_df = candidates.rows.select(
        "node", "shingles", explode("buckets").alias("bucket")
    )
    edges = find_jaccard_edges(
        bucket_members_df, policy.min_similarity, policy.block_size
    )
    candidates.discard()
    components_df = aggregate_over_components(
        candidate_nodes_df.drop("buckets"), edges, first=F.min, last=F.max
    )
    shared_df = doc_nodes_df.join(
        materialize(components_df.filter(col("first") < col("last"))).rows, "node"
    )
    to_remove = collect_set(when(col("doc") > col("first"), col("node")))
    return shared_df.groupBy("doc").agg(
        collect_set("node").alias("shared_paragraphs"),
        to_remove.alias("lost_paragraphs"),
    )


def _resolve_duplicate_windows(
    candidate_docs_df: DataFrame, policy: SubstringPolicy
) -> DataFrame:
    """Return the colliding windows that first occur in each document.

    `sole_windows` are unique to the document, and `lent_windows` also occur in later ones. All its other colliding
    windows are removed, so a passage shared by many documents never has to be joined back to them.
    """
    windows_df = candidate_docs_df.mapInArrow(
        partial(_colliding_windows, policy), "doc long, windows array<long>"
    )
    is_unique = col("doc") == col("last")
    return (
        windows_df.select("doc", explode("windows").alias("window"))
        .groupBy("window")
        .agg(F.min("doc").alias("doc"), F.max("doc").alias("last"))
        .groupBy("doc")
        .agg(
            collect_list(when(is_unique, col("window"))).alias("sole_windows"),
            collect_list(when(~is_unique, col("window"))).alias("lent_windows"),
        )
    )


def _compute_sketches(
    policy: SubstringPolicy, banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches):
        texts = HashedTexts.of(batch["text"])
        paragraphs = texts.paragraphs(policy.paragraph_words, policy.shingle_words)
        windows = texts.windows(policy.passage_words)
        band_keys = banding.keys(*texts.shingles(paragraphs, policy.shingle_words))
        bands = to_lists(
            band_keys.ravel(), np.arange(len(band_keys) + 1) * banding.bands
        )
        paragraph_sketches = pa.StructArray.from_arrays(
            [paragraphs.key, bands], ["node", "bands"]
        )
        anchors = texts.anchors(windows, policy.passage_words, policy.anchor_words)
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "paragraphs": to_lists(
                    paragraph_sketches,
                    np.searchsorted(paragraphs.text, np.arange(len(batch) + 1)),
                ),
                "anchors": distinct_lists(anchors, windows.text, len(batch)),
            }
        )


def _shingle_sets(
    policy: SubstringPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches):
        texts = HashedTexts.of(batch["text"])
        paragraphs = texts.paragraphs(policy.paragraph_words, policy.shingle_words)
        shingles, offsets = texts.shingles(paragraphs, policy.shingle_words)
        shingle_sets = distinct_lists(
            shingles, parent_indices(offsets), len(paragraphs.key)
        )
        yield pa.record_batch({"node": paragraphs.key, "shingles": shingle_sets})


def _colliding_windows(
    policy: SubstringPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches):
        texts = HashedTexts.of(batch["text"])
        windows = texts.anchored_windows(
            policy.passage_words, policy.anchor_words, batch["anchors"]
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "windows": distinct_lists(windows.key, windows.text, len(batch)),
            }
        )


def _cut(
    policy: SubstringPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches):
        texts = HashedTexts.of(batch["text"])
        paragraphs = texts.paragraphs(policy.paragraph_words, policy.shingle_words)
        windows = texts.anchored_windows(
            policy.passage_words, policy.anchor_words, batch["anchors"]
        )
        shared_windows = ~is_in_list(windows.key, windows.text, batch["sole_windows"])
        removed_windows = shared_windows & ~is_in_list(
            windows.key, windows.text, batch["lent_windows"]
        )
        shared_paragraphs = is_in_list(
            paragraphs.key, paragraphs.text, batch["shared_paragraphs"]
        )
        removed_paragraphs = is_in_list(
            paragraphs.key, paragraphs.text, batch["lost_paragraphs"]
        )
        repeated = texts.cover(windows, shared_windows) | texts.cover(
            paragraphs, shared_paragraphs
        )
        removed = texts.cover(windows, removed_windows) | texts.cover(
            paragraphs, removed_paragraphs
        )
        spans = map(
            _get_removal_spans,
            to_list(batch["text"]),
            np.split(removed, texts.text_offsets[1:-1]),
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "text_hash": batch["text_hash"],
                "n_repeated_words": list_sums(repeated, texts.text_offsets),
                "n_removed_words": list_sums(removed, texts.text_offsets),
                "n_removed_paragraphs": np.bincount(
                    paragraphs.text[removed_paragraphs], minlength=len(batch)
                ),
                "removed_spans": pa.array(spans, SPANS_TYPE),
            }
        )


def _get_removal_spans(text: str, removed: np.ndarray) -> list[tuple[int, int]]:
    """Return a span for each run of removed words, including the whitespace on the side with fewer newlines.

    A run at the start of the text includes both sides, and a run at the end includes the preceding whitespace.
    """
    if not removed.any():
        return []
    # Gap `i` precedes word `i`; the final gap follows the last word.
    boundaries = np.fromiter(
        (offset for word in WORD.finditer(text) for offset in word.span()), np.int64
    )
    gaps = np.concatenate([[0], boundaries, [len(text)]]).reshape(-1, 2)
    spans = []
    for run_start, run_end in np.flatnonzero(
        np.diff(removed, prepend=False, append=False)
    ).reshape(-1, 2):
        (prev_end, start), (end, next_start) = gaps[[run_start, run_end]].tolist()
        is_last = run_end == len(removed)
        trim_left = (
            run_start == 0
            or is_last
            or text.count("\n", prev_end, start) < text.count("\n", end, next_start)
        )
        spans.append(
            (
                prev_end if trim_left else start,
                next_start if run_start == 0 or not trim_left else end,
            )
        )
    return spans


def _remove_spans(text: str, spans: list[dict[str, int]]) -> str:
    boundaries = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
