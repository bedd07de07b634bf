"""Boilerplate line removal using a fixed-depth log-template tree (based on He et al., ICWS 2017).

Obvious variables, such as numbers and addresses, are masked. Each line is then assigned to a leaf by its token
count and leading tokens, and the leaf is the shuffle key. Within a leaf, a token's support is the number of distinct
lines containing it at the same position. A line's highest-support tokens stay fixed and the rest become wildcards.
Unlike incremental template parsing, this is order-independent, so the counting for a skewed leaf can be
distributed across tasks without changing the resulting templates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from ledgerloom.llm.support import arrays
from ledgerloom.llm.support.frames import Carried, document_rank, materialize
from ledgerloom.llm.support.words import (
    WORD,
    Words,
    apply_text_edits,
    sanitize_text,
    limit_batch_bytes,
    split_lines,
)
from ledgerloom.plans.scratch import MaterializedTable
from ledgerloom.plans.skew import lookup_join
from ledgerloom.session import shuffle_partitions

# Tokens treated as variables at any position: anything with a digit, email addresses, URLs and paths.
VARIABLE_TOKEN_PATTERN = r"[0-9@]|://|^www\.|^/\pL"
WILDCARD = "<*>"
MASKED_TOKEN = 0
COUNT_BITS = 40
# One task processes a leaf of this size in milliseconds, regardless of its share of the corpus.
SMALL_LEAF_TOKENS = 50_000

LINE_LOCATION_SCHEMA = "digest binary, doc long, line_no int"
LINE_LOCATION_COLUMNS = ["digest", "doc", "line_no"]
TEMPLATE_SCHEMA = "template long, fixed array<boolean>"


@dataclass(frozen=True)
class LinePolicy:
    """Settings for template mining and boilerplate removal.

    A template is recurring if it appears in at least `min_documents` distinct texts; `keep_first` retains its
    lines in the first one. A template fixes at least `fixed_share` of a line's unmasked tokens and at least
    `min_fixed` tokens including masked ones, so short sentences must match exactly. A leaf larger than
    `leaf_tokens` or the average task load is counted with distributed joins instead of in a single task.
    """

    min_documents: int = 5
    keep_first: bool = True
    leading_tokens: int = 2
    fixed_share: float = 0.6
    min_fixed: int = 4
    leaf_tokens: int = 1_000_000


def drop_template_lines(
    docs: DataFrame, policy: LinePolicy = LinePolicy()
) -> DataFrame:
    """Remove lines matching recurring templates from `text` and list their zero-based numbers in `dropped_lines`.

    Identical texts, including duplicate rows, count once and get the same edits, so document deduplication can
    still detect them. The first document is the one with the smallest id, with nulls last and ties broken by text
    digest. Lines without letters are always kept. Null text stays null, and text with all lines removed becomes
    empty. All rows and other columns are preserved. Empty input produces empty output.
    """
    carried = Carried.of(docs, "doc_id", "text")
    lines = _extract_line_templates(carried.rows, policy).rows
    recurring = materialize(
        _aggregate_recurring_templates(lines, policy).select(
            "template", col("first.digest").alias("keeper")
        )
    )
    lines_to_drop = lines.join(recurring.rows, "template")
    if policy.keep_first:
        lines_to_drop = lines_to_drop.filter(col("digest") != col("keeper"))
    edits = materialize(
        lines_to_drop.groupBy("digest").agg(
            sort_array(collect_set("line_no")).alias("dropped_lines")
        )
    )
    cleaned = lookup_join(
        carried.rows.select("*", _text_digest()), edits, ["digest"], "left"
    ).withColumns(
        {
            "text": apply_text_edits(_remove_lines, "dropped_lines"),
            "dropped_lines": coalesce("dropped_lines", array()),
        }
    )
    return carried.restore(cleaned, "dropped_lines")


def find_recurring_templates(
    docs: DataFrame, policy: LinePolicy = LinePolicy()
) -> DataFrame:
    """Return each readable `template` and its `n_documents`, to review what `drop_template_lines` removes."""
    texts = docs.select("doc_id", "text")
    recurring = materialize(
        _aggregate_recurring_templates(
            _extract_line_templates(texts, policy).rows, policy
        ).select("*", "first.*")
    )
    tokens = regexp_extract_all(
        split("text", "\n")[col("line_no")], lit(WORD.pattern), 0
    )
    template_tokens = zip_with(
        tokens,
        "fixed",
        lambda token, is_fixed: when(is_fixed, token).otherwise(WILDCARD),
    )
    return (
        lookup_join(texts.select("text", _text_digest()), recurring, ["digest"])
        .select(array_join(template_tokens, " ").alias("template"), "n_documents")
        .distinct()
    )


def _text_digest() -> Column:
    return unhex(md5("text")).alias("digest")


def _aggregate_recurring_templates(lines: DataFrame, policy: LinePolicy) -> DataFrame:
    first_occurrence = F.min(struct("doc", "digest", "line_no", "fixed")).alias("first")
    templates = lines.groupBy("template").agg(
        count_distinct("digest").alias("n_documents"), first_occurrence
    )
    return templates.filter(col("n_documents") >= policy.min_documents)


def _extract_line_templates(docs: DataFrame, policy: LinePolicy) -> MaterializedTable:
    """Return the `LINE_LOCATION_SCHEMA` and `TEMPLATE_SCHEMA` columns for each line whose template may recur.

    The first pass only computes leaf sizes. Reparsing is cheaper than writing all tokens and reading them back.
    """
    texts = docs.select(
        _text_digest(), document_rank().alias("doc"), sanitize_text("text")
    )
    lines = texts.mapInArrow(
        partial(_parse_lines, policy),
        f"{LINE_LOCATION_SCHEMA}, leaf long, size int, tokens array<int>",
    )
    leaf_sizes = lines.groupBy("leaf").agg(
        F.sum("size").alias("tokens"), count("*").alias("lines")
    )
    leaf_stats = materialize(leaf_sizes, tokens=F.sum("tokens"))
    tokens_per_task = (leaf_stats.metrics["tokens"] or 0) / shuffle_partitions(
        docs.sparkSession
    )
    skew_threshold = min(policy.leaf_tokens, max(tokens_per_task, SMALL_LEAF_TOKENS))
    is_skewed = (col("tokens") > skew_threshold) & (
        col("lines") >= policy.min_documents
    )
    skewed_leaves = materialize(leaf_stats.rows.filter(is_skewed).select("leaf"))
    leaf_stats.discard()
    line_templates = (
        lookup_join(lines, skewed_leaves, ["leaf"], "anti")
        .repartition("leaf")
        .sortWithinPartitions("leaf")
        .mapInArrow(
            partial(_mine_templates_in_partition, policy),
            f"{LINE_LOCATION_SCHEMA}, {TEMPLATE_SCHEMA}",
        )
    )
    if skewed_leaves.count:
        skewed_lines = materialize(
            lookup_join(lines, skewed_leaves, ["leaf"], "semi")
        ).rows
        line_templates = line_templates.unionByName(
            _mine_templates_with_joins(skewed_lines, policy)
        )
    return materialize(line_templates)


def _mine_templates_with_joins(
    skewed_lines: DataFrame, policy: LinePolicy
) -> DataFrame:
    """Mine templates for skewed leaves using partial aggregation and a join shaped so AQE can split hot keys."""

    def build_template_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            templates = _build_templates(
                batch["tokens"], arrays.from_lists(batch["tallies"])[0], policy
            )
            yield pa.record_batch({"variant": batch["variant"], **templates})

    lines = skewed_lines.withColumn("variant", xxhash64("tokens"))
    variants = materialize(
        lines.select("variant", "leaf", "tokens").dropDuplicates(["variant"])
    ).rows
    exploded_tokens = variants.select(
        "variant", "leaf", posexplode("tokens").alias("column", "token")
    )
    token_counts = materialize(
        exploded_tokens.groupBy("leaf", "column", "token").count()
    ).rows
    templates = (
        exploded_tokens.join(token_counts, ["leaf", "column", "token"])
        .groupBy("variant")
        .agg(
            sort_array(collect_list(struct("column", "token", "count"))).alias("cells")
        )
        .select(
            "variant",
            col("cells.token").alias("tokens"),
            col("cells.count").alias("tallies"),
        )
        .mapInArrow(build_template_batches, f"variant long, {TEMPLATE_SCHEMA}")
    )
    return lookup_join(
        lines.select("variant", *LINE_LOCATION_COLUMNS),
        materialize(templates),
        ["variant"],
    ).drop("variant")


def _parse_lines(
    policy: LinePolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the location, leaf and 32-bit token hashes of each line that contains a letter."""
    for batch in map(_deduplicate_batch, limit_batch_bytes(batches)):
        lines, text_offsets = split_lines(batch["text"])
        words = Words.of(lines)
        has_letter = words.each(pc.match_substring_regex(words.distinct, r"\pL"))
        is_variable = words.each(
            pc.match_substring_regex(words.distinct, VARIABLE_TOKEN_PATTERN)
        )
        # A template needs an unmasked word, so lines without one are left unmasked and matched literally.
        is_variable &= np.repeat(
            arrays.list_sums(has_letter & ~is_variable, words.offsets) > 0, words.counts
        )
        tokens = np.where(is_variable, MASKED_TOKEN, words.hashes() | 1).astype(
            np.int32
        )
        depth = np.minimum(words.counts, policy.leading_tokens)
        prefix_hashes = arrays.list_hashes(
            tokens[arrays.concat_ranges(words.offsets[:-1], depth)],
            arrays.sizes_to_offsets(depth),
        )
        text_indices = arrays.parent_indices(text_offsets)
        parsed = {
            "digest": batch["digest"].take(text_indices),
            "doc": batch["doc"].take(text_indices),
            "line_no": arrays.concat_ranges(0, np.diff(text_offsets)).astype(np.int32),
            "leaf": arrays.mix64(prefix_hashes, words.counts).view(np.int64),
            "size": words.counts.astype(np.int32),
            "tokens": arrays.to_lists(tokens, words.offsets),
        }
        yield pa.record_batch(parsed).filter(
            arrays.list_sums(has_letter, words.offsets) > 0
        )


def _deduplicate_batch(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first document per digest in a batch. Duplicates count once, so the rest need no parsing or shuffling."""
    order = np.argsort(texts["doc"].to_numpy())
    digests = (
        texts["digest"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    return texts.take(order[arrays.is_first_occurrence(digests[order])])


def _mine_templates_in_partition(
    policy: LinePolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.align_batches_to_groups(batches, "leaf"):
        lines = _filter_frequent_groups(batch, "leaf", policy)
        tokens, offsets = arrays.from_lists(lines["tokens"])
        leaf_offsets = arrays.run_offsets(lines["leaf"].to_numpy())
        sizes = np.diff(offsets)
        # All lines in a leaf have the same length, so the first line's token offsets can serve as column ids.
        columns = arrays.concat_ranges(
            np.repeat(offsets[leaf_offsets[:-1]], np.diff(leaf_offsets)), sizes
        )
        token_codes = arrays.factorize(columns << 32 | tokens.view(np.uint32))
        in_distinct_line = np.repeat(
            arrays.is_first_occurrence(arrays.list_hashes(tokens, offsets)), sizes
        )
        templates = _build_templates(
            lines["tokens"],
            np.bincount(token_codes[in_distinct_line])[token_codes],
            policy,
        )
        locations = {name: lines[name] for name in LINE_LOCATION_COLUMNS}
        yield _filter_frequent_groups(
            pa.record_batch(locations | templates), "template", policy
        )


def _filter_frequent_groups(
    lines: pa.RecordBatch, key: str, policy: LinePolicy
) -> pa.RecordBatch:
    codes = arrays.factorize(lines[key].to_numpy())
    return lines.filter(np.bincount(codes)[codes] >= policy.min_documents)


def _build_templates(
    lines: pa.ListArray, token_counts: np.ndarray, policy: LinePolicy
) -> dict[str, pa.Array]:
    """Build the `TEMPLATE_SCHEMA` columns for each line. All tokens tied at the support cutoff stay fixed."""
    tokens, offsets = arrays.from_lists(lines)
    line_indices = arrays.parent_indices(offsets)
    support = np.where(tokens == MASKED_TOKEN, 0, token_counts)
    n_masked = arrays.list_sums(tokens == MASKED_TOKEN, offsets)
    n_unmasked = np.diff(offsets) - n_masked
    n_required = (
        np.maximum(
            np.ceil(policy.fixed_share * n_unmasked), policy.min_fixed - n_masked
        )
        .clip(1, n_unmasked)
        .astype(np.int64)
    )
    min_support = (
        np.sort(line_indices << COUNT_BITS | support)[offsets[1:] - n_required]
        % 2**COUNT_BITS
    )
    is_fixed = support >= min_support[line_indices]
    template_hashes = arrays.list_hashes(
        np.where(is_fixed, tokens, MASKED_TOKEN), offsets
    )
    return {
        "template": pa.array(template_hashes.view(np.int64)),
        "fixed": arrays.to_lists(is_fixed, offsets),
    }


def _remove_lines(text: str, numbers: list[int]) -> str:
    lines_to_drop = set(numbers)
    return "\n".join(
        line
        for line_no, line in enumerate(text.split("\n"))
        if line_no not in lines_to_drop
    )
