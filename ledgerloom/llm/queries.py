"""Entry points that run each operator with its production settings on a directory of `<table>.parquet` files."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from ledgerloom.llm import recipe
from ledgerloom.llm.dedup.embeddings import group_similar_embeddings
from ledgerloom.llm.dedup.lines import drop_template_lines
from ledgerloom.llm.dedup.simhash import group_near_duplicates
from ledgerloom.llm.dedup.substrings import drop_repeated_substrings
from ledgerloom.llm.mixing import plan_mix
from ledgerloom.llm.pii.candidates import RULES
from ledgerloom.llm.pii.detector import detect_pii
from ledgerloom.llm.quality.fertility import assess_quality
from ledgerloom.llm.sharding import assign_shards, write_shards
from ledgerloom.llm.support.arrays import from_lists
from ledgerloom.llm.support.frames import EAGER_SHUFFLE_CLEANUP_CONF, materialize
from ledgerloom.llm.support.words import word_count
from ledgerloom.llm.tokens.encoding import compute_checksums
from ledgerloom.llm.tokens.packing import pack_documents
from ledgerloom.llm.tokens.store import write_token_store
from ledgerloom.plans.scratch import discarding_saved, scratch_path
from ledgerloom.session import using_settings

# Per-record overhead in a shard: an ID and a length field.
RECORD_OVERHEAD_BYTES = 16


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups_df = group_near_duplicates(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new shards balanced by row count, then read back each document's size, checksum, shard and slot."""
    path = scratch_path(spark, "shards")
    with discarding_saved(), using_settings(spark, EAGER_SHUFFLE_CLEANUP_CONF):
        sharded_df = assign_shards(_read_documents(spark, data_dir), recipe.NUM_SHARDS)
        write_shards(sharded_df, path)
    stored_df = spark.read.schema(sharded_df.schema).parquet(path)
    text_bytes = col("text").cast("binary")
    record_size = (
        coalesce(octet_length(text_bytes), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES
    )
    integrity_cols = [
        record_size.alias("size"),
        coalesce(crc32(text_bytes), lit(0)).alias("text_crc32"),
    ]
    return stored_df.select(
        "doc_id",
        *integrity_cols,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token IDs."""

    @arrow_udf("long")
    def checksum(token_ids: pa.Array) -> pa.Array:
        return pa.array(compute_checksums(*from_lists(token_ids)))

    packed_df = pack_documents(
        _read_documents(spark, data_dir),
        recipe.packing_encoding(),
        recipe.SEQUENCE_TOKENS,
    )
    return packed_df.withColumn("ids_crc32", checksum("ids")).drop("ids")


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and substrings that appear in an earlier document, and report what was removed."""
    return drop_repeated_substrings(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    doc_sizes = materialize(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan_df = plan_mix(doc_sizes.rows, recipe.MIX_POLICY)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store, then read each one back through the index."""
    store = write_token_store(
        _read_documents(spark, data_dir),
        recipe.store_encoding(),
        scratch_path(spark, "tokens"),
    )
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality filter result, followed by the underlying token metrics."""
    assessed_df = assess_quality(
        _read_documents(spark, data_dir), recipe.quality_vocabularies()
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return assessed_df.select(*leading_cols, *assessed_df.drop(*leading_cols).columns)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether it is kept as the group's representative."""
    return group_similar_embeddings(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII matches, plus all spans from rules and model."""
    docs = _read_documents(spark, data_dir)
    pii_df = detect_pii(docs, recipe.train_synthetic_detector(docs))
    rule_spans = F.filter("pii", lambda span: span["by_rule"])
    counts = [
        (size(rule_spans) - size(array_remove(rule_spans["kind"], kind))).cast("long")
        for kind in RULES
    ]
    return pii_df.select(
        "doc_id",
        *[count.alias(f"n_{kind}") for kind, count in zip(RULES, counts)],
        sha2(_format_spans(rule_spans), 256).alias("base_sha256"),
        _format_spans(col("pii")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove recurring template lines from each document, and report the dropped lines and their count."""
    deduplicated_df = drop_template_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated_df.withColumn(
        "n_dropped_lines", size("dropped_lines").cast("long")
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    recipe.tune_for_text(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")
