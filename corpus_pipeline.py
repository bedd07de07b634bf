"""Turn raw documents into packed training sequences in five stages, each reading the previous stage's output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR WORK_DIR

DATA_DIR contains `documents.parquet`. Rerunning with the same WORK_DIR resumes after the last completed stage.
"""

import argparse
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    size,
    when,
    zeroifnull,
)

from ledgerloom.llm import recipe
from ledgerloom.llm.dedup.lines import drop_template_lines
from ledgerloom.llm.dedup.simhash import drop_near_duplicates
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.quality.fertility import drop_low_quality
from ledgerloom.llm.support.frames import Carried
from ledgerloom.llm.tokens.packing import pack_documents
from ledgerloom.plans.scratch import discarding_saved, scratch_path
from ledgerloom.session import build_session
from ledgerloom.sources.results import create_single_row_df
from ledgerloom.storage import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Apply the quality rules. Null, empty and short texts are dropped; duplicate rows get the same outcome."""
    recipe.tune_for_text(spark)
    return drop_low_quality(docs, recipe.quality_vocabularies())


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute `n_chars` for the documents that changed. Null texts stay null."""
    recipe.tune_for_text(spark)
    carried = Carried.of(docs, "doc_id", "text", "n_chars")
    cleaned_df = drop_template_lines(carried.rows)
    if "n_chars" in docs.columns:
        length = when(size("dropped_lines") > 0, F.length("text")).otherwise(
            col("n_chars")
        )
        cleaned_df = cleaned_df.withColumn("n_chars", length)
    return carried.restore(cleaned_df)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Duplicate rows share a cluster, as do all empty texts."""
    recipe.tune_for_text(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents by source weight, preserving their ids. A null source is treated as a regular source."""
    return mix_sources(docs, recipe.MIX_POLICY)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row, duplicates included, into chunks with their sequence positions. Null text counts as empty."""
    recipe.tune_for_text(spark)
    return pack_documents(docs, recipe.packing_encoding(), recipe.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the packed chunks.

    Each stage writes to a subdirectory of `work_dir`, which defaults to a new directory in shared storage. Stages
    whose output already exists are skipped, so a `work_dir` created for a different input is rejected.
    """
    source = f"{data_dir}/documents.parquet"
    docs = spark.read.parquet(source)
    if work_dir:
        _validate_work_dir(spark, work_dir, Folder(spark, source))
    work_dir = work_dir or scratch_path(spark, "corpus")
    for name, transform in STAGES:
        if not Folder(spark, f"{work_dir}/{name}").exists():
            with discarding_saved():
                _write_atomically(
                    transform(spark, docs, data_dir), f"{work_dir}/{name}"
                )
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def compute_stage_attrition(
    spark: SparkSession, data_dir: str, work_dir: str
) -> DataFrame:
    """Count `documents` and `characters` per `source` in the input and after each `stage` that outputs text."""
    paths = {"input": f"{data_dir}/documents.parquet"} | {
        name: f"{work_dir}/{name}" for name, _ in STAGES[:-1]
    }
    length_dfs = [
        spark.read.parquet(path).select(
            "source", lit(stage_no), lit(name), zeroifnull(F.length("text"))
        )
        for stage_no, (name, path) in enumerate(paths.items())
    ]
    return (
        reduce(DataFrame.union, length_dfs)
        .toDF("source", "stage_no", "stage", "characters")
        .groupBy("source", "stage_no", "stage")
        .agg(count("*").alias("documents"), F.sum("characters").alias("characters"))
    )


def _validate_work_dir(spark: SparkSession, work_dir: str, source: Folder) -> None:
    """Record the input's URI and size in a new `work_dir`, or check that they match those already recorded."""
    marker_path = f"{work_dir}/input"
    fingerprint = f"{source.uri()} ({source.size()} bytes)"
    if not Folder(spark, marker_path).exists():
        _write_atomically(
            create_single_row_df(spark, input=lit(fingerprint)), marker_path
        )
    elif (recorded := spark.read.parquet(marker_path).first().input) != fingerprint:
        raise ValueError(
            f"{work_dir} holds the stages of {recorded}, not of {fingerprint}. Use a new folder."
        )


def _write_atomically(rows: DataFrame, path: str) -> None:
    """Write to a temporary path and rename it, so an interrupted run leaves no partial output at `path`."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    rows.write.parquet(temp_path)
    Folder(rows.sparkSession, temp_path).rename(path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data_dir")
    parser.add_argument("work_dir")
    arguments = parser.parse_args()
    pieces = run(
        build_session("corpus-pipeline"), arguments.data_dir, arguments.work_dir
    )
    pieces.agg(
        count_distinct("sequence_id").alias("sequences"),
        F.sum("length").alias("tokens"),
    ).show()
    compute_stage_attrition(
        pieces.sparkSession, arguments.data_dir, arguments.work_dir
    ).orderBy("source", "stage_no").show(200)
