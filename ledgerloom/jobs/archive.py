"""Transaction history maintenance: catalog registration, backfill from the topic, and compaction."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    substring_index,
    url_decode,
)

from ledgerloom.functions.measures import sum_columns
from ledgerloom.locations import HISTORY_TABLE, Locations
from ledgerloom.operators.periods import build_step_filter
from ledgerloom.operators.quality import missing_from_history
from ledgerloom.plans.scratch import MaterializedTable, save
from ledgerloom.plans.skew import lookup_join
from ledgerloom.schema import ARCHIVE_SCHEMA, FIELDS, TRANSACTION_SCHEMA
from ledgerloom.session import shuffle_partitions
from ledgerloom.sources.catalog import (
    read_table,
    register_table,
    table_exists,
    unregister_table,
)
from ledgerloom.sources.history import (
    ROWS_PER_FILE,
    file_options,
    files_contain_steps,
    is_partitioned_by_step,
    read_history,
    write_history,
)
from ledgerloom.sources.messages import decode_transactions
from ledgerloom.sources.swaps import CompactionSwap, complete_swaps
from ledgerloom.storage import Folder

log = logging.getLogger(__name__)


class CompactionError(RuntimeError):
    """Raised when the rewritten partitions fail row count validation. The original files are left in place."""


def register_history(spark: SparkSession, at: Locations) -> None:
    """Register the history as the catalog table that reports read. Step directories become partitions."""
    path = at.history
    complete_swaps(spark, path)
    partition_column = "step" if is_partitioned_by_step(spark, path) else None
    if not (
        partition_column
        or Folder(spark, path).is_file()
        or files_contain_steps(spark, path)
    ):
        raise ValueError(
            f"A table would lose the steps in the nested folder names of {path}; compact it first."
        )
    register_table(
        spark,
        at.table(HISTORY_TABLE),
        path,
        TRANSACTION_SCHEMA,
        partition_column,
        at.path("database"),
    )


def has_history_table(spark: SparkSession, at: Locations) -> bool:
    return table_exists(spark, at.table(HISTORY_TABLE))


def read_history_table(spark: SparkSession, at: Locations) -> DataFrame:
    complete_swaps(spark, at.history)
    return read_table(spark, at.table(HISTORY_TABLE)).select(*FIELDS)


def merge_messages(
    spark: SparkSession, at: Locations, messages: DataFrame
) -> DataFrame:
    """Append the deduplicated transactions in `messages` that are not in the history, and return per-step totals.

    Existing files are never rewritten. The merge is idempotent: rows that were already inserted are skipped, so a
    second run inserts nothing and an interrupted run can safely be retried.
    """
    # Files are listed at read time, so `history` remains a snapshot of the rows from before the merge.
    history = read_history(spark, at.history)
    incoming = save(decode_transactions(messages))
    missing = save(missing_from_history(incoming.rows, history))
    incoming.discard()
    if missing.count:
        write_history(missing.rows, at.history, mode="append")
    log.info("Inserted %d transactions into %s.", missing.count, at.history)
    return (
        history.withColumn("new", lit(False))
        .unionByName(missing.rows.withColumn("new", lit(True)))
        .groupBy("step")
        .agg(
            count_if(~col("new")).alias("rows_before"),
            count_if("new").alias("rows_inserted"),
            count("*").alias("rows_after"),
            F.sum("amount").alias("total_amount"),
        )
    )


def compact_history(
    spark: SparkSession, at: Locations, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact fragmented step partitions in place and return per-step statistics.

    New files replace the old ones only after every step's row count is validated, and an interruption at any point
    neither loses nor duplicates rows. Concurrently written files are preserved, so writers need not pause. Old
    files are moved to a hidden directory, whose path is logged. A history in any other layout is fully converted.
    """
    if Folder(spark, at.history).is_file():
        raise ValueError(
            f"{at.history} is a single file; only a folder can be compacted in place."
        )
    swap = CompactionSwap(spark, at.history)
    rows = _add_file_metadata(read_history(spark, at.history, ARCHIVE_SCHEMA))
    needs_conversion = not is_partitioned_by_step(spark, at.history)
    files = save(rows.groupBy("step", "file").agg(count("*").alias("rows")))
    step_window = Window.partitionBy("step")
    is_fragmented = count("*").over(step_window) != ceil(
        F.sum("rows").over(step_window) / rows_per_file
    )
    offset = F.sum("rows").over(step_window.orderBy("file")) - col("rows")
    files_to_compact = save(
        files.rows.withColumns(
            {"chosen": is_fragmented | needs_conversion, "offset": offset}
        ).filter("chosen")
    )

    if files_to_compact.count:
        _rewrite(rows, files_to_compact, swap, rows_per_file)
        if needs_conversion:
            replaced_paths = spark.createDataFrame(
                zip(Folder(spark, at.history).names("[^_.]*")), "path string"
            )
        else:
            replaced_paths = files_to_compact.rows.select(
                url_decode(substring_index("file", "/", -2))
            )
        log.info(
            "Compacted %d files; the old ones are in %s and can be removed.",
            files_to_compact.count,
            swap.commit(replaced_paths),
        )
    if needs_conversion and has_history_table(spark, at):
        unregister_table(spark, at.table(HISTORY_TABLE))
        register_history(spark, at)
    return _compute_step_stats(
        files.rows, _add_file_metadata(read_history(spark, at.history))
    )


def _rewrite(
    rows: DataFrame, files: MaterializedTable, swap: CompactionSwap, rows_per_file: int
) -> None:
    """Write the rows from `files` to the swap's staging directory and validate the per-step row counts."""
    spark = rows.sparkSession
    # A row's position in its step follows from per-file row counts, so even a huge step splits exactly and in parallel.
    output_file_index = floor((col("offset") + col("row_in_file")) / rows_per_file)
    candidate_rows = rows.filter(build_step_filter(files.rows) | isnull("step")).drop(
        "step"
    )
    assigned_rows = lookup_join(candidate_rows, files, ["file"]).select(
        *ARCHIVE_SCHEMA.fieldNames(), output_file_index.alias("part")
    )
    writer = (
        assigned_rows.repartition(shuffle_partitions(spark), "step", "part")
        .drop("part")
        .write
    )
    writer.options(**file_options(spark, swap.new_files, rows_per_file)).parquet(
        swap.new_files, partitionBy="step"
    )

    negated_written_counts = (
        read_history(spark, swap.new_files).groupBy("step").agg(-count("*"))
    )
    count_diffs = (
        files.rows.select("step", "rows")
        .union(negated_written_counts)
        .groupBy("step")
        .agg(*sum_columns("rows"))
    )
    if mismatch_count := count_diffs.filter(col("rows") != 0).count():
        swap.abandon()
        raise CompactionError(
            f"The row counts of {mismatch_count} steps differ after rewriting."
        )


def _add_file_metadata(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"file": col("_metadata.file_path"), "row_in_file": col("_metadata.row_index")}
    )


def _compute_step_stats(old_files: DataFrame, new_rows: DataFrame) -> DataFrame:
    new_file_stats = new_rows.groupBy("step", "file").agg(
        count("*").alias("row_count"),
        F.sum("amount").alias("total_amount"),
        lit(1).alias("files_after"),
    )
    return (
        old_files.select("step", lit(1).alias("files_before"))
        .unionByName(new_file_stats, allowMissingColumns=True)
        .groupBy("step")
        .agg(*sum_columns("row_count", "total_amount", "files_before", "files_after"))
    )
