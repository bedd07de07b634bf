"""Validate the source system's CSV exports line by line, and accept or reject each file as a whole.

Each file has its own column order, and empty cells must be distinguished from missing ones. Spark's CSV reader
supports neither, so files are read as text and split into cells with built-in expressions. Records never span
lines, so a large file can be split across many tasks.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    count,
    element_at,
    first,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from ledgerloom.plans.scratch import MaterializedTable, save
from ledgerloom.plans.skew import lookup_join
from ledgerloom.plans.splits import repartition_if_small
from ledgerloom.schema import CSV_LINE_ID, FIELDS, INTEGER_FIELDS, MONEY_FIELDS
from ledgerloom.session import listing_settings, using_settings
from ledgerloom.storage import Folder

# Matches a comma and the next cell, either quoted (inner quotes doubled, possibly unterminated) or unquoted.
CELL_PATTERN = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
INTEGER = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

# Opening a file costs about as much as parsing this many bytes. At Spark's default of 4 MB, many small files would
# inflate the split size until a large file among them is read by a single task.
OPEN_COST_BYTES = 2**16


@dataclass(frozen=True)
class ExportValidationResult:
    """The result of validating a set of files. A file with any invalid line is rejected and listed in `aborted`."""

    files: MaterializedTable
    lines: MaterializedTable
    aborted: MaterializedTable

    def transactions(self) -> DataFrame:
        """Return one row per data line of the accepted files. No value is null."""
        return self.accepted_lines().select(*FIELDS)

    def accepted_lines(self) -> DataFrame:
        """Return the `transactions`, each with a line ID hashed from its file ID and line number."""
        valid_df = self.lines.rows.filter(col("reason").isNull())
        accepted_df = lookup_join(valid_df, self.aborted, ["file_id"], "anti")
        return accepted_df.select(
            *FIELDS, xxhash64("file_id", "line_no").alias(CSV_LINE_ID)
        )

    def accepted_versions(self) -> DataFrame:
        """Return the `version` of each accepted file in storage: a hash of its path, size and modification time."""
        return lookup_join(
            self.files.rows.filter("split = 0"), self.aborted, ["file_id"], "anti"
        ).select("version")

    def rejected_lines(self) -> DataFrame:
        """Return each invalid line with its raw text, the `reason` and the first missing or invalid field."""
        invalid_df = self.lines.rows.filter(col("reason").isNotNull())
        return invalid_df.select("file_id", "line_no", "reason", "field_name", "line")


def validate_export_files(
    spark: SparkSession, path: str, skipped_versions: Collection[int] = ()
) -> ExportValidationResult:
    """Validate the CSV files at or below `path`, without opening skipped versions. A file's path is its `file_id`.

    The first scan reads the headers and counts the lines in each file split, so that the second can derive
    line numbers. The split size is pinned so that both scans use the same split boundaries.
    """
    with using_settings(spark, listing_settings(spark)):
        raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    version = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    if skipped_versions:
        raw_df = raw_df.filter(~version.isin(*skipped_versions))
    line = col("value")
    text_df = raw_df.select(
        col("_metadata.file_path").alias("file_id"),
        version.alias("version"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        when(line.endswith("\r"), rtrim(line, lit("\r"))).otherwise(line).alias("line"),
    )
    file_window = Window.partitionBy("file_id").orderBy("split")
    splits_df = (
        text_df.groupBy("file_id", "split")
        .agg(
            count("*").alias("lines"),
            F.max("serial").alias("last_serial"),
            first("version").alias("version"),
            min_by(when(col("split") == 0, col("line")), "serial").alias("header"),
        )
        .select(
            "file_id",
            "split",
            "version",
            (F.sum("lines").over(file_window) - col("last_serial")).alias("shift"),
            first("header").over(file_window).alias("header"),
        )
    )
    split_settings = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": OPEN_COST_BYTES,
    }
    with using_settings(spark, split_settings):
        layouts = save(_with_header_layout(splits_df))
        lines_df = lookup_join(text_df.drop("version"), layouts, ["file_id", "split"])
        return _parse_and_validate(
            layouts,
            lines_df.withColumns(
                {"line_no": col("serial") + col("shift"), "header_no": lit(1)}
            ),
        )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read exports stored as a Parquet table with one row per line."""
    lines_df = spark.read.schema("file_id long, line_no long, line string").parquet(
        path
    )
    return repartition_if_small(
        lines_df, Folder(spark, path).size(), "file_id", "line_no"
    )


def validate_export_lines(lines_df: DataFrame) -> ExportValidationResult:
    """Validate exports given as a DataFrame of `file_id`, `line_no` and `line`."""
    headers_df = lines_df.groupBy("file_id").agg(
        F.min("line_no").alias("header_no"), min_by("line", "line_no").alias("header")
    )
    layouts = save(_with_header_layout(headers_df))
    return _parse_and_validate(layouts, lookup_join(lines_df, layouts, ["file_id"]))


def _with_header_layout(headers_df: DataFrame) -> DataFrame:
    """Replace `header` with its column count (`width`) and the 1-based `positions` of the fields, 0 if missing."""
    positions = array(*[array_position("header", name).cast("int") for name in FIELDS])
    return (
        headers_df.withColumn("header", _split_cells(col("header")))
        .withColumns({"width": size("header"), "positions": positions})
        .drop("header")
    )


def _parse_and_validate(
    files: MaterializedTable, lines_df: DataFrame
) -> ExportValidationResult:
    """Parse and validate lines that have been joined with their file's header layout."""
    is_header = col("line_no") == col("header_no")
    has_missing_column = array_contains("positions", 0)
    numeric_fields = [name for name in FIELDS if name in INTEGER_FIELDS + MONEY_FIELDS]
    reason = (
        when(has_missing_column, "MISSING_COLUMN")
        .when(size("cells") < col("width"), "SHORT_LINE")
        .when(col("first_bad").isNotNull(), "BAD_NUMBER")
    )
    first_missing = element_at(
        lit(list(FIELDS)), array_position("positions", 0).cast("int")
    )
    first_invalid = coalesce(
        *[when(col(name).isNull(), name) for name in numeric_fields]
    )
    field_name = when(has_missing_column, first_missing).when(
        col("reason") == "BAD_NUMBER", col("first_bad")
    )
    validated_lines = save(
        lines_df.filter(
            when(has_missing_column, is_header).otherwise(
                ~is_header & (col("line") != "")
            )
        )
        .withColumn("cells", _split_cells(col("line")))
        .withColumns(
            {
                name: get("cells", col("positions")[i] - 1)
                for i, name in enumerate(FIELDS)
            }
        )
        .withColumns({name: _parse_integer(col(name)) for name in INTEGER_FIELDS})
        .withColumns({name: _parse_decimal(col(name)) for name in MONEY_FIELDS})
        .withColumns(
            {name: when(F.abs(name) < float("inf"), col(name)) for name in MONEY_FIELDS}
        )
        .withColumn("first_bad", first_invalid)
        .withColumn("reason", reason)
        .select(
            "file_id",
            "line_no",
            "reason",
            field_name.alias("field_name"),
            when(col("reason").isNotNull(), col("line")).alias("line"),
            *FIELDS,
        )
    )
    rejected_files_df = (
        validated_lines.rows.filter(col("reason").isNotNull())
        .groupBy("file_id")
        .agg(
            count("*").alias("faulty_lines"),
            F.min(struct("line_no", "reason", "field_name")).alias("first"),
        )
        .select("file_id", "faulty_lines", "first.*")
    )
    return ExportValidationResult(files, validated_lines, save(rejected_files_df))


def _split_cells(line: Column) -> Column:
    """Split a line into unquoted cells. Most lines contain no quotes and need only a plain split."""
    raw_cells = regexp_extract_all(concat(lit(","), line), lit(CELL_PATTERN), 1)
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    return when(
        cell.startswith('"'), regexp_replace(substr(cell, lit(2)), '"("?)', "$1")
    ).otherwise(cell)


def _parse_integer(cell: Column) -> Column:
    return when(cell.rlike(INTEGER), cell.try_cast("int"))


def _parse_decimal(cell: Column) -> Column:
    return when(cell.rlike(DECIMAL_PATTERN), cell.try_cast("double"))
