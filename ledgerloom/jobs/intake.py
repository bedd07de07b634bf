"""Ingest transactions from CSV exports into the history or the raw topic, quarantining invalid records."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from ledgerloom.locations import RAW_TOPIC, Locations
from ledgerloom.operators.periods import build_step_filter
from ledgerloom.operators.quality import reconcile_with_history
from ledgerloom.plans.scratch import save
from ledgerloom.schema import ARCHIVE_SCHEMA, FIELDS, MESSAGE_ID_COLUMNS
from ledgerloom.session import run_concurrently
from ledgerloom.sources.csv_exports import ExportValidationResult, validate_export_files
from ledgerloom.sources.history import read_history, write_history
from ledgerloom.sources.messages import diagnose_messages, encode_transactions
from ledgerloom.sources.results import overwrite_table
from ledgerloom.storage import Folder, OwnedFolder

log = logging.getLogger(__name__)

MAX_LOGGED_FILES = 20


def ingest_csv(
    spark: SparkSession, locations: Locations, exports_path: str
) -> DataFrame:
    """Append the rows of every valid CSV file under `exports_path` to the history, and return the history.

    Lines already loaded from the same position in the same file are skipped, so it is safe to retry a failed run
    or reload a directory after adding or fixing files. A manifest in the history tracks fully loaded files,
    which are not read again unless their size or modification time changes.
    """
    manifest_path = f"{locations.history}/_loaded_exports"
    loaded_versions = spark.read.schema("version long").parquet(
        *Folder(spark, manifest_path).glob("*")
    )
    validation = validate_export_files(
        spark, exports_path, {row.version for row in loaded_versions.collect()}
    )
    lines = validation.accepted_lines()
    if Folder(spark, locations.history).exists():
        existing_lines = read_history(spark, locations.history, ARCHIVE_SCHEMA).filter(
            build_step_filter(lines)
        )
        lines = lines.join(existing_lines, lines.columns, "anti")
    run_id = uuid.uuid4().hex
    staging_dir = OwnedFolder(spark, f"{manifest_path}.pending-{run_id}")
    run_concurrently(
        spark,
        lambda: write_history(lines, locations.history, "append"),
        lambda: quarantine_exports(locations, validation),
        lambda: validation.accepted_versions().write.parquet(staging_dir.uri()),
    )
    staging_dir.rename(f"{manifest_path}/{run_id}")
    return read_history(spark, locations.history)


def publish_csv(spark: SparkSession, locations: Locations, exports_path: str) -> int:
    """Publish the rows of every valid CSV file to the raw topic, and return the message count.

    Lines already published from the same position in the same file are skipped. A run commits its manifest only
    after all its messages are sent, so duplicates are possible only if a run fails while publishing.
    """
    validation = validate_export_files(spark, exports_path)
    manifest_path, lines = (
        locations.path("published_lines"),
        validation.accepted_lines(),
    )
    lines = lines.select(*FIELDS, xxhash64(*lines.columns).alias("line_hash"))
    if Folder(spark, manifest_path).exists():
        published_lines = spark.read.parquet(
            manifest_path, recursiveFileLookup=True
        ).filter(build_step_filter(lines))
        lines = lines.join(published_lines, "line_hash", "anti")
    run_id = uuid.uuid4().hex
    staging_dir = OwnedFolder(spark, f"{manifest_path}.pending-{run_id}")

    def publish() -> int:
        count, _ = run_concurrently(
            spark,
            lambda: locations.topic(RAW_TOPIC).publish(encode_transactions(lines)),
            lambda: lines.select("step", "line_hash").write.parquet(staging_dir.uri()),
        )
        staging_dir.rename(f"{manifest_path}/{run_id}")
        return count

    sent_count, _ = run_concurrently(
        spark, publish, lambda: quarantine_exports(locations, validation)
    )
    log.info("Sent %d messages to %s.", sent_count, locations.topic(RAW_TOPIC))
    return sent_count


def reconcile_csv(
    spark: SparkSession, locations: Locations, exports_path: str
) -> DataFrame:
    """Reconcile the valid CSV files under `exports_path` with the history by step, and overwrite the report."""
    exported_txn = validate_export_files(spark, exports_path).transactions()
    return overwrite_table(
        reconcile_with_history(exported_txn, read_history(spark, locations.history)),
        locations.path("reconciliation"),
    )


def quarantine_exports(
    locations: Locations, validation: ExportValidationResult
) -> DataFrame:
    """Write each aborted file with its first error and each rejected line with its raw text; return the lines."""
    aborted_files = overwrite_table(
        validation.aborted.rows, locations.path("aborted_files")
    )
    if validation.aborted.count:
        log.warning(
            "Aborted %d files; all are listed in %s.",
            validation.aborted.count,
            locations.path("aborted_files"),
        )
        for file in aborted_files.orderBy("file_id").take(MAX_LOGGED_FILES):
            field_suffix = f", field {file.field_name}" if file.field_name else ""
            log.warning(
                "%s: %s in line %d%s.",
                file.file_id,
                file.reason,
                file.line_no,
                field_suffix,
            )
    return overwrite_table(
        validation.rejected_lines(), locations.path("rejected_lines")
    )


def quarantine_messages(locations: Locations, messages: DataFrame) -> DataFrame:
    """Split messages into typed transactions and quarantined rows with their raw bytes; return the latter.

    Both outputs read the same materialized validation result, so every message ends up in exactly one of them.
    """
    is_invalid = col("reason").isNotNull()
    diagnosed = diagnose_messages(messages.select(*MESSAGE_ID_COLUMNS, "value"))
    validation = save(diagnosed.withColumn("value", when(is_invalid, col("value"))))
    quarantined, _ = run_concurrently(
        messages.sparkSession,
        lambda: overwrite_table(
            validation.rows.filter(is_invalid).drop(*FIELDS),
            locations.path("message_quarantine"),
        ),
        lambda: overwrite_table(
            validation.rows.filter(~is_invalid).select(*MESSAGE_ID_COLUMNS, *FIELDS),
            locations.path("accepted_messages"),
        ),
    )
    validation.discard()
    return quarantined
