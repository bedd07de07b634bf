"""Regulatory reports. All of them read the history through its catalog table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.archive import read_history_table
from ledgerloom.locations import HISTORY_TABLE, Locations
from ledgerloom.operators.compliance import compliance_summary, customer_fraud_summary
from ledgerloom.operators.dormancy import dormancy_report, inactivity_sort_order
from ledgerloom.operators.periods import require_latest_step
from ledgerloom.rules import WEEK_STEPS, DormancyRule
from ledgerloom.session import listing_settings, using_settings
from ledgerloom.sources.catalog import max_partition_value
from ledgerloom.sources.results import export_csv, overwrite_table

log = logging.getLogger(__name__)

MODES = ("compliance", "customer_fraud", "dormancy")


def run_report(
    spark: SparkSession,
    locations: Locations,
    mode: str,
    rule: DormancyRule = DormancyRule(),
    single_csv: bool = True,
) -> DataFrame:
    """Overwrite the report selected by `mode`. The dormancy report is also exported as CSV."""
    if mode not in MODES:
        raise ValueError(
            f"The report mode must be one of {', '.join(MODES)}, not {mode!r}."
        )
    with using_settings(spark, listing_settings(spark)):
        txn = read_history_table(spark, locations)
        if mode == "customer_fraud":
            return overwrite_table(
                customer_fraud_summary(txn), locations.path("customer_fraud_summary")
            )
        as_of_step = require_latest_step(
            txn, max_partition_value(spark, locations.table(HISTORY_TABLE))
        )
        if mode == "compliance":
            log.info(
                "Reporting compliance for steps %d to %d.",
                as_of_step - WEEK_STEPS + 1,
                as_of_step,
            )
            return overwrite_table(
                compliance_summary(txn, as_of=as_of_step),
                locations.path("compliance_summary"),
            )
        dormant_accounts = dormancy_report(txn, rule, as_of_step).orderBy(
            *inactivity_sort_order()
        )
        report = overwrite_table(dormant_accounts, locations.path("dormancy_report"))
        export_csv(
            report, locations.path("dormancy_csv"), inactivity_sort_order(), single_csv
        )
        return report
