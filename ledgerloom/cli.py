"""The command line: `python -m ledgerloom --root FOLDER COMMAND`."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import (
    analyses,
    archive,
    dashboards,
    end_to_end,
    intake,
    marts,
    reports,
    scoring,
    training,
)
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.locations import RAW_TOPIC, Locations
from ledgerloom.operators.compliance import earliest_summary_rows
from ledgerloom.operators.dormancy import most_dormant
from ledgerloom.operators.lifetime_value import top_clv
from ledgerloom.operators.risk import top_risk
from ledgerloom.plans.scratch import discarding_saved
from ledgerloom.queries.catalog import QUERIES
from ledgerloom.rules import Policies
from ledgerloom.session import build_session
from ledgerloom.sources.history import read_history
from ledgerloom.sources.messages import decode_transactions
from ledgerloom.sources.profiles import read_profiles
from ledgerloom.sources.topics import (
    EARLIEST,
    LATEST,
    DEFAULT_MAX_MESSAGES,
    read_captured_messages,
)
from ledgerloom.streaming.cases import FraudCaseStream
from ledgerloom.streaming.churn import ChurnStream, ChurnVerdictStream
from ledgerloom.streaming.deliveries import DeliveryStream
from ledgerloom.streaming.dormancy import DormancyStream
from ledgerloom.streaming.fraud import (
    EnrichedFraudStream,
    FraudModelStream,
    FraudStream,
)
from ledgerloom.streaming.landing import LandingStream
from ledgerloom.streaming.mules import MuleStream
from ledgerloom.streaming.progress import monitor_query
from ledgerloom.streaming.replay import replay
from ledgerloom.streaming.resends import UniqueTransactionStream
from ledgerloom.streaming.totals import EdgeStream, RiskStream, SummaryStream

log = logging.getLogger(__name__)

STREAMS = {
    "landing": LandingStream,
    "fraud": FraudStream,
    "fraud-enriched": EnrichedFraudStream,
    "fraud-model": FraudModelStream,
    "fraud-cases": FraudCaseStream,
    "churn": ChurnStream,
    "churn-verdicts": ChurnVerdictStream,
    "mules": MuleStream,
    "unique": UniqueTransactionStream,
    "deliveries": DeliveryStream,
    "summary": SummaryStream,
    "edges": EdgeStream,
    "risk": RiskStream,
    "dormancy": DormancyStream,
}
MODELS = {
    "fraud": training.train_fraud_model,
    "churn": training.train_churn_model,
    "clusters": training.cluster_customers,
}


class Commands:
    """One method per command; its docstring is the command's help. A returned table is previewed."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.at = Locations(
            options.root,
            options.database,
            options.brokers,
            dict(options.at),
            dict(options.kafka),
        )
        self.policies = (
            Policies.from_toml(options.policies) if options.policies else Policies()
        )

    def ingest(self) -> DataFrame:
        """Load CSV exports into the history."""
        return intake.ingest_csv(self.spark, self.at, self.options.exports)

    def publish(self) -> None:
        """Send CSV exports to the raw topic."""
        intake.publish_csv(self.spark, self.at, self.options.exports)

    def reconcile(self) -> DataFrame:
        """Compare CSV exports with the history."""
        return intake.reconcile_csv(self.spark, self.at, self.options.exports)

    def run_all(self) -> DataFrame:
        """Take CSV exports through the topic and the streams to every score and report."""
        options = self.options
        return end_to_end.csv_to_reports(
            self.spark,
            self.at,
            options.exports,
            self.policies,
            options.state_partitions,
        )

    def stream(self) -> None:
        """Run a streaming job on the raw topic."""
        options = self.options
        job = STREAMS[options.name](self.spark, self.at, self.policies)
        reading = (options.starting, options.max_messages, options.state_partitions)
        monitor_query(
            (
                job.start_backlog(*reading)
                if options.backlog
                else job.start(options.interval, *reading)
            ),
            job.name,
        )

    def replay(self) -> DataFrame:
        """Run a streaming job over captured messages, one day per batch."""
        job = STREAMS[self.options.name](self.spark, self.at, self.policies)
        replay(
            read_captured_messages(self.spark, self.options.capture),
            job,
            self.options.batches,
        )
        return job.result()

    def alert_context(self) -> None:
        """Refresh what the fraud-enriched stream knows about each account."""
        EnrichedFraudStream(self.spark, self.at, self.policies).refresh_context()

    def quarantine(self) -> DataFrame:
        """Split the raw topic into complete transactions and faulty messages."""
        return intake.quarantine_messages(self.at, self._raw_messages())

    def merge(self) -> DataFrame:
        """Insert the raw topic's transactions that the history lacks."""
        return archive.merge_messages(self.spark, self.at, self._raw_messages())

    def compact(self) -> None:
        """Merge the small files of the history's steps, in place."""
        archive.compact_history(self.spark, self.at)

    def register(self) -> None:
        """Expose the history as a catalog table."""
        self._warn_of_passing_catalog()
        archive.register_history(self.spark, self.at)

    def report(self) -> DataFrame:
        """Replace a regulatory report."""
        mode = self.options.mode
        if not archive.has_history_table(self.spark, self.at):
            archive.register_history(self.spark, self.at)
        report = reports.run_report(
            self.spark,
            self.at,
            mode,
            self.policies.dormancy,
            not self.options.csv_parts,
        )
        return most_dormant(report) if mode == "dormancy" else report

    def risk(self) -> DataFrame:
        """Replace the risk scores and the daily summary."""
        scores = scoring.score_risk(self.spark, self.at, self.policies.risk)
        earliest_summary_rows(
            self.spark.read.parquet(self.at.path("daily_summary"))
        ).show()
        return top_risk(scores)

    def risk_backfill(self) -> DataFrame:
        """Store the risk scores of every day of the history."""
        return scoring.backfill_risk(self.spark, self.at, self.policies.risk)

    def value(self) -> DataFrame:
        """Replace the lifetime value scores and their catalog table."""
        self._warn_of_passing_catalog()
        return top_clv(
            scoring.score_lifetime_value(self.spark, self.at, self.policies.value)
        )

    def value_refresh(self) -> DataFrame:
        """Rescore lifetime value from stored totals and the raw topic's new messages."""
        self._warn_of_passing_catalog()
        return top_clv(
            scoring.refresh_lifetime_value(
                self.spark, self.at, self._raw_messages(), self.policies.value
            )
        )

    def customers(self) -> DataFrame:
        """Replace the customer table of the dashboard."""
        return marts.build_customer_table(self.spark, self.at, self.policies)

    def graph(self) -> DataFrame:
        """Replace the edge and account tables of the graph."""
        return marts.build_account_table(
            self.spark, self.at, marts.build_edge_table(self.spark, self.at)
        )

    def dashboards(self) -> DataFrame:
        """Catch the history up from the raw topic, and publish all dashboard and graph tables as one version."""
        return dashboards.topic_to_dashboards(
            self.spark, self.at, self._raw_messages(), self.policies
        )

    def warehouse(self) -> DataFrame:
        """Load the history, or captured messages, into the warehouse's fact and account tables."""
        spark = self.spark
        capture = self.options.capture
        warehouse = Warehouse(self.spark, self.at)
        txn = (
            decode_transactions(read_captured_messages(spark, capture))
            if capture
            else read_history(spark, self.at.history)
        )
        warehouse.load(
            self.options.load_no, txn, read_profiles(spark, self.at.profiles)
        )
        return warehouse.accounts()

    def analyze(self) -> DataFrame:
        """Store one analysis under its name."""
        return analyses.run_analysis(
            self.spark, self.at, self.options.name, self.policies
        )

    def train(self) -> DataFrame:
        """Learn and store a model."""
        return MODELS[self.options.name](self.spark, self.at, self.policies)

    def predict_churn(self) -> DataFrame:
        """Score all customers with the stored churn model."""
        return training.apply_churn_model(self.spark, self.at, self.policies)

    def _warn_of_passing_catalog(self) -> None:
        if self.spark.conf.get("spark.sql.catalogImplementation") != "hive":
            log.warning(
                "Without --hive, the catalog table ends with this command. Its files stay."
            )

    def _raw_messages(self) -> DataFrame:
        return self.at.topic(RAW_TOPIC).read(self.spark)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Analytics over bank transactions."
    )
    parser.add_argument(
        "--root", required=True, help="folder for the history, results and checkpoints"
    )
    parser.add_argument(
        "--database", default=Locations.database, help="catalog database of the tables"
    )
    parser.add_argument(
        "--brokers", help="Kafka bootstrap servers; without them, topics are folders"
    )
    pairs = {
        "type": _name_and_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument(
        "--kafka", help="a Kafka client setting, such as security.protocol=SSL", **pairs
    )
    parser.add_argument("--at", help="move a folder, topic or table", **pairs)
    parser.add_argument("--conf", help="a Spark setting", **pairs)
    parser.add_argument(
        "--policies",
        metavar="FILE",
        help="TOML file with changed thresholds and weights",
    )
    parser.add_argument(
        "--hive", action="store_true", help="keep the catalog in the Hive metastore"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(method: Callable[[Commands], DataFrame | None]) -> argparse.ArgumentParser:
        command = commands.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        command.description = method.__doc__
        command.set_defaults(method=method)
        return command

    run_all = add(Commands.run_all)
    for command in (
        run_all,
        add(Commands.ingest),
        add(Commands.publish),
        add(Commands.reconcile),
    ):
        command.add_argument("exports", help="CSV file, or folder of CSV files")

    stream = _add_name_argument(add(Commands.stream), STREAMS)
    pace = stream.add_mutually_exclusive_group()
    pace.add_argument("--interval", help='time between batches, such as "10 seconds"')
    pace.add_argument(
        "--backlog", action="store_true", help="process the waiting messages and stop"
    )
    stream.add_argument(
        "--starting", choices=(EARLIEST, LATEST), help="where a new checkpoint begins"
    )
    stream.add_argument(
        "--max-messages",
        type=int,
        nargs="?",
        const=DEFAULT_MAX_MESSAGES,
        help="cap per batch",
    )
    for command in (run_all, stream):
        command.add_argument(
            "--state-partitions",
            type=int,
            help="partitions of a new checkpoint's state",
        )

    rerun = _add_name_argument(add(Commands.replay), STREAMS)
    rerun.add_argument("capture", help="Parquet table of messages")
    rerun.add_argument(
        "--batches", type=int, help="share the days out over this many batches"
    )

    report = add(Commands.report)
    report.add_argument("--mode", required=True, choices=reports.MODES)
    report.add_argument(
        "--csv-parts",
        action="store_true",
        help="export in parallel, as several sorted files",
    )

    load = add(Commands.warehouse)
    load.add_argument(
        "load_no",
        type=int,
        help="number of the load, from 1; a complete load is not repeated",
    )
    load.add_argument(
        "--capture", help="Parquet table of messages to load instead of the history"
    )

    _add_name_argument(
        add(Commands.analyze), {name: QUERIES[name] for name in analyses.ANALYSES}
    )
    _add_name_argument(add(Commands.train), MODELS)
    for method in (
        Commands.alert_context,
        Commands.quarantine,
        Commands.merge,
        Commands.compact,
        Commands.register,
        Commands.risk,
        Commands.risk_backfill,
        Commands.value,
        Commands.value_refresh,
        Commands.customers,
        Commands.graph,
        Commands.dashboards,
        Commands.predict_churn,
    ):
        add(method)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    spark = build_session(settings=dict(options.conf), hive=options.hive)
    with discarding_saved():
        preview = options.method(Commands(spark, options))
        if preview is not None:
            preview.show(truncate=40)


def _add_name_argument(
    command: argparse.ArgumentParser, choices: Mapping[str, object]
) -> argparse.ArgumentParser:
    """Make the command take a `name`, and explain each one in its help by the first line of its docstring."""
    command.add_argument(
        "name", choices=choices, metavar="NAME", help="one of the names below"
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {choice.__doc__.splitlines()[0]}"
        for name, choice in choices.items()
    )
    return command


def _name_and_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not (name and value):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
