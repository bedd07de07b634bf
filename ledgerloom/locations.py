"""Locations of a deployment's transaction history, topics, results, checkpoints and catalog tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from ledgerloom.sources.topics import FolderTopic, KafkaTopic, Topic

# Default topic and catalog table names.
RAW_TOPIC = "txn-raw"
FRAUD_TOPIC = "txn-flagged"
CHURN_TOPIC = "txn-churn"
HISTORY_TABLE = "transactions"
VALUE_TABLE = "customer_clv"


@dataclass(frozen=True)
class Locations:
    """Resolves logical names to paths under `root`, topics and tables, with `overrides` taking precedence.

    An override is a path for a directory, a topic name for a topic, or `database.table` for a table. If `brokers`
    is set, topics use Kafka with any additional `kafka_settings`; otherwise they are backed by directories.
    """

    root: str
    database: str = "ledgerloom"
    brokers: str | None = None
    overrides: Mapping[str, str] = field(default_factory=dict)
    kafka_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def history(self) -> str:
        return self.path("history")

    @property
    def profiles(self) -> str:
        return self.path("profiles")

    def path(self, name: str) -> str:
        return self.overrides.get(name, f"{self.root.rstrip('/')}/{name}")

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.path('checkpoints')}/{stream_name}"

    def table(self, name: str) -> str:
        return self.overrides.get(name, f"{self.database}.{name}")

    def topic(self, name: str) -> Topic:
        name = self.overrides.get(name, name)
        if self.brokers:
            return KafkaTopic(self.brokers, name, self.kafka_settings)
        return FolderTopic(f"{self.path('topics')}/{name}")
