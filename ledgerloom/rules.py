"""The bank's thresholds and weights. Jobs take these as arguments; the defaults are the bank's standard policy."""

import tomllib
from dataclasses import dataclass, replace

DAY_STEPS = 24
WEEK_STEPS = 168


@dataclass(frozen=True)
class FraudRule:
    """Flags transactions of the given `types` that exceed `min_amount` and leave the receiver's balance at zero."""

    types: tuple[str, ...] = ("TRANSFER", "CASH_OUT")
    min_amount: float = 200_000


@dataclass(frozen=True)
class TriagePolicy:
    """Thresholds for raising model alerts and grouping each sender's alerts into investigation cases.

    The alert threshold is `min_probability`, raised if needed to reach `min_precision` on held-out history.
    A case closes after more than `case_quiet_steps` without an alert. Streaming waits another `case_lateness_steps`
    for late data, and a step more than `max_lead_steps` ahead of the other messages does not advance event time.
    """

    min_probability: float = 0.5
    min_precision: float = 0.7
    case_quiet_steps: int = DAY_STEPS
    case_lateness_steps: int = DAY_STEPS
    max_lead_steps: int = 30 * DAY_STEPS


@dataclass(frozen=True)
class LaunderingRule:
    """Flags accounts that forward a sum of at least `min_amount`, or gain `min_new_senders`, within `within_steps`.

    `tolerance` is the fraction by which the forwarded amount may fall short of the received amount.
    """

    within_steps: int = DAY_STEPS
    min_amount: float = 10_000
    tolerance: float = 0.1
    min_new_senders: int = 5


@dataclass(frozen=True)
class BrokerPolicy:
    """Settings for ranking intermediary accounts by shortest paths of any length.

    A larger `sketch_size` makes the ranking more accurate but does not change which accounts are listed.
    """

    sketch_size: int = 32


@dataclass(frozen=True)
class ChurnRule:
    """An account is a churn risk when it shows at least `min_signals` of the four signals in one sliding window."""

    window_hours: int = 24
    slide_hours: int = 12
    lateness_hours: int = 1
    low_frequency_below: int = 2
    low_amount_below: float = 20.0
    low_balance_up_to: float = 500.0
    min_low_balances: int = 2
    min_signals: int = 2


@dataclass(frozen=True)
class RiskPolicy:
    """Window length, factor weights and tier thresholds of the risk score."""

    window_steps: int = WEEK_STEPS
    frequency_weight: float = 0.25
    transfer_amount_weight: float = 0.25
    cash_out_weight: float = 0.25
    destination_weight: float = 0.25
    medium_from: float = 0.25
    high_above: float = 0.60


@dataclass(frozen=True)
class ValuePolicy:
    """Component weights and tier thresholds of the customer lifetime value (CLV) score."""

    volume_weight: float = 0.30
    frequency_weight: float = 0.25
    diversity_weight: float = 0.25
    recency_weight: float = 0.20
    product_types: int = 5
    recency_cutoff_steps: int = 48
    growth_from: float = 0.40
    high_above: float = 0.70


@dataclass(frozen=True)
class DormancyRule:
    """A customer with at least `min_transactions` is dormant after more than `dormant_after` idle steps."""

    min_transactions: int = 5
    dormant_after: int = 72
    severe_after: int = 120


@dataclass(frozen=True)
class Policies:
    """Container for all rules, for jobs that apply several."""

    fraud: FraudRule = FraudRule()
    triage: TriagePolicy = TriagePolicy()
    laundering: LaunderingRule = LaunderingRule()
    brokers: BrokerPolicy = BrokerPolicy()
    churn: ChurnRule = ChurnRule()
    risk: RiskPolicy = RiskPolicy()
    value: ValuePolicy = ValuePolicy()
    dormancy: DormancyRule = DormancyRule()

    @classmethod
    def from_toml(cls, path: str) -> "Policies":
        """Apply TOML overrides such as `fraud.min_amount = 150000` to the defaults. Unknown keys raise an error."""
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        return cls(
            **{
                name: replace(getattr(cls, name), **values)
                for name, values in overrides.items()
            }
        )
