"""Tests for rule thresholds and null handling, using manually calculated expected values."""

import pytest
from pyspark.sql.functions import lit, unix_seconds

from ledgerloom.functions.scoring import risk_tier, value_tier
from ledgerloom.operators.balances import balance_mismatches
from ledgerloom.operators.churn import churn_alert_backtest, churn_alerts
from ledgerloom.operators.compliance import compliance_summary
from ledgerloom.operators.dormancy import dormancy_report
from ledgerloom.operators.fraud import flag_fraud, fraud_threshold_sweep
from ledgerloom.operators.lifetime_value import clv_scores
from ledgerloom.operators.quality import history_quality_report
from ledgerloom.operators.risk import risk_score_history, risk_scores
from ledgerloom.rules import ChurnRule, FraudRule, Policies, RiskPolicy, ValuePolicy
from tests.building import history, make_suspicious_txn, txn
from tests.comparing import assert_rows_equal

# The latest step is 200, so the last seven days are steps 33 to 200.
TEN_ROWS = [
    txn(200, "TRANSFER", 400.0, "C1", "C8", isFraud=1),
    txn(199, "CASH_OUT", 200.0, "C1", "C9"),
    txn(150, "PAYMENT", 100.0, "C1", "M1"),
    txn(33, "DEBIT", 100.0, "C1", "C7"),
    txn(32, "CASH_IN", 200.0, "C1", "C7"),
    txn(199, "CASH_OUT", 250.0, "C2", "C9", isFraud=1),
    txn(199, "CASH_OUT", 250.0, "C2", "C9"),
    txn(152, "PAYMENT", 100.0, "C3", "M1"),
    txn(151, "TRANSFER", 200.0, "C4", "C8"),
    txn(32, "PAYMENT", 50.0, "C5", "M1"),
]


def test_risk_scores_cover_last_seven_days(spark):
    expected = [
        ("C1", 0.8125, "High"),
        ("C2", 0.4375, "Medium"),
        ("C3", 0.125, "Low"),
        ("C4", 0.25, "Medium"),
    ]
    assert_rows_equal(risk_scores(history(spark, TEN_ROWS)), expected)


def test_risk_is_floored_at_zero_and_factor_without_positive_max_scores_zero(spark):
    refunds = [
        txn(1, "TRANSFER", -900.0, "C1", None),
        txn(1, "TRANSFER", 1.0, None, None),
    ]
    assert_rows_equal(
        risk_scores(history(spark, refunds)),
        [("C1", 0.0, "Low"), (None, 0.5, "Medium")],
    )
    assert_rows_equal(
        risk_scores(history(spark, refunds[:1])), [("C1", 0.25, "Medium")]
    )


def test_risk_backfill_matches_point_in_time_scores(spark):
    txn_df = history(spark, TEN_ROWS)
    policy = RiskPolicy(window_steps=120)
    expected = [
        (step, *row)
        for step in (200, 150, 100, 50)
        for row in risk_scores(txn_df, policy, step).collect()
    ]
    assert_rows_equal(risk_score_history(txn_df, policy, every=50), expected)


def test_lifetime_value_counts_recency_up_to_48_steps(spark):
    expected = [
        ("C1", 1.0, "High Value"),
        ("C2", 0.4, "Growth Potential"),
        ("C3", 0.13 + 0.2 / 49, "At Risk"),
        ("C4", 0.16, "At Risk"),
        ("C5", 0.115, "At Risk"),
    ]
    assert_rows_equal(
        clv_scores(history(spark, TEN_ROWS)).select(
            "customerId", "clv_score", "clv_tier"
        ),
        expected,
    )


def test_lifetime_value_is_uncapped_and_null_without_amount_or_step(spark):
    rows = [txn(type=kind) for kind in "ABCDEF"] + [
        txn(amount=None, sender="C2"),
        txn(None, sender="C3"),
    ]
    scores_df = clv_scores(history(spark, rows)).select(
        "customerId", "clv_score", "clv_tier"
    )
    assert_rows_equal(
        scores_df,
        [("C1", 1.05, "High Value"), ("C2", None, "At Risk"), ("C3", None, "At Risk")],
    )


def test_middle_tier_upper_bounds_are_inclusive(spark):
    tiers_df = spark.range(1).select(
        risk_tier(lit(0.60), RiskPolicy()), value_tier(lit(0.70), ValuePolicy())
    )
    assert_rows_equal(tiers_df, [("Medium", "Growth Potential")])


def test_compliance_window_start_is_inclusive_and_not_clamped(spark):
    expected = [
        ("CASH_OUT", 3, 700.0, 1, 100 / 3, 33, 200),
        ("DEBIT", 1, 100.0, 0, 0.0, 33, 200),
        ("PAYMENT", 2, 200.0, 0, 0.0, 33, 200),
        ("TRANSFER", 2, 600.0, 1, 50.0, 33, 200),
    ]
    assert_rows_equal(compliance_summary(history(spark, TEN_ROWS)), expected)
    assert (
        compliance_summary(history(spark, [txn(7)])).first().window_start_step == -160
    )


def test_fraud_rule_boundaries(spark):
    flagged = [
        {"amount": 200_000.01},
        {"type": "CASH_OUT"},
        {"amount": float("nan")},
        {"step": None},
    ]
    unflagged = [
        {"amount": 200_000.0},
        {"newbalanceDest": 0.01},
        {"type": "PAYMENT"},
        {"type": "transfer"},
    ]
    unflagged += [{name: None} for name in ("amount", "type", "newbalanceDest")]
    txn_df = history(
        spark, [make_suspicious_txn(**overrides) for overrides in flagged + unflagged]
    )
    assert_rows_equal(
        flag_fraud(txn_df),
        [make_suspicious_txn(**overrides).values() for overrides in flagged],
    )


def test_threshold_sweep_uses_exclusive_thresholds(spark):
    amounts = [-1.0, 0.0, 5e-324, 10.0, 10.000000000000002, 30.0, 1e300]
    txn_df = history(spark, [make_suspicious_txn(amount=amount) for amount in amounts])
    sweep_df = fraud_threshold_sweep(txn_df, spacing=10, highest=30).select(
        "min_amount", "flagged_count"
    )
    assert_rows_equal(sweep_df, [(0, 5), (10, 3), (20, 2), (30, 1)])


def test_dormancy_boundaries(spark):
    last_steps = {"C1": 128, "C2": 127, "C3": 80, "C4": 79, "M2": 10, "C6": None}
    rows = [txn(step, sender=name) for name, step in last_steps.items()] * 5
    rows += [txn(200, sender="M1"), *[txn(10, sender="C5")] * 4]
    report_df = dormancy_report(history(spark, rows)).select(
        "customerId", "inactivity_steps", "severity"
    )
    assert_rows_equal(
        report_df,
        [
            ("C2", 73, "Dormant"),
            ("C3", 120, "Dormant"),
            ("C4", 121, "Severely Dormant"),
        ],
    )


def test_churn_signal_boundaries(spark):
    accounts = {
        "lone cash-out": [("CASH_OUT", 100.0, 1000.0)],
        "tiny cash-out": [("CASH_OUT", 19.99, 0.0)],
        "exactly twenty": [("PAYMENT", 20.0, 1000.0)],
        "twenty but for the last bit": [("PAYMENT", 19.999999999999996, 1000.0)],
        "two low balances": [("PAYMENT", 10.0, 500.0), ("DEBIT", 10.0, 0.0)],
        "one low balance": [("PAYMENT", 10.0, 500.01), ("DEBIT", 10.0, 0.0)],
        "no amount": [("CASH_OUT", None, 1000.0)],
    }
    rows = [
        txn(5, *values[:2], name, newbalanceOrig=values[2])
        for name in accounts
        for values in accounts[name]
    ]
    alerts_df = churn_alerts(history(spark, rows)).select(
        "customerId", "signals", unix_seconds("window_start")
    )
    expected = {
        "lone cash-out": "LOW_FREQUENCY, CASH_OUT_ONLY",
        "tiny cash-out": "LOW_FREQUENCY, LOW_AVG_AMOUNT, CASH_OUT_ONLY",
        "two low balances": "LOW_AVG_AMOUNT, LOW_OR_ZERO_BALANCE",
    }
    assert_rows_equal(
        alerts_df,
        [(*alert, hour * 3600) for alert in expected.items() for hour in (-12, 0)],
    )


def test_backtest_rejects_inactivity_period_not_multiple_of_window_slide(spark):
    with pytest.raises(ValueError, match="whole slides"):
        churn_alert_backtest(history(spark, []), ChurnRule(), silence_steps=50)


def test_balance_differences_round_half_away_from_zero(spark):
    cases = [(0.005, 0.0), (0.0, 0.005), (0.0049, 0.0), (-7.0, 7.0)]
    rows = [
        txn(amount=amount, oldbalanceOrg=0.0, newbalanceOrig=new_balance)
        for amount, new_balance in cases
    ]
    assert_rows_equal(
        balance_mismatches(history(spark, rows)).select("difference"),
        [(-0.01,), (0.01,)],
    )


def test_quality_report_lists_every_check_for_empty_history(spark):
    assert_rows_equal(
        history_quality_report(history(spark, [])).drop("check_name"), [(0, 0.0)] * 16
    )


def test_extreme_steps_do_not_overflow(spark):
    txn_df = history(spark, [txn(-(2**31))] * 5 + [txn(2**31 - 1, sender="C2")])
    assert_rows_equal(
        dormancy_report(txn_df).select("customerId", "severity"),
        [("C1", "Severely Dormant")],
    )
    assert_rows_equal(
        clv_scores(txn_df).select("customerId", "recency_score"),
        [("C1", 0.0), ("C2", 1.0)],
    )
    assert risk_scores(txn_df.filter("step < 0")).count() == 1


def test_policies_file_overrides_only_specified_keys(tmp_path):
    config_path = tmp_path / "policies.toml"
    config_path.write_text("fraud.min_amount = 5")
    assert Policies.from_toml(config_path) == Policies(fraud=FraudRule(min_amount=5))
    config_path.write_text("fraud.misspelt = 5")
    with pytest.raises(TypeError, match="misspelt"):
        Policies.from_toml(config_path)
