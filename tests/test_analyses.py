"""Test investigation, balance and monitoring analyses against hand-calculated values."""

import math
from collections import Counter
from itertools import combinations_with_replacement

import pytest

from ledgerloom.operators.balances import average_balances, balance_chain_breaks
from ledgerloom.operators.customers import peer_group_deviation
from ledgerloom.operators.dormancy import dormancy_return_curve
from ledgerloom.operators.investigations import compromised_merchants, fraud_cases
from ledgerloom.operators.laundering import funnel_alerts, pass_through_alerts
from ledgerloom.operators.quality import amount_drift
from ledgerloom.operators.risk import risk_score_backtest, risk_tier_spells
from tests.building import history, read_rows, make_suspicious_txn, make_transfer, txn
from tests.comparing import assert_rows_equal


def test_fraud_cases_split_when_alert_gap_exceeds_one_day(spark):
    rows = [make_suspicious_txn(step=step) for step in (None, 1, 1, 25, 50)] + [txn(40)]
    cases_df = fraud_cases(history(spark, rows)).select(
        "case_no", "first_step", "last_step", "alert_count"
    )
    assert_rows_equal(cases_df, [(1, None, None, 1), (2, 1, 25, 3), (3, 50, 50, 1)])


def test_pass_through_alert_requires_90_percent_forwarded_within_one_day(spark):
    outflows = {
        "C-mule": [(10, 4000.0), (34, 5000.0)],
        "C-slow": [(35, 9000.0)],
        "C-saver": [(11, 8999.0)],
    }
    rows = [make_transfer("C-source", name, 10, 10_000.0) for name in outflows] + [
        make_transfer("C-self", "C-self", 10, 2e4)
    ]
    rows += [
        txn(step, "CASH_OUT", amount, name)
        for name in outflows
        for step, amount in outflows[name]
    ]
    assert_rows_equal(
        pass_through_alerts(history(spark, rows)), [("C-mule", 10, 10_000.0, 9000.0, 2)]
    )


def test_pass_through_alerts_flag_pooled_inflows_without_double_counting_outflows(
    spark,
):
    outflows = {"C-all": 40_000.0, "C-half": 20_000.0, "C-cut": 36_000.0}
    rows = [
        make_transfer("C-source", name, step, 20_000.0)
        for name in outflows
        for step in (10, 11)
    ]
    rows += [txn(12, "CASH_OUT", amount, name) for name, amount in outflows.items()]
    alerts_df = pass_through_alerts(
        history(spark, [*rows, make_transfer("C-source", "C-half", 9, 900_000.0)])
    )
    expected = [
        ("C-all", 10, 2e4),
        ("C-all", 11, 2e4),
        ("C-half", 10, 2e4),
        ("C-cut", 10, 18e3),
        ("C-cut", 11, 18e3),
    ]
    assert_rows_equal(alerts_df.select("account", "step", "forwarded_amount"), expected)


@pytest.mark.parametrize("folder", ["bank", "unruly"])
def test_pass_through_alerts_are_bounded_by_outflows_and_cover_clearly_forwarded_inflows(
    spark, request, folder
):
    rows = read_rows(request.getfixturevalue(folder))
    sent = Counter()
    received = Counter()
    forwarded = Counter()
    for row in rows:
        is_transfer = row["type"] == "TRANSFER" and row["nameOrig"] != row["nameDest"]
        if (
            (is_transfer or row["type"] == "CASH_OUT")
            and (row["amount"] or 0) > 0
            and row["step"] is not None
        ):
            sent[row["nameOrig"], row["step"]] += row["amount"]
            received[row["nameDest"], row["step"]] += row["amount"] * is_transfer
    for alert in pass_through_alerts(history(spark, rows)).collect():
        forwarded[alert[:2]] = alert.forwarded_amount
        assert (
            0.9 * received[alert[:2]] - 0.01
            <= alert.forwarded_amount
            <= received[alert[:2]] + 0.01
        )

    def sum_over_steps(amounts, account, first_step, last_step):
        return sum(amounts[account, step] for step in range(first_step, last_step + 1))

    assert forwarded
    for (account, start), (other_account, end) in combinations_with_replacement(
        sorted(forwarded), 2
    ):
        assert (
            account != other_account
            or sum_over_steps(forwarded, account, start, end)
            <= sum_over_steps(sent, account, start, end + 24) + 1
        )
    for (account, step), amount in received.items():
        unmatched_outflow = sum_over_steps(
            sent, account, step, step + 24
        ) - sum_over_steps(forwarded, account, step - 24, step + 24)
        assert (
            account is None
            or amount < 10_000
            or unmatched_outflow < 0.9 * amount
            or (account, step) in forwarded
        )


def test_funnel_alert_requires_five_new_senders_within_one_day(spark):
    first_steps = {"C1": 1, "C2": 30, "C3": 40, "C4": 40, "C5": 50, "C6": 54}
    rows = [
        make_transfer(sender, hub, step)
        for sender, step in first_steps.items()
        for hub in ("C-funnel", "M-shop")
    ]
    assert_rows_equal(
        funnel_alerts(history(spark, [*rows, make_transfer("C1", "C-funnel", 45)])),
        [("C-funnel", 54, 5, 6)],
    )


def test_compromised_merchants_require_significant_excess_of_recent_victims(spark):
    def make_purchases(merchant, payers, step=32):
        return [txn(step, sender=f"C{payer}", receiver=merchant) for payer in payers]

    victims = range(0, 1000, 20)
    rows = [
        make_transfer(f"C{victim}", "C-thief", step, isFraud=1)
        for victim in victims
        for step in (200, 210)
    ]
    rows += make_purchases("M-leak", victims[:12]) + make_purchases(
        "M-smaller-leak", [*victims[:8], 1, 2]
    )
    rows += (
        make_purchases("M-everybody's", range(1000))
        + make_purchases("M-one-payer", [0])
        + make_purchases("M-unlucky", range(21))
    )
    rows += make_purchases("M-too-early", victims[:14], 31) + make_purchases(
        "M-too-late", victims[:14], 200
    )
    base_rate = (12 + 8 + 50 + 1 + 2) / (12 + 10 + 1000 + 1 + 21 + 28)
    leak, smaller_leak = compromised_merchants(history(spark, rows * 2)).collect()
    assert leak[:3] == ("M-leak", 12, 12) and leak[3:] == pytest.approx(
        (12 * base_rate, 7 * base_rate**12), abs=0, rel=1e-9
    )
    binomial_tail = sum(
        math.comb(10, k) * base_rate**k * (1 - base_rate) ** (10 - k)
        for k in (8, 9, 10)
    )
    assert (
        smaller_leak.merchant == "M-smaller-leak"
        and 7 * binomial_tail <= smaller_leak.p_value <= 7 * 4 * binomial_tail
    )


def test_missing_or_duplicate_transaction_breaks_balance_chain(spark):
    def make_payments(account, *balance_changes):
        return [
            txn(sender=account, oldbalanceOrg=before, newbalanceOrig=after)
            for before, after in balance_changes
        ]

    rows = make_payments("C-whole", (90.0, 80.0), (95.0, 5.0)) + make_payments(
        "C-lost", (90.0, 80.0), (95.0, 5.0)
    )
    rows += make_payments("C-doubled", (90.0, 80.0), (80.0, 5.0), (80.0, 5.0))
    rows += [txn(receiver="C-whole", oldbalanceDest=80.0, newbalanceDest=95.0)]
    assert_rows_equal(
        balance_chain_breaks(history(spark, rows)),
        [("C-lost", 2, 0, 1), ("C-doubled", 3, 0, 1)],
    )
    rows += [
        txn(receiver="C-lost", oldbalanceDest=0.0, newbalanceDest=0.0),
        *make_payments("C-doubled", (80.0, 5.0)),
    ]
    rows += make_payments("C-doubled", (None, None))
    assert_rows_equal(
        balance_chain_breaks(history(spark, rows)), [("C-doubled", 4, 1, 1)]
    )


def test_average_balance_is_time_weighted(spark):
    balances = [(1, 7.0), (2, 1000.0), (17, 500.0), (17, 900.0), (19, None)]
    rows = [txn(step, newbalanceOrig=balance) for step, balance in balances] + [
        txn(20, sender="C-new")
    ]
    expected = [("C1", 800.0, 500.0, 10, 4), ("C-new", 1000.0, 1000.0, 1, 0)]
    assert_rows_equal(average_balances(history(spark, rows), steps=10), expected)


def test_average_balance_includes_inflows_unless_balance_is_unreported(spark):
    def make_inflow(step, old_balance, new_balance):
        return make_transfer(
            "M1", "C1", step, oldbalanceDest=old_balance, newbalanceDest=new_balance
        )

    rows = [
        txn(1, newbalanceOrig=100.0),
        make_inflow(2, 100.0, 600.0),
        make_inflow(2, 600.0, 50_100.0),
        make_inflow(168, 0.0, 0.0),
    ]
    assert_rows_equal(
        average_balances(history(spark, rows)),
        [("C1", (100 + 167 * 50_100) / 168, 100.0, 168, 1)],
    )


def test_deviation_is_computed_within_each_peer_group(spark):
    customers = {
        "C1": (None, 10.0),
        "C2": (None, 100.0),
        "C3": (None, 1000.0),
        "C4": (None, -1.0),
        "C5": ("Premium", 5.0),
    }
    profiles_df = spark.createDataFrame(
        [(name, segment, None) for name, (segment, _) in customers.items()],
        "customerId string, segment string, address struct<region: string>",
    )
    history_df = history(
        spark,
        [txn(amount=amount, sender=name) for name, (_, amount) in customers.items()],
    )
    actual_df = peer_group_deviation(profiles_df, history_df).select(
        "customerId", "typical_amount", "deviation"
    )
    assert_rows_equal(
        actual_df,
        [
            ("C1", 100.0, -1.0),
            ("C2", 100.0, 0.0),
            ("C3", 100.0, 1.0),
            ("C5", 5.0, None),
        ],
    )


def test_risk_tier_spell_ends_on_tier_change_or_scoring_gap(spark):
    daily_scores = [
        (0, 0.1, "Low"),
        (24, 0.2, "Low"),
        (48, 0.7, "High"),
        (72, 0.1, "Low"),
        (120, 0.1, "Low"),
    ]
    scores_df = spark.createDataFrame(
        [(None, *row) for row in daily_scores],
        "customerId string, as_of_step int, risk_score double, risk_tier string",
    )
    expected = [
        ("Low", 0, 24, 0.2),
        ("High", 48, 48, 0.7),
        ("Low", 72, 72, 0.1),
        ("Low", 120, 120, 0.1),
    ]
    assert_rows_equal(risk_tier_spells(scores_df).drop("customerId"), expected)


def test_backtest_evaluates_risk_tiers_against_subsequent_fraud(spark):
    scoring_rows = [
        txn(32, "CASH_OUT", sender="C-risky"),
        txn(32, sender="C-plain", isFraud=1),
    ]
    holdout_rows = [
        txn(33, sender="C-risky", isFraud=1),
        txn(200, sender="C-new"),
        txn(200, sender=None, isFraud=1),
    ]
    expected = [
        ("High", 1, 1, 100.0, 2.0),
        ("Medium", 1, 0, 0.0, 0.0),
        ("Unscored", 2, 1, 50.0, 1.0),
    ]
    assert_rows_equal(
        risk_score_backtest(history(spark, scoring_rows + holdout_rows)), expected
    )


def test_dormancy_return_curve_right_censors_ongoing_inactivity(spark):
    rows = [txn(0, sender="C-back"), txn(0, sender="C-gone")] * 5 + [
        txn(30, sender="C-back"),
        txn(50, sender="M1"),
    ]
    expected = [(0, 3, 0, 1, 100.0), (1, 2, 1, 0, 50.0), (2, 1, 0, 1, 50.0)]
    assert_rows_equal(dormancy_return_curve(history(spark, rows)), expected)


def test_amount_drift_only_detects_shifts_between_bins(spark):
    amounts = {"STEADY": (10.0, 99.0), "GROWN": (99.0, 100.0), "NEW": (None, 5.0)}
    rows = [
        txn(step, txn_type, amount)
        for txn_type in amounts
        for step, amount in zip((32, 200), amounts[txn_type])
    ]
    expected = [
        ("STEADY", 1, 1, 0.0),
        ("GROWN", 1, 1, 0.4 * math.log(3)),
        ("NEW", 0, 1, None),
    ]
    assert_rows_equal(amount_drift(history(spark, rows)), expected)
