"""Test graph algorithms against brute-force reference implementations."""

import random
from fractions import Fraction
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from ledgerloom.graph import brokers
from ledgerloom.graph.brokers import broker_accounts
from ledgerloom.graph.components import connected_components
from ledgerloom.graph.cycles import circular_flow_groups
from ledgerloom.graph.paths import fraud_proximity, money_trail
from ledgerloom.graph.similarity import build_prefix_signatures, find_similar_accounts
from ledgerloom.graph.traversal import label_groups
from ledgerloom.plans.scratch import save
from ledgerloom.plans.skew import ROWS_PER_SALT_SETTING
from ledgerloom.queries import network
from ledgerloom.rules import BrokerPolicy
from ledgerloom.session import using_settings
from tests import brute_force
from tests.building import history, read_rows, make_transfer, txn, write_tables
from tests.comparing import assert_rows_equal

ITERATIVE_QUERIES = (
    "transfer_components",
    "fraud_rings",
    "fraud_proximity",
    "money_trail",
    "circular_flow_groups",
    "account_communities",
    "account_pagerank",
)


@pytest.fixture(scope="module")
def tangle(tmp_path_factory):
    """Write a sparse graph with a hub, self-loops, duplicate edges, unusual account IDs and rows to be filtered out."""
    rng = random.Random(3)
    accounts = [f"C{n}" for n in range(50)] + ["", " C1", "c1", "C￮", "C\U0001f600"]
    edges = [rng.choices(accounts, k=2) for _ in range(55)] + [
        ("hub", account) for account in accounts[:25]
    ]
    edges += [
        ("C3", "hub"),
        ("alone", "alone"),
        ("C1", None),
        (None, "C2"),
        ("x", "y"),
        ("y", "x"),
        ("y", "z"),
    ]
    steps = [None, -1, 1, 2, 3, 4]
    amounts = [None, 5.0]
    labels = [0] * 6 + [1, 2]
    rows = [
        make_transfer(
            *edge, rng.choice(steps), rng.choice(amounts), isFraud=rng.choice(labels)
        )
        for edge in edges
    ]
    rows += rows[:9] + [
        txn(1, "transfer", 5.0, "x", "C1", isFraud=1),
        make_transfer("alone", "alone", isFraud=1),
    ]
    return write_tables(tmp_path_factory.mktemp("tangle"), txn_history=rows)


def make_transfer_chain(length, closed=False):
    """Build a transfer chain over shuffled account IDs, at two hops per hour. The first transfer is fraudulent."""
    senders = [f"C{n}" for n in random.Random(length).sample(range(length), length)]
    receivers = senders[1:] + senders[:closed]
    return [
        make_transfer(*edge, n // 2, isFraud=int(n == 0))
        for n, edge in enumerate(zip(senders, receivers))
    ]


@pytest.mark.parametrize("name", ITERATIVE_QUERIES)
def test_iterative_query_matches_brute_force_on_generated_data(spark, bank, name):
    assert_rows_equal(
        getattr(network, name)(spark, bank), getattr(brute_force, name)(read_rows(bank))
    )


@pytest.mark.parametrize("name", ITERATIVE_QUERIES)
def test_iterative_query_matches_brute_force_on_dirty_skewed_data(
    spark, crowded, tangle, name
):
    assert_rows_equal(
        getattr(network, name)(spark, tangle),
        getattr(brute_force, name)(read_rows(tangle)),
    )


@pytest.mark.parametrize("search", [fraud_proximity, money_trail, circular_flow_groups])
def test_traversals_have_no_depth_limit(spark, search):
    rows = make_transfer_chain(500, closed=True)
    rows[400]["step"] = 0
    rows += [make_transfer(rows[n]["nameDest"], f"leaf{n}", 200) for n in (100, 450)]
    with using_settings(spark, {ROWS_PER_SALT_SETTING: 100}):
        assert_rows_equal(
            search(history(spark, rows)), getattr(brute_force, search.__name__)(rows)
        )


def test_long_cycle_forms_one_component_where_every_account_is_a_broker(spark):
    rows = make_transfer_chain(5000, closed=True)
    assert_rows_equal(
        circular_flow_groups(history(spark, rows)).drop("account").distinct(),
        [("C0", 5000)],
    )
    assert broker_accounts(history(spark, rows)).count() == 5000


def test_connected_components_merge_across_small_edge_chunks(spark):
    rows = [
        row for n, row in enumerate(make_transfer_chain(300)) if n not in (40, 41, 200)
    ]
    random.Random(0).shuffle(rows)
    components = connected_components(
        history(spark, rows).select("nameOrig", "nameDest"), chunk_links=4
    )
    assert_rows_equal(
        label_groups(components, "component", "size"),
        brute_force.transfer_components(rows),
    )


def test_betweenness_is_exact_within_sketch_capacity(spark, any_size, tangle):
    rows = read_rows(tangle)
    bridged_pairs = brute_force.bridged_pairs(rows)
    expected = [
        (account, score, bridged_pairs[account])
        for account, score in brute_force.betweenness(rows).items()
    ]
    assert_rows_equal(
        broker_accounts(history(spark, rows), BrokerPolicy(sketch_size=64)), expected
    )


def test_betweenness_includes_paths_of_any_length(spark):
    isolated_cycle = [make_transfer(f"R{n}", f"R{(n + 1) % 70}") for n in range(70)]
    cycle_with_exit = [make_transfer(*edge) for edge in ("ab", "bc", "cd", "da", "ce")]
    rows = make_transfer_chain(36) + isolated_cycle + cycle_with_exit
    brokers_df = broker_accounts(history(spark, rows), BrokerPolicy(sketch_size=64))
    assert_rows_equal(
        brokers_df.select("account", "betweenness"),
        list(brute_force.betweenness(rows).items()),
    )


def test_each_hop_materializes_one_row_per_account_and_direction(spark, monkeypatch):
    def save_and_record(df, **metrics):
        saved_tables.append(save(df, **metrics))
        return saved_tables[-1]

    saved_tables = []
    monkeypatch.setattr(brokers, "save", save_and_record)
    rows = [
        make_transfer(*edge)
        for n in range(10)
        for edge in (("hub", f"C{n}"), (f"C{n}", "hub"))
    ]
    assert_rows_equal(broker_accounts(history(spark, rows)), [("hub", 90.0, 90)])
    assert max(table.count for table in saved_tables) == 2 * 11


def test_estimated_betweenness_is_independent_of_salting_and_batch_size(spark):
    edge_groups = [
        (("hub", f"C{n}"), (f"C{n}", "hub"), (f"C{n}", f"agent{n % 3}"))
        for n in range(30)
    ]
    rows = [make_transfer(*edge) for edges in edge_groups for edge in edges] + [
        make_transfer(f"agent{n}", "exit") for n in range(3)
    ]
    rows += [make_transfer(*edge) for edge in (("exit", "a"), "ab", "ba", "bc")]
    expected = broker_accounts(
        history(spark, rows), BrokerPolicy(sketch_size=4)
    ).collect()
    with using_settings(
        spark,
        {ROWS_PER_SALT_SETTING: 10, "spark.sql.execution.arrow.maxRecordsPerBatch": 3},
    ):
        assert_rows_equal(
            broker_accounts(history(spark, rows), BrokerPolicy(sketch_size=4)), expected
        )


def test_broker_accounts_finds_all_brokers_and_approximates_exact_ranking(spark, bank):
    exact = pd.Series(brute_force.betweenness(read_rows(bank)))
    estimated = (
        network.broker_accounts(spark, bank).toPandas().set_index("account").betweenness
    )
    assert sorted(estimated.index) == sorted(exact.index)
    assert (
        estimated.rank().corr(exact.rank()) >= 0.95
        and 0.75 <= (estimated / exact).median() <= 1.25
    )
    for top_k, min_overlap in ((10, 7), (50, 40)):
        assert (
            len(
                estimated.nlargest(top_k).index.intersection(
                    exact.nlargest(top_k).index
                )
            )
            >= min_overlap
        )


def test_adjacency_to_sampled_source_does_not_inflate_broker_rank(spark):
    def make_cycle(*accounts):
        return [
            make_transfer(*edge) for edge in zip(accounts, accounts[1:] + accounts[:1])
        ]

    # Each helper lies on the shortest paths of one account; the agent lies on those of 40 accounts.
    rows = [
        row for n in range(150) for row in make_cycle("hub", f"C{n}", f"helper{n}")
    ] + make_cycle("hub", "agent")
    rows += [row for n in range(40) for row in make_cycle("agent", f"client{n}")]
    hub, agent, third = (
        broker_accounts(history(spark, rows))
        .orderBy("betweenness", ascending=False)
        .take(3)
    )
    assert (hub.account, agent.account) == ("hub", "agent")
    assert third.betweenness <= 2 * brute_force.betweenness(rows)[third.account]


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similar_accounts_finds_all_pairs_meeting_jaccard_threshold(
    spark, crowded, threshold
):
    rng = random.Random(5)
    payees = {}
    for cluster in range(12):
        receivers = rng.sample(range(400), rng.choice([4, 5, 7, 12, 46, 150]))
        for member in range(6):
            sampled_receivers = [
                receiver for receiver in receivers if rng.random() < 0.85
            ]
            payees[f"C{member}-{cluster}"] = {
                "everybody's",
                *map(str, sampled_receivers + rng.sample(range(400), member % 3)),
            }
    expected = [
        (
            a,
            b,
            len(payees[a] & payees[b]),
            len(payees[a] & payees[b]) / len(payees[a] | payees[b]),
        )
        for a, b in combinations(
            sorted(sender for sender in payees if len(payees[sender]) >= 5), 2
        )
    ]
    history_df = history(
        spark,
        [
            txn(sender=sender, receiver=receiver)
            for sender in payees
            for receiver in payees[sender]
        ]
        * 2,
    )
    assert_rows_equal(
        find_similar_accounts(history_df, threshold),
        [pair for pair in expected if pair[3] >= threshold],
    )


def test_prefix_signatures_prune_candidate_pairs_when_merchants_are_widely_shared(
    spark,
):
    payments_df = spark.range(8 * 40_000).selectExpr(
        "id div 8 AS sender", "string(pmod(xxhash64(id), 500)) AS receiver"
    )
    signature_groups = build_prefix_signatures(
        save(payments_df.distinct()), Fraction(3, 5), 5
    ).groupBy("signature")
    candidate_count = (
        signature_groups.agg((count("*") * count_if("indexed")).alias("pairs"))
        .agg(F.sum("pairs"))
        .first()[0]
    )
    # Single-merchant signatures would generate 65 million candidate pairs.
    assert candidate_count < 65_000_000 / 20
