"""Tests for the graph algorithms, checked against brute-force results on small graphs."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kopeck.graph import communities as louvain
from kopeck.graph.communities import find_communities
from kopeck.graph.groups import connected_components
from kopeck.graph.rank import page_rank
from kopeck.graph.rings import find_rings
from kopeck.graph.trace import trace_funds
from kopeck.plans.network import queries
from kopeck.session import overridden
from tests.support import (
    DAY,
    assert_matches_reference_sql,
    day,
    make_ledger,
    op,
    collect_row_counts,
    run_reference_sql,
    write_tables,
)

FLOWS = "payer long, payee long, weight double"


def brute_force_rank(flows, iterations=20):
    accounts = {node for payer, payee, _ in flows for node in (payer, payee)}
    out_weights = Counter()
    for payer, _, weight in flows:
        out_weights[payer] += weight
    scores = dict.fromkeys(accounts, 1.0)
    for _ in range(iterations):
        contributions = dict.fromkeys(
            accounts,
            sum(scores[a] for a in accounts if a not in out_weights) / len(accounts),
        )
        for payer, payee, weight in flows:
            contributions[payee] += scores[payer] * weight / out_weights[payer]
        scores = {a: 0.15 + 0.85 * contributions[a] for a in accounts}
    return scores


def brute_force_trace(payments, source):
    hops = {(source, DAY): 0}
    frontier = [(source, DAY)]
    for node, reached_on in frontier:
        for state in {
            (payee, paid_on)
            for payer, payee, paid_on in payments
            if payer == node != 40702 and paid_on >= reached_on
        } - set(hops):
            hops[state] = hops[node, reached_on] + 1
            frontier.append(state)
    arrivals = defaultdict(list)
    for (account, arrival_date), hop_count in hops.items():
        arrivals[account].append((arrival_date, hop_count))
    return Counter(
        (account, *map(min, zip(*paths)))
        for account, paths in arrivals.items()
        if account != source
    )


def modularity(flows, community):
    total_weight = sum(weight for *_, weight in flows)
    strengths = Counter()
    for payer, payee, weight in flows:
        strengths[community[payer]] += weight
        strengths[community[payee]] += weight
    internal_weight = sum(
        weight for payer, payee, weight in flows if community[payer] == community[payee]
    )
    return internal_weight / total_weight - sum(
        (strength / 2 / total_weight) ** 2 for strength in strengths.values()
    )


def reference_flows(data_dir, conversion_query, excluded=()):
    rows = [
        (row["account_db"], row["account_cr"], row["rub_amount"])
        for row in run_reference_sql(data_dir, conversion_query)
    ]
    valid_rows = [
        row for row in rows if None not in row and not set(row[:2]) & set(excluded)
    ]
    return [
        (payer, payee, float(amount))
        for payer, payee, amount in valid_rows
        if payer != payee and amount > 0
    ]


def test_find_rings_requires_ordered_dates_and_amounts_in_range(spark):
    def make_ring(first_account, amounts, day_offsets):
        return [
            op(
                first_account + n,
                first_account + (n + 1) % 3,
                amounts[n],
                day(day_offsets[n]),
            )
            for n in range(3)
        ]

    operations = [
        *make_ring(10, ["100", "90", "100"], [0, 0, 7]),
        op(12, 10, "95", day(3)),
        *make_ring(20, ["100", "89,99", "95"], [0, 1, 2]),
        *make_ring(30, ["100", "95", "100,01"], [0, 1, 2]),
        *make_ring(40, ["100", "95", "95"], [0, 1, 8]),
        *make_ring(50, ["100", "95", "95"], [0, 2, 1]),
        *make_ring(60, ["7", "7", "7"], [0, 0, 0]),
        *make_ring(40700, ["7", "7", "7"], [0, 0, 0]),
    ]
    assert collect_row_counts(
        find_rings(make_ledger(spark, operations * 2)),
        "account_a",
        "account_c",
        "end_date",
    ) == Counter([(10, 12, day(3)), (60, 62, DAY), (61, 60, DAY), (62, 61, DAY)])


@pytest.mark.parametrize("cells_per_salt", [100_000, 100])
def test_payment_rings_match_reference_sql_on_dense_graph(
    spark, tmp_path, monkeypatch, cells_per_salt
):
    monkeypatch.setattr("kopeck.graph.rings._CELLS_PER_SALT", cells_per_salt)
    rng = random.Random(6)
    accounts = [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 5, 6]
    operations = [
        op(
            rng.choice(accounts),
            rng.choice(accounts),
            f"{rng.lognormvariate(0, 1):.2f}",
            day(rng.randrange(70)),
        )
        for _ in range(3000)
    ]
    data_dir = write_tables(tmp_path, ledger_operations=operations)
    assert len(run_reference_sql(data_dir, "payment_rings")) > 300
    assert_matches_reference_sql(
        queries.payment_rings(spark, data_dir), data_dir, "payment_rings"
    )


def test_connected_components_merges_chains_and_hubs_across_tasks_and_chunks(spark):
    rng = random.Random(7)
    random_ids = rng.sample(range(-(2**62), 2**62 - 1), 300)
    components = [list(range(1000, 1600)), random_ids, list(range(2000, 2400)), [1, 2]]
    edges = [
        *itertools.pairwise(components[0]),
        *itertools.pairwise(random_ids),
        (1, 2),
        (1, 2),
    ]
    edges += [(2399, spoke) for spoke in range(2000, 2399)]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        labels = connected_components(
            spark.createDataFrame(edges, "low long, high long"), edges_per_chunk=50
        )
    nodes_by_label = defaultdict(list)
    for node, label in labels.collect():
        nodes_by_label[label].append(node)
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(
        map(sorted, components)
    )


def test_account_rank_matches_brute_force_on_edge_case_data(
    spark, awkward_dir, without_broadcasts
):
    expected = brute_force_rank(reference_flows(awkward_dir, "operations_rub"))
    assert dict(queries.account_rank(spark, awkward_dir).collect()) == pytest.approx(
        expected, rel=1e-10
    )


@pytest.mark.parametrize("iterations", [1, 7])
def test_page_rank_matches_brute_force_with_dangling_nodes_and_sharded_hubs(
    spark, iterations
):
    rng = random.Random(8)
    pairs = {
        (rng.choice([0, 0, 1, rng.randrange(40)]), rng.randrange(-5, 90))
        for _ in range(400)
    }
    flows = [
        (payer, payee, rng.uniform(1, 1000)) for payer, payee in pairs if payer != payee
    ]
    scores = dict(
        page_rank(
            spark.createDataFrame(flows, FLOWS), iterations, edges_per_task=25
        ).collect()
    )
    assert scores == pytest.approx(brute_force_rank(flows, iterations), rel=1e-10)
    assert sum(scores.values()) == pytest.approx(len(scores))


def test_trace_funds_tracks_earliest_arrival_and_shortest_path_independently(spark):
    shortest_path = [op(0, 12, on=day(9))]
    earliest_path = [op(n, n + 1, on=day(1)) for n in range(12)]
    downstream = [op(12, 20, on=day(2)), op(12, 21, on=day(0)), op(12, 0, on=day(9))]
    not_traversed = [
        op(0, 30, on=day(-1)),
        op(0, 31, "-5"),
        op(0, 40702),
        op(40702, 32, on=day(5)),
        op(0, None),
    ]
    reached = trace_funds(
        make_ledger(spark, shortest_path + earliest_path + downstream + not_traversed),
        0,
        DAY,
    )
    assert collect_row_counts(reached) == Counter(
        [
            *[(n, day(1), n) for n in range(1, 12)],
            (12, day(1), 1),
            (20, day(2), 13),
            (40702, DAY, 1),
        ]
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "tiny_dir"])
def test_funds_trace_matches_brute_force(spark, request, without_broadcasts, tables):
    data_dir = request.getfixturevalue(tables)
    cleaned = [
        row
        for row in run_reference_sql(data_dir, "operations_clean")
        if (row["amount"] or 0) > 0
    ]
    payments = {
        (row["account_db"], row["account_cr"], row["date_op"]) for row in cleaned
    }
    expected = brute_force_trace(
        [payment for payment in payments if None not in payment], 40802
    )
    assert len(expected) > 10
    assert collect_row_counts(queries.funds_trace(spark, data_dir)) == expected


def test_find_communities_separates_weakly_linked_cliques_with_sharded_hubs(
    spark, without_broadcasts
):
    cliques = [range(start, start + 6) for start in range(0, 80, 10)]
    flows = [
        (a, b, 10.0) for clique in cliques for a, b in itertools.combinations(clique, 2)
    ]
    flows += [(start + 5, (start + 10) % 80, 1.0) for start in range(0, 80, 10)] + [
        (100, 101, 3.0)
    ]
    flows += [(0, spoke, 0.001) for spoke in range(-40, 0)]
    communities = find_communities(
        spark.createDataFrame(flows, FLOWS), edges_per_task=20
    )
    by_account = {row.account_id: row for row in communities.collect()}
    assert all(
        row.community_id == (account // 10 * 10 if account > 9 else -40)
        for account, row in by_account.items()
    )
    assert len(by_account) == 90
    assert (by_account[15].community_size, by_account[15].internal_share) == (
        6,
        pytest.approx(50 / 51),
    )


def test_louvain_sweeps_do_not_broadcast_node_tables(spark, monkeypatch):
    events = []

    def make_spy(event, func):
        return lambda *args: events.append(event) or func(*args)

    monkeypatch.setattr(F, "broadcast", make_spy("broadcast", F.broadcast))
    monkeypatch.setattr(louvain, "_moved", make_spy("sweep", louvain._moved))
    pairs = spark.createDataFrame([(n, n + 1, 1.0) for n in range(0, 20, 2)], FLOWS)
    assert collect_row_counts(
        find_communities(pairs, min_gain=2), "community_size"
    ) == {(2,): 20}
    first_sweep = events.index("sweep")
    assert events[first_sweep : first_sweep + 2] == ["sweep", "sweep"]


def test_trading_communities_have_high_modularity_on_sample_data(spark, small_dir):
    flows = reference_flows(small_dir, "operations_rub_asof", excluded=(40702, 40802))
    community = dict(
        queries.trading_communities(spark, small_dir)
        .select("account_id", "community_id")
        .collect()
    )
    assert set(community) == {node for flow in flows for node in flow[:2]}
    assert modularity(flows, community) > 0.6
