"""Brute-force, in-memory reference implementations of the graph algorithms."""

from collections import Counter, defaultdict


def filter_transfers(rows, loops=True):
    return [
        row
        for row in rows
        if row["type"] == "TRANSFER"
        and None not in ends(row)
        and (loops or row["nameOrig"] != row["nameDest"])
    ]


def ends(row):
    return row["nameOrig"], row["nameDest"]


def build_adjacency(rows, directed=False):
    graph = {account: set() for row in rows for account in ends(row)}
    for sender, receiver in map(ends, rows):
        graph[sender].add(receiver)
        if not directed:
            graph[receiver].add(sender)
    return graph


def search(graph, start):
    """Run a BFS from `start` and return the distance and shortest-path count for each reachable node."""
    distances = {start: 0}
    path_counts = Counter({start: 1})
    queue = [start]
    for account in queue:
        for neighbour in graph[account]:
            if neighbour not in distances:
                distances[neighbour] = distances[account] + 1
                queue.append(neighbour)
            if distances[neighbour] == distances[account] + 1:
                path_counts[neighbour] += path_counts[account]
    return distances, path_counts


def compute_reachability(graph):
    return {account: search(graph, account)[0] for account in graph}


def transfer_components(rows):
    return [
        (account, min(component), len(component))
        for account, component in compute_reachability(
            build_adjacency(filter_transfers(rows))
        ).items()
    ]


def fraud_rings(rows):
    fraud_rows = [row for row in filter_transfers(rows) if row["isFraud"] == 1]
    rings = []
    for component in set(
        map(frozenset, compute_reachability(build_adjacency(fraud_rows)).values())
    ):
        ring_rows = [row for row in fraud_rows if row["nameOrig"] in component]
        amounts, steps = (
            [row[name] for row in ring_rows if row[name] is not None]
            for name in ("amount", "step")
        )
        counts = (
            len(component),
            len({row["nameDest"] for row in ring_rows}),
            len(ring_rows),
        )
        step_range = min(steps, default=None), max(steps, default=None)
        rings.append(
            (min(component), *counts, sum(amounts) if amounts else None, *step_range)
        )
    return rings


def fraud_proximity(rows):
    suspects = {
        row["nameDest"] for row in filter_transfers(rows) if row["isFraud"] == 1
    }
    return [
        (
            account,
            *min(
                (
                    (distances[suspect], suspect)
                    for suspect in suspects
                    if suspect in distances
                ),
                default=(None, None),
            ),
        )
        for account, distances in compute_reachability(
            build_adjacency(filter_transfers(rows))
        ).items()
    ]


def money_trail(rows):
    transfers = [row for row in filter_transfers(rows) if row["step"] is not None]
    direct_arrivals = {
        (row["nameDest"], row["step"]) for row in transfers if row["isFraud"] == 1
    }
    arrivals = list(direct_arrivals)
    for account, step in arrivals:
        downstream = {
            (row["nameDest"], row["step"])
            for row in transfers
            if row["nameOrig"] == account and row["step"] >= step
        }
        arrivals.extend(downstream.difference(arrivals))
    earliest_steps = dict(sorted(arrivals, reverse=True))
    return [
        (account, step, account in dict(direct_arrivals))
        for account, step in earliest_steps.items()
    ]


def circular_flow_groups(rows):
    reachable = compute_reachability(
        build_adjacency(filter_transfers(rows), directed=True)
    )
    components = {
        account: [other for other in reachable[account] if account in reachable[other]]
        for account in reachable
    }
    return [
        (account, min(component), len(component))
        for account, component in components.items()
        if len(component) > 1
    ]


def account_communities(rows):
    graph = build_adjacency(filter_transfers(rows, loops=False))
    labels = {account: account for account in graph}
    for _ in range(10):
        label_counts = {
            account: Counter(labels[node] for node in graph[account] | {account})
            for account in graph
        }
        labels = {
            account: min(
                (-count, label) for label, count in label_counts[account].items()
            )[1]
            for account in graph
        }
    sizes = Counter(labels.values())
    return [(account, label, sizes[label]) for account, label in labels.items()]


def account_pagerank(rows):
    edges = [ends(row) for row in rows if None not in ends(row)]
    out_degrees = Counter(sender for sender, _ in edges)
    accounts = {account for edge in edges for account in edge}
    ranks = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        contributions = dict.fromkeys(
            accounts,
            sum(ranks[sink] for sink in accounts - out_degrees.keys()) / len(accounts),
        )
        for sender, receiver in edges:
            contributions[receiver] += ranks[sender] / out_degrees[sender]
        ranks = {
            account: 0.15 / len(accounts) + 0.85 * value
            for account, value in contributions.items()
        }
    return list(ranks.items())


def betweenness(rows):
    graph = build_adjacency(filter_transfers(rows, loops=False), directed=True)
    bfs_results = {account: search(graph, account) for account in graph}
    centrality = defaultdict(float)
    for start, (distances, path_counts) in bfs_results.items():
        for via in distances.keys() - {start}:
            via_distances, via_path_counts = bfs_results[via]
            for end in via_distances.keys() - {via}:
                if distances[via] + via_distances[end] == distances[end]:
                    centrality[via] += (
                        path_counts[via] * via_path_counts[end] / path_counts[end]
                    )
    return dict(centrality)


def bridged_pairs(rows):
    graph = build_adjacency(filter_transfers(rows, loops=False), directed=True)
    return Counter(
        via
        for start in graph
        for via in graph[start]
        for _ in graph[via] - graph[start] - {start}
    )
