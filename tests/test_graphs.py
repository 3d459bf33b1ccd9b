import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from shopsignal.operators import graphs
from shopsignal.operators.baskets import count_cooccurrences
from shopsignal.operators.communities import modularity_communities
from shopsignal.operators.graphs import connected_components, shortest_path_lengths
from shopsignal.plans import navigation
from shopsignal.sources.catalog import ACCESS_EVENT_SCHEMA
from tests import by_hand
from tests.support import assert_same_rows, create_df, add_seq, rows

EDGE_SCHEMA = "src bigint, dst bigint"


def collect_components(labels_df):
    nodes_by_label = defaultdict(set)
    for node, label in rows(labels_df):
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def test_navigation_metrics_without_home_page_or_checkout(spark):
    events = add_seq(("192.0.2.1", "-", 0, "GET", url) for url in ("/a", "/b"))
    requests_df = create_df(spark, events, ACCESS_EVENT_SCHEMA)
    assert_same_rows(
        navigation.compute_click_depth(requests_df), [("/a", None), ("/b", None)]
    )
    assert_same_rows(
        navigation.compute_reach_probability(requests_df),
        [("/a", 1, 0.0), ("/b", 1, 0.0)],
    )


def test_shortest_paths_on_long_chain_with_shortcuts_and_unreachable_cycle(spark):
    shortcuts = [(20, 50), (300, 10), (120, 180)]
    cycle = [(900, 901), (901, 900), (901, 7)]
    edges = [*pairwise(range(400)), *shortcuts, *cycle]
    distances_df = shortest_path_lengths(
        create_df(spark, edges, EDGE_SCHEMA), create_df(spark, [(0,)], "node bigint")
    )
    assert_same_rows(distances_df, by_hand.hops_from(0, edges).items())


@pytest.mark.parametrize(
    "length, longest_fold", [(2000, graphs.MAX_FOLDED_HOPS), (120, 2)]
)
def test_shortest_paths_on_bidirectional_chain_take_logarithmic_stages(
    spark, monkeypatch, length, longest_fold
):
    stages = []
    contract_paths = graphs._skip_single_entrances
    monkeypatch.setattr(graphs, "MAX_FOLDED_HOPS", longest_fold)
    monkeypatch.setattr(
        graphs,
        "_skip_single_entrances",
        lambda df: stages.append(df) or contract_paths(df),
    )
    edges = [*pairwise(range(length)), *pairwise(reversed(range(length))), (30, 60)]
    distances_df = shortest_path_lengths(
        create_df(spark, edges, EDGE_SCHEMA), create_df(spark, [(3,)], "node bigint")
    )
    assert_same_rows(distances_df, by_hand.hops_from(3, edges).items())
    assert len(stages) < length.bit_length()


def test_adjacent_cliques_in_long_ring_are_merged(spark):
    # Moving a single node out of its triangle never improves modularity, so a merge phase is needed.
    edges = [
        (*pair, 1)
        for start in range(0, 180, 3)
        for pair in combinations(range(start, start + 3), 2)
    ]
    edges += [(start + 2, (start + 3) % 180, 1) for start in range(0, 180, 3)]
    communities = collect_components(
        modularity_communities(create_df(spark, edges, f"{EDGE_SCHEMA}, weight bigint"))
    )
    assert 8 <= len(communities) <= 30


def test_connected_components_of_long_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(300)),
        *((1_000, leaf) for leaf in range(1_001, 1_200)),
        *(tuple(rng.sample(range(-300, 0), 2)) for _ in range(140)),
    ]
    assert collect_components(
        connected_components(create_df(spark, edges, EDGE_SCHEMA))
    ) == by_hand.components(edges)


def test_hub_node_does_not_merge_adjacent_communities(spark):
    cliques = [range(start, start + 10) for start in range(0, 60, 10)]
    edges = [(*pair, 2) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(-1, node, 3) for node in range(60)]
    communities = collect_components(
        modularity_communities(create_df(spark, edges, f"{EDGE_SCHEMA}, weight bigint"))
    )
    assert {community - {-1} for community in communities} - {frozenset()} == set(
        map(frozenset, cliques)
    )


@pytest.mark.parametrize("small_basket", [2, 6, 1_000])
def test_cooccurrence_counts_are_exact_for_any_basket_size_threshold(
    spark, small_basket
):
    rng = random.Random(1)
    baskets = [
        {int(rng.paretovariate(0.4)) for _ in range(rng.randint(1, 14))}
        for _ in range(80)
    ]
    baskets += [set(range(250)), set(range(0, 500, 7))]
    baskets += [set(range(1_000, 1_012)) | {extra_item} for extra_item in range(5)]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = count_cooccurrences(
        create_df(spark, basket_items, "basket bigint, item bigint"), small_basket
    )

    assert_same_rows(pairs_df, expected)


def test_cooccurrences_avoid_self_join_of_very_large_basket(spark):
    large_basket_df = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets_df = spark.range(100_000).selectExpr(
        "id DIV 2 AS basket", "id AS item"
    )
    assert_same_rows(
        count_cooccurrences(large_basket_df.union(two_item_baskets_df)),
        [(item, item + 1, 2, 2, 2) for item in range(0, 100_000, 2)],
    )
