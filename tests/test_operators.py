"""Tests comparing the generic operators with brute-force reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tableferry.operators import graphs, joins, multisets
from tableferry.operators.joins import (
    HOT_KEY_ROWS_SETTING,
    join_lookup,
    semi_join,
    anti_join,
)
from tableferry.operators.ordering import with_running_totals
from tableferry.operators.versions import deduplicate_by_key
from tests.support import assert_same_rows, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_nested_loop_join(spark, how, match_nulls):
    keys = (
        [(1, "a")] * 9
        + [(None, "a")] * 9
        + [(1, None)] * 9
        + [(2, "a"), (3, "b"), (None, None)]
    )
    rows = [(*key, index) for index, key in enumerate(keys)]
    lookup = {
        (1, "a"): "hot",
        (None, "a"): "hot null",
        (2, "a"): "cold",
        (None, None): "cold null",
        (9, "z"): "unused",
    }

    expected = []
    for row in rows:
        matched_value = (
            lookup.get(row[:2]) if match_nulls or None not in row[:2] else None
        )
        if how == "left" or (how == "inner" and matched_value):
            expected.append((*row, matched_value))
        elif how == ("left_semi" if matched_value else "left_anti"):
            expected.append(row)

    joined_df = join_lookup(
        create_df(spark, "`a.b` int, c string, n int", rows),
        create_df(
            spark,
            "`a.b` bigint, c string, found string",
            [(*key, value) for key, value in lookup.items()],
        ),
        ["a.b", "c"],
        how,
        match_nulls=match_nulls,
    )
    assert_same_rows(joined_df, expected)


def test_hot_key_is_spread_across_partitions(spark):
    spark.conf.set(HOT_KEY_ROWS_SETTING, "1000")
    skewed_df = spark.range(80_000, numPartitions=40).select(
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("key")
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        assert (
            get_max_partition_fraction(
                anti_join(skewed_df, spark.range(10).toDF("key"), ["key"])
            )
            < 0.1
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_KEYS, 0])
def test_all_hot_keys_are_split_regardless_of_relative_frequency(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    df = spark.range(32_000, numPartitions=8).select((F.col("id") % 2000).alias("key"))
    joined_df = semi_join(df, spark.range(2000).toDF("key"), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    distribution_df = joined_df.groupBy("key").agg(
        F.count("*"), F.count_distinct("task") > 1
    )
    assert_same_rows(distribution_df, [(key, 16, True) for key in range(2000)])


def test_semi_and_anti_joins_are_complementary_with_null_and_nan_keys(spark):
    left_df = create_df(
        spark, "key double", [(None,), (None,), (float("nan"),), (0.0,), (1.0,)]
    )
    right_df = create_df(
        spark, "key double", [(None,), (float("nan"),), (float("nan"),)]
    )
    assert_same_rows(anti_join(left_df, right_df, ["key"]), [(0.0,), (1.0,)])
    assert_same_rows(
        semi_join(left_df, right_df, ["key"]), [(None,), (None,), (float("nan"),)]
    )


@pytest.mark.parametrize("group", [[], ["team"]])
def test_running_totals_match_sequential_reference(spark, group):
    rng = random.Random(1)
    rows = [
        (rng.choice(["big", "big", "big", "small", None]), turn, rng.randint(-5, 9))
        for turn in range(600)
    ]
    counts, sums, expected = Counter(), Counter(), []
    for team, turn, points in reversed(rows):
        key = team if group else ()
        counts[key] += 1
        sums[key] += points
        expected.append((team, turn, points, counts[key], sums[key]))

    df = create_df(spark, "team string, turn int, points int", rows)
    totals_df = with_running_totals(
        df, group, [F.desc("turn")], {"place": F.lit(1), "total": F.col("points")}
    )
    assert_same_rows(totals_df, expected)
    assert get_max_partition_fraction(totals_df) < 0.5


def test_multiset_difference_spreads_duplicates_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(multisets, "COPIES_PER_CHUNK", 7)
    source_df = create_df(
        spark,
        "a string, stamp string",
        [(None, "new")] * 500 + [("", "new")] * 8 + [("x", "new")],
    )
    target_df = create_df(
        spark,
        "a string, stamp string",
        [(None, "old")] * 3 + [("", None)] + [("x", "old")] * 2,
    )
    missing_df = multisets.multiset_difference(source_df, target_df, ["a"])
    assert_same_rows(missing_df, [(None, "new")] * 497 + [("", "new")] * 7)
    assert (
        get_max_partition_fraction(missing_df) < 0.8
        or spark.sparkContext.defaultParallelism == 1
    )


def test_deduplicate_keeps_highest_ranked_row_and_breaks_ties_by_value(spark):
    nan = float("nan")
    rows = [
        (1, 9.0, None),
        (1, 1.0, "b"),
        (2, None, "a"),
        (2, nan, "a"),
        (2, 1e308, "a"),
        (None, 0.0, None),
    ]
    df = create_df(spark, "key int, value double, stamp string", rows)
    deduplicated_df = deduplicate_by_key(df, ["key"], [F.col("stamp")])
    assert_same_rows(deduplicated_df, [(1, 1.0, "b"), (2, nan, "a"), (None, 0.0, None)])


def generate_cyclic_graph(seed: int) -> list[tuple[int, int]]:
    """Return an edge list with chains, a two-parent chain, a hub, a cycle and random edges, using shuffled node IDs."""
    rng = random.Random(seed)
    edges = [(node, node - 1) for node in range(1, 60) if node % 20]
    edges += [(node, node - step) for node in range(62, 70) for step in (1, 2)]
    edges += [(node, 70) for node in range(71, 90)]
    edges += [(90, 91), (91, 92), (92, 90), (93, 92), (91, 19)]
    edges += [tuple(rng.sample(range(100), 2)) for _ in range(12)]
    ids = rng.sample(range(-500, 500), 100)
    return sorted({(ids[child], ids[parent]) for child, parent in edges})


def compute_shortest_distances(edges, start) -> dict[int, int]:
    parents = defaultdict(list)
    for child, parent in edges:
        parents[child].append(parent)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for parent in parents[node]:
            if parent not in distances:
                distances[parent] = distances[node] + 1
                queue.append(parent)
    return distances


def create_edges_df(spark, edges):
    return create_df(spark, "child bigint, parent bigint", edges)


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_bfs(spark, seed):
    edges = generate_cyclic_graph(seed)
    undirected_edges = edges + [edge[::-1] for edge in edges]
    component_by_node = {
        node: min(compute_shortest_distances(undirected_edges, node))
        for node in itertools.chain(*edges)
    }
    expected = [
        (node, component)
        for node, component in component_by_node.items()
        if node != component
    ]
    assert_same_rows(
        graphs.connected_components(create_edges_df(spark, edges)), expected
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_longest_paths_match_topological_levels(spark, seed):
    edges = generate_cyclic_graph(seed)
    lengths = dict.fromkeys(itertools.chain(*edges))
    for length in range(len(lengths)):
        blocked_nodes = {child for child, parent in edges if lengths[parent] is None}
        lengths |= {
            node: length
            for node in lengths
            if lengths[node] is None and node not in blocked_nodes
        }
    assert None in lengths.values()
    assert_same_rows(
        graphs.longest_paths(create_edges_df(spark, edges)), lengths.items()
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_targets_match_bfs(spark, seed):
    edges = generate_cyclic_graph(seed)
    nodes = sorted(set(itertools.chain(*edges)))
    targets = random.Random(seed).sample(nodes, 8)
    reachable = {
        node: [
            (dist, dest)
            for dest, dist in compute_shortest_distances(edges, node).items()
            if dest in targets
        ]
        for node in nodes
    }
    nearest_df = graphs.nearest_targets(
        create_edges_df(spark, edges), create_df(spark, "node bigint", zip(targets))
    )
    assert_same_rows(
        nearest_df,
        [
            (node, *min(candidates))
            for node, candidates in reachable.items()
            if candidates
        ],
    )


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per call to ``graphs.stage_observed``."""
    calls, stage_observed = [], graphs.stage_observed
    monkeypatch.setattr(
        graphs,
        "stage_observed",
        lambda *args, **kwargs: calls.append(1) or stage_observed(*args, **kwargs),
    )
    return calls


def test_two_parent_chain_converges_in_far_fewer_passes_than_levels(spark, passes):
    spark.conf.set(HOT_KEY_ROWS_SETTING, "100000")
    edges_df = create_edges_df(
        spark,
        [
            (node, node - step)
            for node in range(1, 100)
            for step in (1, 2)
            if step <= node
        ],
    )
    assert_same_rows(
        graphs.longest_paths(edges_df), [(node, node) for node in range(100)]
    )
    nearest_df = graphs.nearest_targets(
        edges_df, create_df(spark, "node bigint", [(0,)])
    )
    assert_same_rows(nearest_df, [(node, (node + 1) // 2, 0) for node in range(100)])
    assert len(passes) <= 2 * 12


def test_long_chain_converges_in_few_passes(spark, passes):
    # Every child also references one hub node, like foreign keys to a shared currency table.
    edges_df = create_edges_df(
        spark, [(node, parent) for node in range(1, 500) for parent in (node - 1, -1)]
    )

    assert_same_rows(
        graphs.longest_paths(edges_df),
        [(-1, 0), *((node, node) for node in range(500))],
    )
    nearest_df = graphs.nearest_targets(
        edges_df, create_df(spark, "node bigint", [(0,)])
    )
    assert_same_rows(nearest_df, [(node, node, 0) for node in range(500)])
    assert_same_rows(
        graphs.connected_components(edges_df.filter("parent >= 0")),
        [(node, 0) for node in range(1, 500)],
    )
    assert len(passes) <= 3 * 13


def test_longest_paths_terminates_on_cycle_with_outgoing_edge(spark):
    edges_df = create_edges_df(spark, [(1, 2), (2, 1), (2, 3), (3, 4)])
    assert_same_rows(
        graphs.longest_paths(edges_df), [(1, None), (2, None), (3, 1), (4, 0)]
    )
