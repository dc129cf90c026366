"""Tests for the generic operators against brute-force reference implementations."""

from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    lag,
    lit,
    repeat,
    spark_partition_id,
)

from shelfpulse.operators.batching import split_by_time
from shelfpulse.operators.components import connected_components
from shelfpulse.operators.cooccurrence import find_similar_items
from shelfpulse.operators.forests import find_roots
from shelfpulse.operators.frequent import find_frequent_values
from shelfpulse.operators.joins import (
    fits_broadcast,
    find_skewed_key_hashes,
    lookup_join,
)
from shelfpulse.operators.matching import join_on_phrase
from shelfpulse.operators.pagerank import page_rank
from shelfpulse.operators.ranking import top_n_per_group
from shelfpulse.operators.running import sort_within_groups
from shelfpulse.operators.spans import merge_intervals
from tests.building import at, settings
from tests.comparison import column, get_physical_plan, rows


def largest_task_share(df) -> float:
    partition_sizes = Counter(column(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third of which have key 0."""
    return spark.range(30_000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(tables, large_table_plans, how):
    keys = [0] * 200 + [None] * 100 + [7] * 100 + list(range(50))
    facts = tables.of("id int, key int", *enumerate(keys))
    lookup = tables.of(
        "key int, name string", (0, "a"), (0, "b"), (3, "c"), (None, "d"), (99, "e")
    )
    assert rows(lookup_join(facts, lookup, ["key"], how)) == rows(
        facts.join(lookup, "key", how)
    )


def test_skewed_int_keys_match_bigint_lookup_keys(tables, large_table_plans):
    facts = tables.of("id int, key int", *enumerate([0] * 50))
    lookup = tables.of("key bigint, name string", (0, "a"), (2**32, "b"))
    assert column(lookup_join(facts, lookup, ["key"]), "name") == ["a"] * 50


def test_salted_lookup_join_supports_unhashable_columns(tables, large_table_plans):
    facts = tables.of("id int, key int", *enumerate([0] * 50)).selectExpr(
        "key",
        "id AS `with.dot`",
        "struct(array(map(id, id))) AS maps",
        "parse_json('1') AS json",
    )
    joined = lookup_join(facts, tables.of("key int, name string", (0, "a")), ["key"])
    assert joined.columns == [*facts.columns, "name"]
    assert column(joined, "name") == ["a"] * 50


def test_skewed_key_is_spread_across_partitions(spark, skewed, large_table_plans):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined = lookup_join(skewed, spark.range(30_000).toDF("key"), ["key"])
        assert largest_task_share(joined) < 0.12


def test_skew_detection_flags_only_frequent_keys(skewed):
    assert len(find_skewed_key_hashes(skewed, ["key"])) == 1
    assert find_skewed_key_hashes(skewed, ["id"]) == []


def test_fits_broadcast_uses_measured_size_in_bytes(spark):
    def make_text_df(length):
        return spark.range(10).select(repeat(lit("x"), length).alias("text"))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert fits_broadcast(make_text_df(10))
        assert fits_broadcast(make_text_df(10).limit(0))
        assert not fits_broadcast(make_text_df(200))
        assert not fits_broadcast(
            make_text_df(200).select(array("text").alias("texts"))
        )


def test_frequent_values_stay_within_error_bounds_on_sketch_overflow(spark):
    value = expr("CASE WHEN id % 20 = 0 THEN -1 WHEN id % 40 = 1 THEN -2 ELSE id END")
    actual = find_frequent_values(
        spark.range(100_000, numPartitions=5), value, share=0.05, error=0.02
    )

    ((frequent_value, count, total),) = rows(actual)
    assert (frequent_value, total) == (-1, 100_000)
    assert count == pytest.approx(5000, abs=2000)


@pytest.mark.parametrize("suffix", ["Ab", "aa", "", "(.", "😀"])
def test_phrase_join_matches_brute_force(tables, suffix):
    rng = Random(3)

    def random_text(lengths):
        return "".join(rng.choices("aaaAbÉé (.\n😀", k=rng.choice(lengths)))

    names = [None, *(random_text(range(7)) for _ in range(40))]
    texts = [
        random_text(range(5)) + rng.choice(names[1:]) + suffix + random_text([9])
        for _ in range(80)
    ]
    expected = [
        (text_id, name_id)
        for text_id, text in enumerate(texts)
        for name_id, name in enumerate(names)
        if name is not None and (name + suffix).lower() in text.lower()
    ]

    joined = join_on_phrase(
        tables.of("text_id int, text string", *enumerate([*texts, None])),
        "text",
        tables.of("name_id int, name string", *enumerate(names)),
        "name",
        suffix,
    )
    assert rows(joined.select("text_id", "name_id")) == expected
    assert "NestedLoop" not in get_physical_plan(joined)


def test_connected_components_on_chain_star_and_random_graphs(tables):
    rng = Random(5)
    edges = list(pairwise(rng.sample(range(200), 200)))
    edges += [(399, leaf) for leaf in range(300, 399)]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)]
    components: dict[int, set[int]] = {}
    for left, right in edges:
        if left != right:
            merged = components.get(left, {left}) | components.get(right, {right})
            components |= dict.fromkeys(merged, merged)

    edges_df = tables.of("a int, b int", *edges, (700, 700), (701, None))
    actual = connected_components(edges_df, "a", "b")
    assert rows(actual) == sorted(
        (node, min(members)) for node, members in components.items()
    )


@pytest.mark.parametrize("broadcast_limit", ["10mb", "4kb"])
def test_find_roots_resolves_deep_chains_and_returns_null_for_cycles(
    spark, tables, broadcast_limit
):
    chain = [(node, node - 1) for node in range(1, 300)]
    cycles = [(500, 500), (501, 502), (502, 503), (503, 501), (504, 501), (505, 504)]
    edges_df = tables.of("child bigint, parent bigint", *chain, *cycles)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = find_roots(edges_df, "child", "parent")

    expected = [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycles
    ]
    assert rows(actual) == expected


@pytest.mark.parametrize("salted", [False, True])
def test_page_rank_matches_linear_system_solution(tables, request, salted):
    if salted:
        request.getfixturevalue("large_table_plans")
    rng, size = Random(7), 60
    weights = np.zeros((size, size))
    for _ in range(90):
        weights[rng.randrange(30), rng.randrange(45)] += rng.randint(1, 3)
    # Closed cycles are rank sinks, the worst case for power iteration convergence.
    for source, target in [
        (50, 51),
        (51, 50),
        (52, 53),
        (53, 54),
        (54, 52),
        (0, 50),
        (1, 52),
    ]:
        weights[source, target] += 1
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix, np.full(size, 0.15 / size)
    )

    nodes = tables.of("node bigint", *zip(range(size)))
    scores = page_rank(
        nodes, tables.of("source bigint, target bigint, weight bigint", *edges)
    )
    assert [score for _, score in rows(scores)] == pytest.approx(expected, rel=1e-8)


def test_sorted_groups_match_window_functions_and_split_skewed_key(
    spark, skewed, large_table_plans
):
    df = skewed.withColumn("key", expr("if(key = 0, 0, nullif(id % 5, 1))"))
    window = Window.partitionBy("key").orderBy(desc("id"))
    expected = df.withColumns(
        {"before": lag("id").over(window), "sum": F.sum("id").over(window)}
    )

    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        ordered = sort_within_groups(df, ["key"], [desc("id")])
        actual = (
            ordered.with_previous("before", "id")
            .with_running_sums(sum=col("id"))
            .rows()
        )
        assert rows(actual) == rows(expected)
        assert largest_task_share(actual) < 0.2
        assert largest_task_share(df.repartition("key")) > 0.33


def test_partitioning_is_deterministic_after_executor_loss(
    spark, skewed, large_table_plans
):
    joined = lookup_join(skewed, spark.range(30_000).toDF("key"), ["key"])
    summed = (
        sort_within_groups(skewed, ["key"], ["id"])
        .with_running_sums(sum=col("id"))
        .rows()
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    for result in (joined, summed):
        with_partition_id = result.withColumn("task", spark_partition_id())
        before = rows(with_partition_id)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert rows(with_partition_id) == before


def test_similar_items_match_brute_force(tables):
    rng = Random(11)
    baskets = [{int(rng.paretovariate(0.6)) % 25 for _ in range(4)} for _ in range(300)]
    baskets_by_item = {
        item: {i for i, items in enumerate(baskets) if item in items}
        for item in range(25)
    }
    expected = [
        (a, b)
        for (a, baskets_a), (b, baskets_b) in combinations(baskets_by_item.items(), 2)
        if len(baskets_a & baskets_b) >= max(3, len(baskets_a | baskets_b) / 10)
    ]

    records = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    actual = find_similar_items(
        tables.of("basket int, item int", *records), "basket", "item", 3, 10
    )
    assert expected
    assert sorted(tuple(sorted(pair)) for pair in rows(actual)) == expected


def test_intervals_merge_when_nested_or_exactly_max_gap_apart(tables):
    def day(offset):
        return at("2019-01-01") + timedelta(days=offset)

    intervals = [
        ("a", 0, 20),
        ("a", 1, 2),
        ("a", 23, 23),
        ("a", 26.5, 27),
        ("b", 24, 25),
    ]
    df = tables.of(
        "tag string, first_at timestamp_ntz, last_at timestamp_ntz, posts int",
        *[(tag, day(start), day(end), 1) for tag, start, end in intervals],
    )
    assert rows(merge_intervals(df, "tag", timedelta(days=3), ["posts"])) == [
        ("a", day(0), day(23), 3),
        ("a", day(26.5), day(27), 1),
        ("b", day(24), day(25), 1),
    ]


@pytest.mark.parametrize(
    "days", [[], [5] * 6, list(range(1, 28))], ids=["none", "tied", "spread"]
)
def test_split_by_time_returns_each_row_once_in_order(tables, days):
    times = [None, *(at(f"2019-02-{day:02d}") for day in days)]
    batches = split_by_time(tables.of("time timestamp_ntz", *zip(times)), "time", 3)
    assert len(batches) == 3
    assert [time for batch in batches for (time,) in rows(batch)] == times


def test_large_top_n_is_exact_with_per_partition_limit(spark):
    df = spark.range(9000, numPartitions=3).selectExpr("id % 2 AS key", "id")
    ranked = top_n_per_group(df, ["key"], [desc("id")], 1200)
    assert sorted(column(ranked, "id")) == list(range(6600, 9000))
    assert rows(ranked.filter("rank = 1")) == [(0, 8998, 1), (1, 8999, 1)]
