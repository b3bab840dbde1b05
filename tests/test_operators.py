"""Test generic operators against brute-force results on skewed and edge-case data."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, shiftright, spark_partition_id

from aulario.operators import (
    columns,
    components,
    distributions,
    joins,
    numbering,
    ranking,
)
from aulario.operators.regression import fit_linear_predictor, estimate_period_effects
from tests.support import assert_same_rows, create_dataframe, get_query_plan, rows_of


def test_rename_is_case_sensitive_and_name_collisions_raise(spark):
    df = create_dataframe(spark, [], "AMIE string, Zona string, other string")
    renamed_df = columns.rename_columns(
        df, {"AMIE": "code", "zona": "zone", "absent": "x"}
    )
    assert columns.lowercase_columns(renamed_df).columns == ["code", "zona", "other"]
    with pytest.raises(ValueError, match="zona"):
        columns.lowercase_columns(columns.rename_columns(df, {"other": "ZONA"}))


def test_drop_empty_rows_removes_only_all_null_or_nan_rows(spark):
    rows = [(1, None, None), (2, None, math.nan), (3, "", None), (4, None, 0.0)]
    df = create_dataframe(spark, rows, "id int, a string, b double").toDF(
        "id", "a.b", "c`d"
    )
    assert rows_of(columns.drop_empty_rows(df, ignore=["id"]), "id") == [(3,), (4,)]


def test_drop_empty_rows_can_be_planned_with_many_renamed_columns(spark):
    df = spark.range(3).selectExpr(
        *[f"nullif(id + {n}, {n}) AS C{n}" for n in range(40)]
    )
    assert (
        columns.drop_empty_rows(columns.lowercase_columns(df)).filter("c1 > 0").count()
        == 2
    )


def test_cast_to_bigint_parses_strings_and_preserves_large_integers(spark):
    df = create_dataframe(
        spark, [("12.9", 2**62 + 1), (None, None)], "a string, b bigint"
    )
    converted_df = columns.cast_to_bigint(df, ["a", "b", "absent"])
    assert rows_of(converted_df) == [(12, 2**62 + 1), (0, 0)]
    with pytest.raises(SparkRuntimeException, match="Not a number: abc"):
        columns.cast_to_bigint(
            create_dataframe(spark, [("abc",)], "a string"), ["a"]
        ).collect()


def test_conform_to_schema_matches_columns_by_name(spark):
    df = create_dataframe(spark, [(1, "x")], "b int, a string")
    conformed_df = columns.conform_to_schema(
        df, {"a": "string", "c": "int", "b": "bigint"}
    )
    assert rows_of(conformed_df) == [("x", None, 1)]
    with pytest.raises(ValueError, match="no column for: b"):
        columns.conform_to_schema(df, {"a": "string"})


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, configure, as_if_large, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    positions = Random(partitions).sample(range(-(2**60), 2**60), 30)
    df = create_dataframe(spark, zip(positions), "position bigint")
    numbered_df = numbering.add_row_numbers(df, ["position"], "id", start=2**40)
    assert_same_rows(rows_of(numbered_df), enumerate(sorted(positions), start=2**40))


@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 9)), min_size=60
    )
)
def test_running_totals_accumulate_across_blocks(spark, entries):
    df = create_dataframe(
        spark, [(n, *e) for n, e in enumerate(entries)], "n int, g string, w int"
    )
    totals_df = numbering.with_running_total(
        df, ["g"], "n", shiftright("n", 3), col("w")
    )
    expected = [
        (
            n,
            sum(w for g, w in entries[: n + 1] if g == key),
            sum(w for g, w in entries if g == key),
        )
        for n, (key, _) in enumerate(entries)
    ]
    assert_same_rows(rows_of(totals_df, "n", "running_total", "group_total"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_join_matches_unsalted_join(spark, as_if_large, how, null_safe):
    join_key = expr(
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END"
    )
    df = spark.range(40_000).withColumn("key", join_key)
    lookup_df = spark.range(500).selectExpr("int(nullif(id, 0)) AS key", "id AS value")
    join = joins.join_null_safe if null_safe else DataFrame.join
    unsalted_df = join(df, lookup_df, ["key"], how)
    salted_df = joins.lookup_join(
        df, lookup_df, ["key"], how, spread_by="id", null_safe=null_safe
    )
    assert Counter(rows_of(salted_df)) == Counter(rows_of(unsalted_df))


def test_lookup_join_distributes_hot_key_across_partitions(
    spark, configure, as_if_large
):
    configure("spark.sql.shuffle.partitions", 16)
    df = spark.range(120_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    joined_df = joins.lookup_join(
        df, spark.range(120_000).toDF("key"), ["key"], spread_by="id"
    )
    partition_sizes = [
        n for _, n in rows_of(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 120_000
    assert max(partition_sizes) < 2 * 120_000 / 16


def test_lookup_join_respects_broadcast_threshold(spark, configure):
    df = spark.range(10_000).selectExpr("id", "id AS key")
    lookup_df = spark.range(100).toDF("key")
    assert "BroadcastHashJoin" in get_query_plan(
        joins.lookup_join(df, lookup_df, ["key"], spread_by="id")
    )
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "Broadcast" not in get_query_plan(
        joins.lookup_join(df, lookup_df, ["key"], spread_by="id")
    )


def test_latest_per_key_keeps_entire_row_and_breaks_ties_by_lowest_position(spark):
    rows = [
        ("a", "2020", 1, "old"),
        ("a", "2021", 3, "second"),
        ("a", "2021", -(2**63), None),
        ("a", None, 0, "undated"),
        (None, None, 5, "only"),
    ]
    df = create_dataframe(
        spark, rows, "key string, year string, position bigint, name string"
    )
    latest_df = ranking.latest_per_key(df, ["key"], "year", "position")
    assert_same_rows(rows_of(latest_df), [rows[2], rows[4]])


def test_ranking_reduces_map_side_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "id")
    assert "partial_max_by" in get_query_plan(ranking.first_per_key(df, ["key"], "id"))
    assert "2, Partial" in get_query_plan(ranking.top_per_group(df, ["key"], ["id"], 2))


def generate_grouped_values(values):
    rng = Random(5)
    group_sizes = {"large": 400, "ten": 10, "eleven": 11, "one": 1, None: 2}
    return {group: rng.choices(values, k=size) for group, size in group_sizes.items()}


def test_percentiles_match_numpy(spark):
    groups = generate_grouped_values([n / 7 for n in range(-20, 90)] + [1e12])
    df = create_dataframe(
        spark, [(g, v) for g in groups for v in groups[g]], "g string, v double"
    )
    result_df = distributions.compute_percentiles(
        df, ["g"], "v", {"low": 0.0, "p90": 0.9, "high": 1.0}
    )
    expected = [
        (g, len(v), *np.percentile(v, [0, 90, 100]).tolist()) for g, v in groups.items()
    ]
    assert_same_rows(rows_of(result_df), expected)


def test_concentration_matches_pairwise_gini_and_top_decile_share(spark):
    groups = generate_grouped_values([*range(1, 60), 10**15]) | {"equal": [7] * 30}
    df = create_dataframe(
        spark, [(g, v) for g in groups for v in groups[g]], "g string, v bigint"
    )
    expected = [
        (
            group,
            len(sizes),
            sum(sizes),
            sum(abs(a - b) for a, b in itertools.combinations(sizes, 2))
            / len(sizes)
            / sum(sizes),
            sum(sorted(sizes)[-math.ceil(len(sizes) / 10) :]) / sum(sizes),
        )
        for group, sizes in groups.items()
    ]
    assert_same_rows(
        rows_of(distributions.compute_concentration(df, ["g"], "v")), expected
    )


def test_area_under_roc_matches_pairwise_definition(spark):
    rng = Random(2)
    scored = [
        ("g", float(s := rng.randrange(9)), rng.random() < s / 9) for _ in range(150)
    ]
    df = create_dataframe(
        spark,
        [*scored, ("one_sided", 1.0, True)],
        "g string, score double, hit boolean",
    )
    pair_scores = [
        (a > b) + (a == b) / 2
        for _, a, label_a in scored
        if label_a
        for _, b, label_b in scored
        if not label_b
    ]
    result_df = distributions.area_under_roc(df, ["g"], "score", "hit")
    assert_same_rows(
        rows_of(result_df),
        [("g", sum(pair_scores) / len(pair_scores)), ("one_sided", None)],
    )


def test_connected_components_converges_quickly_on_chains_and_stars(spark, monkeypatch):
    chain = [(n, n + 1) for n in range(1000)]
    star = [(2999, n) for n in range(2000, 2999)]
    cycles = [(5000, 5001), (5001, 5000), (5001, 5002), (5002, 5000), (6000, 6000)]
    iterations, original_heads = [], components._heads
    monkeypatch.setattr(
        components,
        "_heads",
        lambda *args: iterations.append(1) or original_heads(*args),
    )

    components_df = components.connected_components(
        create_dataframe(spark, chain + star + cycles, "x int, y int")
    )
    nodes_by_component = {}
    for node, component in rows_of(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [range(1001), range(2000, 3000), range(5000, 5003)]
    assert sorted(map(sorted, nodes_by_component.values())) == list(map(list, expected))
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert len(iterations) <= 2 * math.log2(1000) + 4


def test_logistic_regression_converges_with_large_frequency_weights(spark):
    probabilities = {x: 1 / (1 + math.exp(1 + 0.4 * x)) for x in range(8)}
    weighted_rows = [
        (x, y, 1e10 * (p if y else 1 - p))
        for x, p in probabilities.items()
        for y in (0, 1)
    ]
    df = create_dataframe(spark, weighted_rows, "x int, y int, n double")
    log_odds = fit_linear_predictor(df, [col("x")], col("y"), col("n"), "binomial", 0.0)
    assert all(
        actual == pytest.approx(-1 - 0.4 * x)
        for x, actual in rows_of(df.select("x", log_odds))
    )


def test_period_effects_match_least_squares_with_dummy_variables(spark):
    rng = Random(3)
    connected_rows = [
        (u, p, rng.random()) for u in range(25) for p in range(6) if rng.random() < 0.5
    ]
    disconnected_rows = [(90, 8, 1.0), (90, 9, 3.0), (91, 11, 2.0)]
    design_matrix = np.zeros((len(connected_rows), 25 + 6))
    for row_index, (unit, period, _) in enumerate(connected_rows):
        design_matrix[row_index, [unit, 25 + period]] = 1
    effects = np.linalg.lstsq(design_matrix, [value for *_, value in connected_rows])[
        0
    ][25:]

    df = create_dataframe(
        spark, connected_rows + disconnected_rows, "unit int, period int, y double"
    )
    counts = Counter(period for _, period, _ in connected_rows + disconnected_rows)
    expected = [
        (p, n, float(effects[p] - effects[0]) if p < 6 else None)
        for p, n in counts.items()
    ]
    assert_same_rows(
        rows_of(estimate_period_effects(df, "unit", "period", col("y"))), expected
    )
