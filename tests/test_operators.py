import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, spark_partition_id, when

from tests.support import sort_rows, collect_sorted_rows, table
from weirline.operators import (
    custom,
    imputation,
    joins,
    merge,
    ordered,
    quantiles,
    sampling,
    statistics,
    top,
)

HOT_ROWS = 60_000


def make_skewed_df(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("key")
    return spark.range(HOT_ROWS, numPartitions=8).select("id", key)


@pytest.fixture
def tasks_as_shuffled(spark, large_table_paths):
    """Disable AQE partition coalescing so that tests can measure skew across shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def max_hot_rows_per_task(df) -> int:
    pdf = df.withColumn("task", spark_partition_id()).toPandas()
    return pdf[pdf["key"] == 0]["task"].value_counts().max()


def test_lookup_join_distributes_hot_key_across_partitions(spark, tasks_as_shuffled):
    joined_df = joins.lookup_join(
        make_skewed_df(spark),
        spark.range(5000).select(col("id").alias("key"), lit(1).alias("one")),
        "key",
    )
    assert joined_df.count() == HOT_ROWS
    assert max_hot_rows_per_task(joined_df) <= HOT_ROWS / 6


def test_row_number_distributes_hot_key_across_partitions(spark, tasks_as_shuffled):
    numbered_df = ordered.with_row_number(
        make_skewed_df(spark), "position", [col("id")], ["key"]
    )
    assert (
        numbered_df.where("key = 0 AND id < 5000 AND position != id / 3 + 1").count()
        == 0
    )
    assert max_hot_rows_per_task(numbered_df) <= HOT_ROWS / 6


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, large_table_paths, how):
    df = table(
        spark,
        [(i, [None, "hot", f"k{i % 7}"][i % 3]) for i in range(3000)],
        "id int, key string",
    )
    lookup_df = table(
        spark,
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)],
        "key string, value int",
    )
    expected_df = df.join(lookup_df, "key", how)
    assert collect_sorted_rows(
        joins.lookup_join(df, lookup_df, "key", how).select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_fits_broadcast_uses_measured_size(spark):
    large_df = spark.range(5_000_000)
    assert joins.fits_broadcast(large_df.where("id < 10"))
    assert not joins.fits_broadcast(large_df)


def test_full_join_keeps_unmatched_rows_from_both_sides(spark):
    items_df = table(spark, [(3,), (1,), (2,), (6,), (2,), (None,)], "item_product int")
    products_df = table(
        spark, [(product_id,) for product_id in range(1, 6)], "product int"
    )
    expected = [
        (None, None),
        (None, 4),
        (None, 5),
        (1, 1),
        (2, 2),
        (2, 2),
        (3, 3),
        (6, None),
    ]
    assert (
        collect_sorted_rows(
            joins.full_join(items_df, products_df, "item_product", "product")
        )
        == expected
    )


def test_distributed_running_aggregates_match_sequential_computation(
    spark, large_table_paths
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, "hot", "hot", f"g{i % 40}"]),
            i,
            rng.choice([None] * 30 + [i]),
        )
        for i in range(900)
    ]
    expected = []
    for group in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == group]
        values = [row[2] for row in group_rows]
        forward_filled = accumulate(values, lambda acc, x: acc if x is None else x)
        backward_filled = list(
            accumulate(values[::-1], lambda acc, x: acc if x is None else x)
        )[::-1]
        totals = accumulate(value or 0 for value in values)
        expected += [
            (*row, *agg_values)
            for row, *agg_values in zip(
                group_rows, totals, forward_filled, backward_filled
            )
        ]

    value_col = col("value")
    aggregates = {
        "total": ordered.running_sum(value_col),
        "forward": ordered.nearest_non_null(value_col),
        "backward": ordered.nearest_non_null(value_col, backward=True),
    }
    result_df = ordered.with_running(
        table(spark, rows, "name string, at int, value int"),
        ["name"],
        [col("at")],
        aggregates,
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize(
    ("dense", "ranks"), [(False, [5, 2, 2, 2, 1]), (True, [3, 2, 2, 2, 1])]
)
def test_ties_share_a_rank(spark, large_table_paths, dense, ranks):
    scores_df = table(spark, [(1,), (5,), (5,), (5,), (9,)], "score int")
    assert [
        rank
        for _, rank in collect_sorted_rows(
            ordered.with_rank(scores_df, "rank", [-col("score")], dense=dense)
        )
    ] == ranks


def test_exact_quantiles_match_numpy(spark, large_table_paths):
    rng = random.Random(2)
    groups = {
        "spread": [rng.gauss(0, 9) for _ in range(500)],
        "tied": [1.0] * 300 + [2.0] * 100,
        "single": [4.0],
    }
    df = table(
        spark,
        [(name, value) for name, values in groups.items() for value in [*values, None]],
        "name string, x double",
    )
    probabilities = {"low": 0.0, "q1": 0.25, "q3": 0.75, "high": 1.0}
    quantiles_df = quantiles.exact_quantiles(
        quantiles.count_values(df, "name", "x"), "name", probabilities
    )
    assert {name: values for name, *values in collect_sorted_rows(quantiles_df)} == {
        name: pytest.approx(list(np.quantile(values, list(probabilities.values()))))
        for name, values in groups.items()
    }


def test_statistics_handle_constant_and_all_null_columns(spark):
    df = table(
        spark,
        [(0.1, None, float(i), "all") for i in range(7)],
        "same double, none double, rising double, c string",
    )
    assert collect_sorted_rows(statistics.describe(df, ["none"])) == [
        ("none", 0, *[None] * 7)
    ]
    corr_matrix = {
        (a, b): rest
        for a, b, *rest in collect_sorted_rows(
            statistics.correlations(df, ["same", "none", "rising"])
        )
    }
    assert len(corr_matrix) == 9
    assert [
        corr_matrix["same", "rising"],
        corr_matrix["none", "rising"],
        corr_matrix["rising", "rising"],
    ] == [
        [7, None],
        [0, None],
        [7, 1.0],
    ]
    assert [
        row[-1] for row in collect_sorted_rows(statistics.histogram(df, "same", 3, "c"))
    ] == [0, 0, 7]
    imputed_df = imputation.impute(df.select("none"), median=["none"])
    assert set(collect_sorted_rows(imputed_df)) == {(None, 0)}


def test_top_k_per_group_keeps_ties(spark):
    plays_df = table(
        spark, [("pop", count) for count in (9, 8, 7, 7, 6)], "genre string, plays int"
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            top.top_k_per_group(plays_df, ["genre"], [desc("plays")], 3)
        )
    ] == [7, 7, 8, 9]


def test_replace_by_key_never_matches_null_keys(spark):
    target_df = table(
        spark, [(1, "old"), (2, "kept"), (None, "old")], "id int, v string"
    )
    source_df = table(spark, [(1, None), (3, "new"), (None, "new")], "id int, v string")
    assert collect_sorted_rows(merge.replace_by_key(target_df, source_df, ["id"])) == [
        (None, "new"),
        (None, "old"),
        (1, None),
        (2, "kept"),
        (3, "new"),
    ]


def test_update_columns_preserves_target_only_columns(spark):
    target_df = table(
        spark, [(1, 10, "seen"), (2, 20, "seen")], "id int, v int, note string"
    )
    source_df = table(spark, [(1, None), (3, 30)], "id int, v int")
    assert collect_sorted_rows(merge.update_columns(target_df, source_df, ["id"])) == [
        (1, None, "seen"),
        (2, 20, "seen"),
        (3, 30, None),
    ]


def test_new_surrogate_keys_are_unique_and_above_existing_max(spark):
    df = spark.range(2000).select(
        col("id").alias("key"), when(col("id") < 50, col("id") + 1).alias("sk")
    )
    ids = [
        sk
        for _, sk in collect_sorted_rows(
            merge.with_surrogate_key(df, "sk", ["key"], above=50)
        )
    ]
    assert ids[:50] == list(range(1, 51))
    assert len(set(ids)) == 2000 and min(ids[50:]) > 50 and max(ids) < 4000


def test_sampling_is_independent_of_partitioning_and_row_order(spark):
    df = spark.range(4000)
    sample = collect_sorted_rows(sampling.sample_rows(df, "id", 333, seed=42))
    assert sample == collect_sorted_rows(
        sampling.sample_rows(df.repartition(5).orderBy(desc("id")), "id", 333, seed=42)
    )
    assert sample != collect_sorted_rows(sampling.sample_rows(df, "id", 333, seed=43))
    assert [row_number for row_number, _ in sample] == list(range(1, 334))
    assert all(
        50 <= sum(key // 1000 == quartile for _, key in sample) <= 117
        for quartile in range(4)
    )
    assert df.where(sampling.is_held_out("id", 0.3, 42)).count() == pytest.approx(
        1200, abs=2 * 4000**0.5
    )


def test_reduce_by_key_aggregates_across_batches_and_partitions(spark):
    df = (
        make_skewed_df(spark)
        .coalesce(2)
        .select(nullif("key", lit(1)).alias("key"), "id", col("id").alias("most"))
    )
    reduced_df = custom.reduce_by_key(
        df,
        ["key"],
        lambda left, right: (left[0] + right[0], np.maximum(left[1], right[1])),
    )
    assert collect_sorted_rows(reduced_df) == collect_sorted_rows(
        df.groupBy("key").agg(F.sum("id"), F.max("most"))
    )


def test_reduce_without_keys(spark):
    def compute_total(df):
        return collect_sorted_rows(
            custom.reduce_by_key(df, [], lambda left, right: (left[0] + right[0],))
        )

    assert compute_total(spark.range(30_001)) == [(30_000 * 30_001 // 2,)]
    assert compute_total(spark.range(0)) == []


def test_filter_map_preserves_bigint_precision_and_validates_row_count(spark):
    df = table(spark, [(2**62 + 1,), (None,), (-1,)], "n bigint").coalesce(1)
    assert collect_sorted_rows(
        custom.filter_map(df, lambda pdf: pdf["n"] > 0, lambda pdf: pdf + 1, "n bigint")
    ) == [(2**62 + 2,)]
    with pytest.raises(PythonException, match="turned 1 rows into 0"):
        custom.filter_map(
            df, lambda pdf: pdf["n"] > 0, lambda pdf: pdf.head(0), "n bigint"
        ).collect()
