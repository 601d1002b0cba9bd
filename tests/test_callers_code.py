"""Test user-defined aggregates and ordered folds against pure-Python references across different partitionings."""

import random
from collections import defaultdict
from functools import reduce
from itertools import combinations

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from tests.support import sort_rows, collect_sorted_rows, table
from weirline.operators import mergeable
from weirline.operators.custom import fold_in_order
from weirline.operators.mergeable import aggregate_groups
from weirline.plans.subscribers.inequality import SalaryInequality
from weirline.session import overriding


@pytest.fixture(autouse=True)
def small_batches_and_many_tasks(spark):
    with (
        overriding(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
        overriding(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


def group_rows(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, *_, value in rows:
        groups[key].append(value)
    return groups


def brute_force_inequality(salaries: list[int | None]) -> tuple:
    valid_salaries = sorted(
        salary for salary in salaries if salary is not None and salary >= 0
    )
    n = len(valid_salaries)
    trimmed = valid_salaries[
        len(valid_salaries) // 10 : len(valid_salaries) - len(valid_salaries) // 10
    ]
    gini = (
        sum(b - a for a, b in combinations(valid_salaries, 2))
        / (n * sum(valid_salaries))
        if sum(valid_salaries)
        else None
    )
    return len(salaries), n, gini, sum(trimmed) / len(trimmed) if n else None


@pytest.mark.parametrize("partitions", [1, 13])
def test_aggregate_matches_brute_force_on_skewed_data(spark, monkeypatch, partitions):
    monkeypatch.setattr(mergeable, "LANES", 3)
    rng = random.Random(1)
    salaries = [None, -5, 0, 10, 10, 4000, 2**31 - 1]
    rows = [
        (rng.choice(["hot", None, str(rng.randrange(40))]), rng.choice(salaries))
        for _ in range(1500)
    ]
    rows += [("equal", 7)] * 30 + [("zero", 0), ("unpaid", None), ("", -1)]
    subscribers_df = table(spark, rows, "education string, salary int").repartition(
        partitions
    )
    result_df = aggregate_groups(
        subscribers_df, ["education"], SalaryInequality(), SalaryInequality.OUTPUTS
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (key, *brute_force_inequality(group)) for key, group in group_rows(rows).items()
    )


def test_aggregate_receives_one_batch_at_a_time_and_matches_spark_grouping(spark):
    class BatchSizeAggregator:
        def start(self):
            return 0, 0

        def add(self, state, batch):
            return self.merge(state, (len(batch), len(batch)))

        def merge(self, left, right):
            return left[0] + right[0], max(left[1], right[1])

        def finish(self, state):
            return state

    keys = [
        (x, y)
        for x in (None, float("nan"), 0.0, -0.0, 1.5)
        for y in (None, 2**62, 2**62 + 1)
    ]
    df = table(
        spark, [(*key, 1) for key in keys * 20], "x double, y bigint, value int"
    ).repartition(2)
    result_df = aggregate_groups(
        df, ["x", "y"], BatchSizeAggregator(), "count bigint, most int"
    )
    normalized_columns = [(col("x") + 0.0).cast("string"), "y", "count"]
    assert collect_sorted_rows(
        result_df.select(*normalized_columns)
    ) == collect_sorted_rows(df.groupBy("x", "y").count().select(*normalized_columns))
    for input_df, expected in [(df, (300, 7)), (df.limit(0), (0, 0))]:
        assert collect_sorted_rows(
            aggregate_groups(
                input_df, [], BatchSizeAggregator(), "count bigint, most int"
            )
        ) == [expected]


@pytest.mark.parametrize(("partitions", "ranges"), [(1, 1), (5, 3), (3, 40)])
def test_ordered_fold_matches_left_fold(spark, partitions, ranges):
    rng = random.Random(2)
    rows = [
        (rng.choice([0, None, rng.randrange(30)]), position, rng.choice("abcdé"))
        for position in [None, *range(900)]
    ]
    shuffled_df = table(
        spark, rng.sample(rows, len(rows)), "key int, at int, text string"
    ).repartition(partitions)

    def concatenate(left, right):
        return (left[0] + right[0],)

    with overriding(spark, "spark.sql.shuffle.partitions", str(ranges)):
        grouped_result = collect_sorted_rows(
            fold_in_order(shuffled_df, ["key"], ["at"], concatenate)
        )
        global_result = collect_sorted_rows(
            fold_in_order(shuffled_df.drop("key"), [], ["at"], concatenate)
        )
    assert grouped_result == sort_rows(
        (key, *reduce(concatenate, zip(texts)))
        for key, texts in group_rows(rows).items()
    )
    assert global_result == [("".join(text for *_, text in rows),)]


def test_ordered_fold_parallelizes_hot_key_and_handles_empty_input(spark):
    def merge_partition_masks(left, right):
        return (left[0] | right[0] | 1 << TaskContext.get().partitionId(),)

    df = spark.range(4000, numPartitions=8).selectExpr(
        "'hot' AS key", "0 AS at", "0L AS tasks"
    )
    ((_, partition_mask),) = collect_sorted_rows(
        fold_in_order(df, ["key"], ["at"], merge_partition_masks)
    )
    assert partition_mask.bit_count() >= 6
    assert (
        collect_sorted_rows(
            fold_in_order(df.limit(0), ["key"], ["at"], merge_partition_masks)
        )
        == []
    )
