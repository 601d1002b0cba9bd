"""Salary inequality by education level, computed with a custom Python aggregator."""

from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from weirline.operators.mergeable import aggregate_groups
from weirline.sources.catalog import load_table


@dataclass
class SalaryDistribution:
    """Aggregation state: subscriber count and salary frequencies. Size grows with distinct salaries, not rows."""

    subscribers: int = 0
    earners: Counter[int] = field(default_factory=Counter)


class SalaryInequality:
    """Aggregator for the exact Gini coefficient and the trimmed mean (dropping 10% from each tail).

    Both exclude null and negative salaries. All sums are integers, so equal salaries give a Gini of exactly 0.
    """

    OUTPUTS = (
        "subscriber_count bigint, salary_count bigint, gini double, trimmed_mean double"
    )

    def start(self) -> SalaryDistribution:
        return SalaryDistribution()

    def add(self, state: SalaryDistribution, batch: pd.DataFrame) -> SalaryDistribution:
        counts = batch["salary"].value_counts()
        valid_counts = {
            salary: count
            for salary, count in zip(counts.index.tolist(), counts.tolist())
            if salary >= 0
        }
        return self.merge(state, SalaryDistribution(len(batch), Counter(valid_counts)))

    def merge(
        self, left: SalaryDistribution, right: SalaryDistribution
    ) -> SalaryDistribution:
        left.subscribers += right.subscribers
        left.earners.update(right.earners)
        return left

    def finish(
        self, state: SalaryDistribution
    ) -> tuple[int, int, float | None, float | None]:
        n = state.earners.total()
        trim_count = n // 10
        running_count = salary_sum = pairwise_diff_sum = trimmed_sum = 0
        for salary, count in sorted(state.earners.items()):
            pairwise_diff_sum += count * (salary * running_count - salary_sum)
            trimmed_sum += salary * max(
                min(running_count + count, n - trim_count)
                - max(running_count, trim_count),
                0,
            )
            running_count = running_count + count
            salary_sum = salary_sum + salary * count
        gini = pairwise_diff_sum / (n * salary_sum) if salary_sum else None
        return (
            state.subscribers,
            n,
            gini,
            trimmed_sum / (n - 2 * trim_count) if n else None,
        )


def salary_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subscriber and salary counts, Gini coefficient and trimmed mean salary per raw education value."""
    subscribers = load_table(spark, data_dir, "subscribers").select(
        "education", "salary"
    )
    return aggregate_groups(
        subscribers, ["education"], SalaryInequality(), SalaryInequality.OUTPUTS
    )
