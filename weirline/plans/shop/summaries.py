"""Daily shop KPIs, per product category and overall, updated incrementally as late and corrected files arrive.

Each summary stores the aggregates its KPIs are derived from and a checkpoint of the last delivery applied. A run
applies the deltas from subsequent deliveries, reading only the affected orders.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cache, partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, try_divide

from weirline.functions.numbers import decimal_parts_schema, combine_decimal_parts
from weirline.operators.columns import union_all
from weirline.plans.shop import tallies
from weirline.plans.shop.ledger import LINES_PER_BUCKET, Ledger
from weirline.plans.shop.validation import (
    judge_files,
    filter_valid_lines,
    filter_valid_plain_files,
)
from weirline.session import run_concurrently
from weirline.sources.catalog import as_struct
from weirline.sources.csv_files import Layout
from weirline.sources.keyed import KeyedTable
from weirline.sources.landing import LandingFolder
from weirline.sources.line_files import BUNDLE, PLAIN, read_lines, filter_by_suffix
from weirline.sources.scratch import materialise, scratch_scope
from weirline.sources.tables import ParquetTable

log = logging.getLogger(__name__)

_ORDER_TOTALS_SCHEMA = (
    f"orders bigint, returned_orders bigint, {decimal_parts_schema('revenue')}"
)


class Summary(ABC):
    """A table partitioned by ``order_date``, with the ``published`` columns and a struct of ``tallied`` aggregates."""

    keys: list[str]
    published: str
    tallied: str

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{self.published}, tallies struct<{self.tallied}>"
        self.table = ParquetTable(spark, path, schema, partition_by="order_date")

    @abstractmethod
    def changes(self, entries_df: DataFrame, through_id: int) -> DataFrame:
        """Return additive deltas for the new entries. Each row has the keys and a subset of the aggregate columns."""

    @abstractmethod
    def kpis(self) -> dict[str, Column]:
        """Return the expressions that derive the published KPIs from the aggregates."""

    def claim(self, latest_id: int) -> tuple[int, int] | None:
        """Claim the next delivery range as (exclusive start, inclusive end), or return None if up to date.

        The claim is persisted so that an interrupted run is retried with exactly the same range.
        """
        committed_id = self.table.recall("delivery", 0)
        claimed_id = self.table.recall("claimed", 0)
        if claimed_id == committed_id < latest_id:
            self.table.remember(claimed=(claimed_id := latest_id))
        return (committed_id, claimed_id) if claimed_id > committed_id else None

    def add(self, entries_df: DataFrame, through_id: int) -> None:
        """Apply the deltas for a claimed delivery range. Only the affected date partitions are read and overwritten."""
        agg_columns = as_struct(self.tallied).names
        dates = self.table.partitions_of(entries_df) - {None}
        combined_df = union_all(
            [
                self.table.read(dates).select(*self.keys, "tallies.*"),
                self.changes(entries_df, through_id),
            ]
        )
        totals_df = combined_df.groupBy(*self.keys).agg(
            *[expr(f"sum(zeroifnull({name})) AS {name}") for name in agg_columns]
        )
        summary_df = totals_df.where("orders > 0").withColumns(
            {**self.kpis(), "tallies": struct(*agg_columns)}
        )
        self.table.replace_partitions(summary_df, dates, delivery=through_id)


class CategorySummary(Summary):
    """Daily KPIs per category: revenue, average item price and order return rate."""

    keys = ["order_date", "category"]
    published = "order_date date, category string, daily_revenue double, avg_order_value double, avg_return_rate double"
    tallied = f"{_ORDER_TOTALS_SCHEMA}, priced_lines {tallies.INTEGER_DECIMAL_TYPE}, {decimal_parts_schema('prices')}"

    def changes(self, entries_df: DataFrame, through_id: int) -> DataFrame:
        return tallies.compute_category_deltas(entries_df)

    def kpis(self) -> dict[str, Column]:
        return {
            "daily_revenue": combine_decimal_parts("revenue"),
            "avg_order_value": try_divide(
                combine_decimal_parts("prices"), "priced_lines"
            ),
            "avg_return_rate": col("returned_orders") / col("orders"),
        }


class OrderSummary(Summary):
    """Daily KPIs: order count, revenue, items sold, order return rate and unique customers.

    Distinct customer counts are not additive, so a keyed table tracks order counts per customer and day to update them.
    """

    keys = ["order_date"]
    published = """
        order_date date, total_orders bigint, total_revenue double, total_items_sold bigint,
        return_rate double, unique_customers bigint
    """
    tallied = f"{_ORDER_TOTALS_SCHEMA}, items {tallies.INTEGER_DECIMAL_TYPE}, customers bigint"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "order_date date, user_id bigint, orders bigint, delivery int"
        keys = ["order_date", "user_id"]
        self.customer_days = KeyedTable(
            spark, f"{path}_customers", schema, keys, LINES_PER_BUCKET, fewest_buckets=1
        )

    def changes(self, entries_df: DataFrame, through_id: int) -> DataFrame:
        sales_deltas_df = materialise(tallies.compute_customer_order_deltas(entries_df))
        count_deltas_df = (
            sales_deltas_df.groupBy(*self.customer_days.keys)
            .agg(F.sum("sign").alias("orders"))
            .where("orders != 0")
        )
        self.customer_days.append_once(count_deltas_df, "delivery", through_id)
        prior_counts_df = self.customer_days.find(count_deltas_df).where(
            col("delivery") < through_id
        )
        return union_all(
            [
                sales_deltas_df,
                tallies.compute_order_deltas(sales_deltas_df),
                tallies.compute_customer_deltas(prior_counts_df, count_deltas_df),
            ]
        )

    def kpis(self) -> dict[str, Column]:
        return {
            "total_orders": col("orders"),
            "total_revenue": combine_decimal_parts("revenue"),
            "total_items_sold": col("items").try_cast("bigint"),
            "return_rate": col("returned_orders") / col("orders"),
            "unique_customers": col("customers"),
        }


SUMMARIES = {"category": CategorySummary, "order": OrderSummary}
SummaryName = Literal["category", "order"]


def _summary(spark: SparkSession, output: str, name: SummaryName) -> Summary:
    return SUMMARIES[name](spark, f"{output}/{name}_summary")


def read_summary(spark: SparkSession, output: str, summary: SummaryName) -> DataFrame:
    """Read the KPIs written by ``publish_summaries``."""
    return _summary(spark, output, summary).table.read().drop("tallies")


@scratch_scope()
def publish_summaries(
    spark: SparkSession,
    landing: str,
    output: str,
    archive: str,
    summaries: Sequence[SummaryName] = tuple(SUMMARIES),
    layout: Layout = "single_line",
) -> bool:
    """Validate pending files, update the summaries and archive the processed files.

    Valid records are stored in a ledger under ``output``, where a redelivered file replaces its previous version.
    Results match a full recompute, even for a summary that earlier runs skipped. Nothing is published until every
    dataset has received a valid file. Rejected plain files are not archived. Returns whether anything was published.
    """
    folder = LandingFolder(spark, landing, archive, suffix=(PLAIN, BUNDLE))
    ledger = Ledger(spark, f"{output}/ledger")
    files = folder.waiting_files()
    lines_df = read_lines(spark, files, layout)
    (validation_results, valid_file_counts), entries_df = run_concurrently(
        spark, [partial(judge_files, lines_df), partial(ledger.entries, lines_df)]
    )
    if not (any if ledger.latest else all)(valid_file_counts.values()):
        log.warning(
            "No summaries are published. Valid files per dataset: %s", valid_file_counts
        )
        return False

    ledger.add(filter_valid_lines(entries_df, validation_results))
    # An interrupted run reprocesses the same files. This is idempotent because each replaces its previous version.
    _catch_up(
        [_summary(spark, output, name) for name in dict.fromkeys(summaries)], ledger
    )
    folder.archive(
        [
            *filter_valid_plain_files(files, validation_results),
            *filter_by_suffix(files, BUNDLE),
        ]
    )
    return True


def _catch_up(summaries: Sequence[Summary], ledger: Ledger) -> None:
    get_affected_entries = cache(ledger.lines_around)
    while pending := {
        summary: id_range
        for summary in summaries
        if (id_range := summary.claim(ledger.latest))
    }:
        update_tasks = [
            partial(summary.add, get_affected_entries(*id_range), id_range[1])
            for summary, id_range in pending.items()
        ]
        run_concurrently(ledger.spark, [*update_tasks, ledger.file_away])
