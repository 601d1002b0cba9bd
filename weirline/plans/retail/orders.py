"""Order search, count and pagination queries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_first,
    col,
    count_if,
    date_format,
    desc,
    desc_nulls_last,
    lit,
    posexplode,
    to_date,
)

from weirline.functions.times import in_month, timestamp_ntz_literal, on_day
from weirline.operators.columns import union_labelled
from weirline.operators.top import last_page, page
from weirline.sources.catalog import load_table

UNPAID_STATUSES = ("O", "P")
ORDER_COLUMNS = ["o_orderkey", "o_custkey", "o_orderstatus", "o_orderdate"]
PERIOD_FORMATS = {
    "day": "yyyy-MM-dd",
    "month": "yyyy-MM",
    "year": "yyyy",
    "weekday": "EEEE",
}


@dataclass(frozen=True)
class OrderSearch:
    """Order filter criteria, combined with AND. Unset fields are ignored. ``month`` is a (year, month) tuple."""

    statuses: Sequence[str] | None = None
    month: tuple[int, int] | None = None
    day: date | None = None
    instant: datetime | None = None
    customer: int | None = None

    def condition(self) -> Column:
        """Build the filter predicate for the orders table. Null values never match."""
        order_date = col("o_orderdate")
        conditions = [lit(True)]
        if self.statuses is not None:
            conditions.append(col("o_orderstatus").isin(list(self.statuses)))
        if self.month is not None:
            conditions.append(in_month(order_date, *self.month))
        if self.day is not None:
            conditions.append(on_day(order_date, self.day))
        if self.instant is not None:
            conditions.append(order_date == timestamp_ntz_literal(self.instant))
        if self.customer is not None:
            conditions.append(col("o_custkey") == self.customer)
        return reduce(and_, conditions)


SAVED_FILTERS = {
    "unpaid": OrderSearch(statuses=UNPAID_STATUSES),
    "month": OrderSearch(month=(1997, 3)),
    "day": OrderSearch(day=date(1997, 3, 14)),
    "instant": OrderSearch(instant=datetime(1998, 7, 17)),
    "customer": OrderSearch(customer=7),
    "unpaid_in_month": OrderSearch(statuses=UNPAID_STATUSES, month=(1997, 3)),
}


def find_orders(
    spark: SparkSession,
    data_dir: str,
    searches: Mapping[str, OrderSearch] = SAVED_FILTERS,
) -> DataFrame:
    """Return the matching orders and match count for each named search. Table scans are shared across searches."""
    conditions = {
        name: order_filter.condition() for name, order_filter in searches.items()
    }
    matched_df = load_table(spark, data_dir, "orders").where(
        reduce(or_, conditions.values())
    )
    search_names = lit(list(conditions))
    match_counts = matched_df.agg(array(*map(count_if, conditions.values()))).scalar()
    exploded_df = matched_df.select(
        *ORDER_COLUMNS,
        posexplode(array(*conditions.values())).alias("search", "is_hit")
    )
    return exploded_df.where("is_hit").select(
        search_names[col("search")].alias("search_name"),
        *ORDER_COLUMNS,
        match_counts[col("search")].alias("match_count")
    )


def order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by day, month, year and weekday. Coarser grains are rolled up from the daily counts."""
    orders_df = load_table(spark, data_dir, "orders").where(
        col("o_orderdate").isNotNull()
    )
    daily_df = orders_df.groupBy(to_date("o_orderdate").alias("date")).count()
    periods_df = daily_df.withColumns(
        {grain: date_format("date", fmt) for grain, fmt in PERIOD_FORMATS.items()}
    )
    unpivoted_df = periods_df.unpivot("count", list(PERIOD_FORMATS), "grain", "period")
    return unpivoted_df.groupBy("grain", "period").agg(
        F.sum("count").alias("order_count")
    )


def recent_orders(spark: SparkSession, data_dir: str, page_size: int = 10) -> DataFrame:
    """Return the first, second and last page of orders, sorted by date descending with nulls last."""
    orders_df = load_table(spark, data_dir, "orders").select(*ORDER_COLUMNS)
    newest_first = [desc_nulls_last("o_orderdate"), asc("o_orderkey")]
    oldest_first = [asc_nulls_first("o_orderdate"), desc("o_orderkey")]
    pages = {
        "first": page(orders_df, newest_first, 1, page_size),
        "second": page(orders_df, newest_first, 2, page_size),
        "last": last_page(orders_df, oldest_first, page_size),
    }
    return union_labelled("page", pages)
