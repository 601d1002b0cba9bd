"""The star schema: an apartment dimension, a user dimension and a viewings fact table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, greatest, lit, to_date

from weirline.functions.times import EPOCH, timestamp_ntz_literal
from weirline.operators.columns import union_all
from weirline.operators.joins import lookup_join
from weirline.operators.merge import latest_per_key, find_new_rows, with_surrogate_key
from weirline.plans.apartments.schemas import VIEWING_DEDUP_ORDER, VIEWING_KEY
from weirline.session import cached, run_concurrently
from weirline.sources.catalog import as_struct
from weirline.sources.changes import INSERT, ChangeFeed
from weirline.sources.keyed import KeyedTable
from weirline.sources.scratch import scratch_scope
from weirline.sources.tables import ParquetTable

DIM_APARTMENTS_SCHEMA = """
    apartment_id bigint, title string, category string, body string, amenities string,
    bathrooms decimal(3,1), bedrooms decimal(3,1), has_photo string, pets_allowed string,
    price_display string, price_type string, square_feet int, address string, cityname string,
    state string, latitude decimal(10,7), longitude decimal(10,7)
"""
FACT_VIEWINGS_SCHEMA = """
    viewing_id bigint, apartment_id bigint, user_id bigint, viewed_at timestamp_ntz, is_wishlisted boolean,
    call_to_action string, price decimal(10,2), fee decimal(10,2), currency string
"""


def _get_current_listings(
    apartments: DataFrame, attributes: DataFrame, *columns: str
) -> DataFrame:
    """Select ``columns`` from each apartment's latest version and join its attributes."""
    versions = apartments.select("id", "last_modified_timestamp", *columns)
    current = latest_per_key(versions, ["id"], ["last_modified_timestamp"])
    return current.join(attributes, "id").withColumnRenamed("id", "apartment_id")


def apartment_rows(apartments: DataFrame, attributes: DataFrame) -> DataFrame:
    """Build a dimension row for each raw listing that has matching attributes."""
    joined = (
        apartments.select("id", "title")
        .join(attributes, "id")
        .withColumnRenamed("id", "apartment_id")
    )
    return joined.select(*as_struct(DIM_APARTMENTS_SCHEMA).names)


def build_fact_viewings(
    viewings: DataFrame, apartments: DataFrame, attributes: DataFrame, since: datetime
) -> DataFrame:
    """Build one fact row per viewing at or after ``since``, using the apartment's current price.

    Viewings with a null user ID or an unknown apartment are dropped.
    """
    recent = viewings.where(
        (col("viewed_at") >= timestamp_ntz_literal(since)) & col("user_id").isNotNull()
    )
    deduplicated = latest_per_key(
        recent.select(*VIEWING_KEY, *VIEWING_DEDUP_ORDER),
        VIEWING_KEY,
        VIEWING_DEDUP_ORDER,
    )
    prices = _get_current_listings(
        apartments, attributes.select("id", "fee"), "price", "currency"
    )
    return lookup_join(deduplicated, prices, "apartment_id", sampled=recent).select(
        *VIEWING_KEY,
        (col("is_wishlisted") == "Y").alias("is_wishlisted"),
        "call_to_action",
        "price",
        "fee",
        "currency",
    )


class StarSchema:
    """The dimension and fact tables stored under ``warehouse``. All merges are idempotent."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.dim_apartments = KeyedTable(
            spark,
            f"{warehouse}/dim_apartments",
            DIM_APARTMENTS_SCHEMA,
            ["apartment_id"],
        )
        self.apartment_changes = ChangeFeed(
            self.dim_apartments, as_struct(DIM_APARTMENTS_SCHEMA).names[1:]
        )
        self.dim_users = KeyedTable(
            spark, f"{warehouse}/dim_users", "user_id bigint", ["user_id"]
        )
        self.fact_viewings = ParquetTable(
            spark,
            f"{warehouse}/fact_viewings",
            f"{FACT_VIEWINGS_SCHEMA}, viewed_on date",
            partition_by="viewed_on",
        )

    @scratch_scope()
    def follow_listings(
        self, apartments: ChangeFeed, attributes: ChangeFeed, load_no: int
    ) -> None:
        """Upsert new and changed apartments into the dimension without keeping history (SCD Type 1).

        An ID is only looked up and joined if either raw feed has an insert or a change to a dimension column
        for it since the last run. Feed offsets are committed last, so the next run reprocesses the changes
        after a failure.
        """
        dimension = self.dim_apartments
        feeds = (apartments, attributes)
        committed_offsets = dimension.recall("followed", [0, 0])
        latest_offsets = [feed.position for feed in feeds]
        changes = union_all(
            feed.read(offset) for feed, offset in zip(feeds, committed_offsets)
        )
        affects_dimension = arrays_overlap(
            "changed_columns", lit(self.apartment_changes.compared)
        )
        changed_ids = changes.where(
            (col("change_type") == INSERT) | affects_dimension
        ).select("id")
        if not changed_ids.isEmpty():
            raw_dfs = run_concurrently(
                dimension.spark,
                [partial(feed.table.find, changed_ids) for feed in feeds],
            )
            self.apartment_changes.merge(
                apartment_rows(*raw_dfs),
                load_no,
                keys_from=changed_ids.toDF("apartment_id"),
            )
        dimension.remember(followed=latest_offsets)

    def add_users(self, viewings: DataFrame) -> None:
        """Insert new viewers into the user dimension, scanning only the partitions that can contain their IDs."""
        with cached(viewings.select("user_id").dropna().distinct()) as viewers:
            self.dim_users.insert_missing(viewers, ["user_id"])

    def latest_viewing(self) -> datetime:
        """Return the latest stored ``viewed_at``, or the Unix epoch if there is none. Reads only the last partition."""
        if (day := self.fact_viewings.last_partition()) is None:
            return EPOCH
        return self.fact_viewings.read([day]).agg(F.max("viewed_at")).first()[0]

    @scratch_scope()
    def merge_facts(
        self, viewings: DataFrame, apartments: DataFrame, attributes: DataFrame
    ) -> None:
        """Upsert viewings at or after the latest stored ``viewed_at``. Older, late-arriving viewings are skipped.

        Updated facts keep their ``viewing_id``, and new facts are assigned higher IDs.
        """
        facts = self.fact_viewings
        last_id = (
            facts.recall("last_id")
            or facts.read().agg(F.max("viewing_id")).first()[0]
            or 0
        )
        high_watermark = self.latest_viewing()
        incoming = build_fact_viewings(viewings, apartments, attributes, high_watermark)
        # Existing facts end at the high watermark and incoming facts start there, so only that timestamp can match.
        at_watermark = col("viewed_at") == timestamp_ntz_literal(high_watermark)
        with cached(incoming.withColumn("viewed_on", to_date("viewed_at"))) as incoming:
            partitions = facts.partitions_of(incoming)
            existing = facts.read(partitions)
            joined = incoming.join(
                existing.where(at_watermark).select(*VIEWING_KEY, "viewing_id"),
                VIEWING_KEY,
                "left",
            )
            rows_with_ids = with_surrogate_key(
                joined, "viewing_id", VIEWING_KEY, above=last_id
            )
            merged = find_new_rows(
                incoming.where(at_watermark), existing, VIEWING_KEY
            ).unionByName(rows_with_ids)
            # Stage even the initial load: a partial write would advance the high watermark past unwritten rows.
            facts.replace_partitions(
                merged, partitions, last_id=greatest(F.max("viewing_id"), lit(last_id))
            )
