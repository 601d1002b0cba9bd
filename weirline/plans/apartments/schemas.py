"""Schemas and load settings for the portal's source tables."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class SourceTable:
    """Configuration for a source table and its copy in the raw zone.

    ``newest`` lists the ordering columns for deduplication: the row with the greatest values is kept for each
    key. It is empty if the source guarantees unique keys. ``load_column`` enables incremental extraction from a
    bookmark. ``stamped`` names a column that is set to the load time. ``shown_in_feed`` lists the columns whose
    old and new values are included in the change feed.
    """

    raw_name: str
    columns: str
    keys: Sequence[str]
    newest: Sequence[str]
    load_column: str | None = None
    stamped: str | None = None
    shown_in_feed: Sequence[str] = ()

    @property
    def is_dated(self) -> bool:
        """Whether the key includes the load column, as in event tables. Other tables hold mutable entities."""
        return self.load_column in self.keys


VIEWING_KEY = ["user_id", "apartment_id", "viewed_at"]
VIEWING_DEDUP_ORDER = ["recorded_at", "is_wishlisted", "call_to_action"]

SOURCE_TABLES = {
    "apartments": SourceTable(
        raw_name="raw_apartments",
        columns="""
            id bigint, title string, source string, price decimal(10,2), currency string,
            listing_created_on timestamp_ntz, is_active boolean, last_modified_timestamp timestamp_ntz
        """,
        keys=["id"],
        newest=["last_modified_timestamp"],
        load_column="last_modified_timestamp",
        stamped="last_modified_timestamp",
        shown_in_feed=["title", "price"],
    ),
    "apartment_attributes": SourceTable(
        raw_name="raw_attributes",
        columns="""
            id bigint, category string, body string, amenities string, bathrooms decimal(3,1),
            bedrooms decimal(3,1), fee decimal(10,2), has_photo string, pets_allowed string,
            price_display string, price_type string, square_feet int, address string, cityname string,
            state string, latitude decimal(10,7), longitude decimal(10,7)
        """,
        keys=["id"],
        newest=[],
    ),
    "apartment_viewings": SourceTable(
        raw_name="raw_viewings",
        columns="""
            user_id bigint, apartment_id bigint, viewed_at timestamp_ntz, is_wishlisted string,
            call_to_action string, recorded_at timestamp_ntz
        """,
        keys=VIEWING_KEY,
        newest=VIEWING_DEDUP_ORDER,
        load_column="viewed_at",
    ),
}
