"""Compare every report expressible in SQL against a DuckDB reference query over the same tables."""

import duckdb
import pytest

from tests.support import make_arrow_table, assert_same_rows, connect_duckdb
from weirline.plans.apartments import duckdb_sql as apartment_sql
from weirline.plans.apartments import listings
from weirline.plans.clicks import duckdb_sql as click_sql
from weirline.plans.clicks import enrichment, offers, profile
from weirline.plans.coverage import aggregates, dashboard, readings
from weirline.plans.coverage import duckdb_sql as coverage_sql
from weirline.plans.flights import duckdb_sql as flight_sql
from weirline.plans.flights import reports as flight_reports
from weirline.plans.music import catalogue, habits, kpis, tracks
from weirline.plans.music import duckdb_sql as music_sql
from weirline.plans.quality import duckdb_sql as quality_sql
from weirline.plans.quality import tables as table_checks
from weirline.plans.retail import customers, details, orders, products, revenue
from weirline.plans.retail import duckdb_sql as retail_sql
from weirline.plans.shop import browsing, lake, validation
from weirline.plans.shop import duckdb_sql as shop_sql
from weirline.plans.subscribers import (
    cleaning,
    contract_rule,
    exploration,
    features,
    inequality,
)
from weirline.plans.subscribers import duckdb_sql as subscriber_sql
from weirline.plans.trips import duckdb_sql as trip_sql
from weirline.plans.trips import records, tracking
from weirline.sources.catalog import load_table, table_path

REPORTS = {
    listings.listing_text_cleanup: apartment_sql.CLEAN_LISTING_TEXT,
    listings.listing_amenity_lists: apartment_sql.AMENITY_LISTS,
    listings.listing_sizes: apartment_sql.LISTING_SIZES,
    listings.listing_audiences: apartment_sql.LISTING_AUDIENCES,
    enrichment.enrich_clickstream: click_sql.ENRICHED_LINES,
    enrichment.click_events_load: click_sql.TYPED_EVENTS,
    offers.discount_offers: click_sql.DISCOUNT_OFFERS,
    profile.click_field_profile: click_sql.KEY_PROFILE,
    aggregates.signal_strength_by_operator: coverage_sql.SIGNAL_BY_OPERATOR,
    aggregates.gps_precision_by_provider: coverage_sql.PRECISION_BY_PROVIDER,
    aggregates.network_status_count: coverage_sql.STATUS_COUNTS,
    dashboard.latest_coverage: coverage_sql.DASHBOARD_PANELS,
    readings.coverage_signal_fill: coverage_sql.SIGNAL_FILL,
    flight_reports.extract_diff: flight_sql.EXTRACT_DIFF,
    flight_reports.delayed_departures: flight_sql.DELAYED_DEPARTURES,
    flight_reports.schedule_errors: flight_sql.SCHEDULE_ERRORS,
    kpis.genre_kpis_report: music_sql.GENRE_KPIS,
    kpis.hourly_kpis_report: music_sql.HOURLY_KPIS,
    habits.listening_habits: music_sql.LISTENING_HABITS,
    catalogue.column_profile: music_sql.COLUMN_PROFILE,
    catalogue.describe_columns: music_sql.COLUMN_SUMMARIES,
    catalogue.feature_correlations: music_sql.FEATURE_CORRELATIONS,
    table_checks.duplicate_profile: quality_sql.DUPLICATE_COUNTS,
    table_checks.key_constraint_checks: quality_sql.CONSTRAINT_VIOLATIONS,
    orders.find_orders: retail_sql.FOUND_ORDERS,
    orders.order_counts: retail_sql.ORDER_COUNTS,
    orders.recent_orders: retail_sql.ORDER_PAGES,
    revenue.order_revenue: retail_sql.ORDER_REVENUE,
    revenue.revenue_by_status: retail_sql.REVENUE_BY_STATUS,
    revenue.monthly_outstanding: retail_sql.MONTHLY_OUTSTANDING,
    revenue.cumulative_order_revenue: retail_sql.CUMULATIVE_ORDER_REVENUE,
    revenue.folded_order_totals: retail_sql.AGGREGATED_ORDER_TOTALS,
    customers.top_customers_by_orders: retail_sql.TOP_CUSTOMERS_BY_ORDERS,
    customers.customers_with_n_orders: retail_sql.CUSTOMERS_WITH_N_ORDERS,
    customers.first_order_date: retail_sql.FIRST_ORDER_DATES,
    customers.orders_per_city: retail_sql.ORDERS_PER_CITY,
    customers.customers_per_state: retail_sql.CUSTOMERS_PER_STATE,
    customers.customer_spend_rank: retail_sql.CUSTOMER_SPEND_RANKS,
    products.product_revenue_rank: retail_sql.PRODUCT_REVENUE_RANKS,
    products.product_quantity: retail_sql.PRODUCT_QUANTITIES,
    products.top_product_per_category: retail_sql.TOP_PRODUCT_PER_CATEGORY,
    products.priciest_products: retail_sql.MOST_EXPENSIVE_PRODUCTS,
    details.order_line_enrichment: retail_sql.ENRICHED_ORDER_LINES,
    details.order_details: retail_sql.ORDER_DETAILS,
    details.order_details_nulls: retail_sql.ORDER_DETAIL_NULLS,
    validation.shop_file_validation: shop_sql.FILE_VALIDATION_RESULTS,
    validation.shop_column_checks: shop_sql.COLUMN_CHECKS,
    validation.shop_readiness_gate: shop_sql.READINESS,
    lake.shop_unsound_lines: shop_sql.INVALID_LINES,
    browsing.folder_union_by_name: shop_sql.ORDER_FILES_BY_NAME,
    browsing.latest_file_read: shop_sql.LATEST_FILE_LINES,
    cleaning.subscriber_record_rules: subscriber_sql.RECORD_RULES,
    cleaning.complete_answers: subscriber_sql.COMPLETE_ANSWERS,
    cleaning.impute_missing_values: subscriber_sql.IMPUTED_ACCOUNTS,
    exploration.subscriber_segments: subscriber_sql.SEGMENT_SUMMARIES,
    exploration.value_counts: subscriber_sql.VALUE_COUNTS,
    exploration.subscriber_histograms: subscriber_sql.HISTOGRAMS,
    exploration.tenure_box_stats: subscriber_sql.TENURE_BOX_PLOTS,
    inequality.salary_inequality: subscriber_sql.SALARY_INEQUALITY,
    features.label_encode: subscriber_sql.LABEL_CODES,
    features.one_hot_encode: subscriber_sql.ONE_HOT_INDICATORS,
    features.scale_features: subscriber_sql.SCALED_FEATURES,
    contract_rule.confusion_matrix: subscriber_sql.CONFUSION_MATRIX,
    contract_rule.classification_report: subscriber_sql.CLASS_SCORES,
    records.trip_record_decoding: trip_sql.RECORD_STATUSES,
    records.trip_unmatched_ends: trip_sql.UNMATCHED_ENDS,
    tracking.completed_trip_fares: trip_sql.COMPLETED_TRIP_FARES,
}


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, tables, report):
    assert_same_rows(report(spark, tables), connect_duckdb(tables).sql(REPORTS[report]))


def test_track_kpis_match_reference_sql_with_approximate_unique_users(spark, tables):
    expected = connect_duckdb(tables).sql(music_sql.EXACT_TRACK_KPIS)
    assert_same_rows(
        tracks.track_daily_kpis(spark, tables), expected, estimated=["unique_users"]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, 0.6)], [(2, 0.5)], [(1, None)], [(1, 0.5), (1, 0.5)]]
)
def test_assert_same_rows_detects_mismatches(spark, rows):
    with pytest.raises(AssertionError):
        assert_same_rows(
            make_arrow_table(rows, "a int, b double"),
            duckdb.sql("SELECT 1 AS a, 0.5::DOUBLE AS b"),
        )


def test_most_unique_user_estimates_are_within_ten_percent(spark):
    listens_df = spark.range(60_000).selectExpr(
        "id AS user_id", "string(int(sqrt(id))) AS track_id", "'' AS listen_time"
    )
    kpis_pdf = tracks.track_kpis(listens_df).toPandas()
    abs_error = (kpis_pdf["unique_users"] - kpis_pdf["total_listens"]).abs()
    assert (abs_error <= (kpis_pdf["total_listens"] / 10).clip(lower=1)).mean() >= 0.9
    assert (abs_error <= (kpis_pdf["total_listens"] / 4).clip(lower=5)).all()


@pytest.mark.parametrize(
    ("report", "table_name", "rows"),
    [
        (exploration.subscriber_segments, "subscribers", 5),
        (catalogue.describe_columns, "songs", 11),
        (catalogue.feature_correlations, "songs", 121),
        (revenue.folded_order_totals, "lineitem", 1),
    ],
)
def test_fixed_size_reports_keep_row_count_on_empty_input(
    spark, small_tables, tmp_path, report, table_name, rows
):
    load_table(spark, small_tables, table_name).limit(0).write.parquet(
        table_path(str(tmp_path), table_name)
    )
    assert report(spark, str(tmp_path)).count() == rows
