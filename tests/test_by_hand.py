"""Test reports against hand-computed results on a small synthetic dataset with ties and nulls."""

from datetime import date, datetime

import pytest

from tests.support import sort_rows, collect_sorted_rows, write_parquet
from weirline.plans.apartments import listings
from weirline.plans.apartments.schemas import SOURCE_TABLES
from weirline.plans.retail import customers, details, orders, products, revenue
from weirline.plans.subscribers import cleaning, features

NAN = float("nan")
FRIDAY = datetime(1997, 3, 14, 9)
SATURDAY = datetime(1997, 3, 15)
APRIL = datetime(1997, 4, 1)
ANSWERS = dict(
    workclass=" Private ",
    education="BSc",
    marital_status="x",
    occupation="É",
    native_country="x",
)
TABLES = {
    "region": ("r_regionkey int, r_name string", [(1, "South"), (2, "North")]),
    "nation": (
        "n_nationkey int, n_name string, n_regionkey int",
        [(1, "Rome", 1), (2, "Oslo", 2)],
    ),
    "customer": ("c_custkey bigint, c_nationkey int", [(7, 1), (8, None), (9, 2)]),
    "part": (
        "p_partkey bigint, p_name string, p_type string, p_retailprice double",
        [(1, "bolt", "steel", 0.25), (2, "axle", "steel", 0.25), (3, None, None, NAN)],
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_orderdate timestamp_ntz",
        [
            (1, 7, "O", FRIDAY),
            (2, 7, "F", APRIL),
            (3, 8, "P", SATURDAY),
            (4, 8, "O", SATURDAY),
            (5, None, None, None),
        ],
    ),
    "lineitem": (
        "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_quantity double, l_extendedprice double",
        [
            (1, 1, 1, 1, 5.005),
            (1, 1, 1, 1, 5.005),
            (2, 1, 3, 4, NAN),
            (3, 1, 2, 2, 10.02),
            (99, 1, None, 1, 1),
        ],
    ),
    "apartment_attributes": (
        SOURCE_TABLES["apartment_attributes"].columns,
        [
            {
                "id": 1,
                "category": "rental/hut",
                "square_feet": 10,
                "cityname": " new YORK ",
                "state": "NY",
            },
            {
                "id": 2,
                "category": "rental/hut",
                "square_feet": 15,
                "price_display": "$1,200",
                "body": "gardens Garden",
            },
            {"id": 3, "category": "rental/hut", "has_photo": "Yes", "fee": 0}
            | {"amenities": "Parking, ,Pool,Parking,Gym"},
            {"id": 4, "price_display": "$1-$2"},
        ],
    ),
    "subscribers": (
        """
        customer_id bigint, tenure int, monthly_charges double, total_charges double, churn string, contract string,
        payment_method string, internet_service string, age int, hours_per_week int, workclass string,
        education string, marital_status string, occupation string, native_country string, annual_income string,
        salary int, phone_numbers array<string>, degrees array<struct<kind string, subject string>>
        """,
        [
            {
                "customer_id": 1,
                "tenure": 2,
                "monthly_charges": 5,
                "churn": "Yes",
                "contract": "b",
                "salary": 3000,
            }
            | {
                "payment_method": "cash",
                "age": 30,
                "hours_per_week": 40,
                "annual_income": " >50k",
                **ANSWERS,
            },
            {
                "customer_id": 2,
                "tenure": 5,
                "monthly_charges": 5,
                "churn": "No",
                "contract": "B",
                "salary": 2999,
            }
            | {
                "payment_method": "card",
                "age": 30,
                "hours_per_week": 40,
                "annual_income": " ? ",
                **ANSWERS,
            },
            {
                "customer_id": 3,
                "monthly_charges": NAN,
                "phone_numbers": ["0" * 10, "0", None],
            }
            | {
                "degrees": [
                    {"kind": "masters"},
                    {"kind": "Masters"},
                    {"kind": None},
                    None,
                ]
            },
        ],
    ),
}

# Maps each report to the columns to compare ("*" for all) and the expected rows.
EXPECTED = {
    orders.find_orders: (
        "search_name o_orderkey match_count",
        [
            (name, key, 3)
            for name in ("unpaid", "month", "unpaid_in_month")
            for key in (1, 3, 4)
        ]
        + [("day", 1, 1), ("customer", 1, 2), ("customer", 2, 2)],
    ),
    orders.order_counts: (
        "*",
        [
            ("day", "1997-03-14", 1),
            ("day", "1997-03-15", 2),
            ("day", "1997-04-01", 1),
            ("year", "1997", 4),
        ]
        + [("month", "1997-03", 3), ("month", "1997-04", 1)]
        + [
            ("weekday", "Friday", 1),
            ("weekday", "Saturday", 2),
            ("weekday", "Tuesday", 1),
        ],
    ),
    orders.recent_orders: (
        "page position o_orderkey",
        [
            (page, *row)
            for page in ("first", "last")
            for row in [(1, 2), (2, 3), (3, 4), (4, 1), (5, 5)]
        ],
    ),
    customers.top_customers_by_orders: ("*", [(1, 7, 2), (2, 8, 2)]),
    customers.customers_with_n_orders: ("*", []),
    customers.first_order_date: (
        "*",
        [(None, None), (7, date(1997, 3, 14)), (8, date(1997, 3, 15))],
    ),
    customers.orders_per_city: ("*", [(None, 1, 2), ("Oslo", 1, 0), ("Rome", 1, 2)]),
    customers.customers_per_state: ("*", [("North", 1, 1), ("South", 1, 2)]),
    customers.customer_spend_rank: (
        "*",
        [(7, 10.02, 2, 5.01, 1), (8, 10.02, 1, 10.02, 1)],
    ),
    revenue.order_revenue: (
        "*",
        [(1, 10.02, 2, 5.01), (2, 0, 1, None), (3, 10.02, 1, 10.02)],
    ),
    revenue.revenue_by_status: (
        "*",
        [(None, 1, 0), ("F", 1, 0), ("O", 2, 10.02), ("P", 1, 10.02)],
    ),
    revenue.monthly_outstanding: ("*", [("1997-03", 20.04), ("1997-04", 0)]),
    revenue.cumulative_order_revenue: (
        "order_id subtotal cumulative_revenue",
        [
            (1, 5.01, 5.01),
            (1, 5.01, 10.02),
            (2, None, 0),
            (3, 10.02, 10.02),
            (99, 1, 1),
        ],
    ),
    products.product_revenue_rank: (
        "*",
        [(1, 10.02, 1), (2, 10.02, 1), (None, 1, 3), (3, 0, 4)],
    ),
    products.product_quantity: ("*", [("axle", 2, 1), ("bolt", 2, 2)]),
    products.top_product_per_category: (
        "*",
        [(None, 3, None, 0), ("steel", 1, "bolt", 10.02), ("steel", 2, "axle", 10.02)],
    ),
    products.priciest_products: ("*", [(1, 1, "bolt", 0.25), (2, 2, "axle", 0.25)]),
    details.order_details: (
        "o_orderkey c_custkey l_orderkey p_partkey",
        [
            (1, 7, 1, 1),
            (1, 7, 1, 1),
            (2, 7, 2, 3),
            (3, 8, 3, 2),
            (4, 8, None, None),
            (5, None, None, None),
        ]
        + [(None, 9, None, None), (None, None, 99, None)],
    ),
    details.order_details_nulls: (
        "column_name null_count",
        [
            ("o_orderkey", 2),
            ("o_custkey", 3),
            ("o_orderstatus", 3),
            ("o_orderdate", 3),
            ("c_custkey", 2),
        ]
        + [
            ("c_nationkey", 4),
            ("l_orderkey", 3),
            ("l_linenumber", 3),
            ("l_partkey", 4),
            ("l_quantity", 3),
        ]
        + [
            ("l_extendedprice", 3),
            ("p_partkey", 4),
            ("p_name", 5),
            ("p_type", 5),
            ("p_retailprice", 4),
        ],
    ),
    details.order_line_enrichment: (
        "l_orderkey total_cost discounted_price discounted_price_even date_key is_weekend",
        [(1, 0.25, 0.23, 0.22, "19970314", False)] * 2
        + [
            (2, None, None, None, "19970401", False),
            (3, 0.5, 0.23, 0.22, "19970315", True),
            (99, *[None] * 5),
        ],
    ),
    listings.listing_text_cleanup: (
        "id full_address category_leaf is_rental price_amount body_length garden_mentions",
        [
            (1, "New york, NY", "hut", True, None, None, None),
            (2, "", "hut", True, 1200, 14, 1),
        ]
        + [(3, "", "hut", True, None, None, None), (4, "", *[None] * 5)],
    ),
    listings.listing_amenity_lists: (
        "*",
        [
            (
                3,
                4,
                "Parking|Pool|Parking",
                2,
                2,
                "Gym|Parking|Pool",
                "Photo|Parking|Pool|Parking|Gym|No Fee",
            )
        ]
        + [(key, 0, "", 0, 0, "", "") for key in (1, 2, 4)],
    ),
    listings.listing_sizes: (
        "id square_feet was_filled",
        [(1, 10, False), (2, 15, False), (3, 12.5, True), (4, None, False)],
    ),
    cleaning.subscriber_record_rules: (
        "*",
        [(1, 0, 0, False, True), (2, 0, 0, True, False), (3, 2, 3, True, False)],
    ),
    cleaning.complete_answers: (
        "*",
        [(1, 30, 40, "private", "bsc", "x", "é", "x", ">50K")],
    ),
    cleaning.impute_missing_values: (
        "*",
        [
            (1, 5, 2, None, "cash", "b", 0),
            (2, 5, 5, None, "card", "B", 0),
            (3, 5, 3.5, None, "card", "UNKNOWN", 4),
        ],
    ),
    features.label_encode: (
        "customer_id contract_code workclass_code",
        [(1, 1, 0), (2, 0, 0), (3, None, None)],
    ),
    features.one_hot_encode: (
        "customer_id category indicator",
        [
            (1, "b", 1),
            (1, "B", 0),
            (1, "cash", 1),
            (1, "card", 0),
            (2, "b", 0),
            (2, "B", 1),
            (2, "cash", 0),
        ]
        + [(2, "card", 1), (3, "b", 0), (3, "B", 0), (3, "cash", 0), (3, "card", 0)],
    ),
    features.scale_features: (
        "*",
        [(1, True, -1, 0, 0, 0), (2, True, 1, 0, 1, 0), (3, False, *[None] * 4)],
    ),
}


@pytest.fixture(scope="module")
def few_rows(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("few-rows")
    for name, (schema, rows) in TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", rows, schema)
    return str(data_dir)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_matches_hand_computed_results(spark, few_rows, report):
    columns, expected_rows = EXPECTED[report]
    assert collect_sorted_rows(
        report(spark, few_rows).select(*columns.split())
    ) == sort_rows(expected_rows)
