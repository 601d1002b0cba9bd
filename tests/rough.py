"""Build a dirty copy of the smallest tables with hot keys, nulls, duplicates, non-finite numbers and edge-case text.

All corruption is synthetic. Only the constraints that every source feed guarantees are preserved:
non-nullable columns and unique keys.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import encoded

EDGE_CASE_TEXTS = [
    "",
    " ",
    " pad ",
    'a "b"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "\u00e9\U0001f600",
    "\uffee",
    "NULL",
    "0999-02-28 12:00:00",
    "#x",
]
EDGE_CASE_NUMBERS = [float("nan"), float("inf"), float("-inf"), 0.0, -2.5, 0.125]
# The first timestamp falls in New York's spring daylight saving time gap.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(999, 2, 28, 12),
    datetime(2024, 6, 6),
    datetime(2024, 6, 7),
]

# Table name -> (columns protected from corruption, columns skewed to a hot value, whether duplicates are allowed).
CORRUPTION_RULES = {
    "listens": (["arrived_at"], ["user_id", "track_id"], True),
    "songs": (["id"], ["track_id", "track_genre"], False),
    "listeners": (["user_id"], ["user_id"], True),
    "apartments": (["id", "last_modified_timestamp"], [], True),
    "apartment_attributes": (["id"], ["category"], False),
    "apartment_viewings": (
        ["recorded_at"],
        ["user_id", "apartment_id", "viewed_at"],
        True,
    ),
    "flight_extracts": (["flight_id", "extracted_at"], ["airline"], True),
    "flight_logistics_extracts": (
        ["flight_id", "extracted_at"],
        ["baggage_errors"],
        True,
    ),
    "passenger_experience_extracts": (["flight_id", "extracted_at"], [], True),
    "subscribers": (["customer_id"], ["tenure"], False),
    "orders": (["o_orderkey"], ["o_custkey", "o_orderdate"], False),
    "lineitem": (["l_orderkey"], ["l_orderkey", "l_partkey", "l_suppkey"], True),
    "customer": (["c_custkey"], ["c_nationkey"], False),
    "part": (["p_partkey"], ["p_name", "p_retailprice"], False),
    "supplier": (["s_suppkey"], [], False),
    "events": (["event_id"], [], True),
}

MALFORMED_JSON = [
    '{"a": "b"} and more',
    '{"a": 1}{"b": 2}',
    "{'a': 'b'}",
    '[{"a": "b"}]',
    "null",
    "7",
    '{"a": 01}',
    " {} ",
]
TRIPS = [
    ("trip_end", {"trip_id": "early", "fare_amount": "10.005", "payment_type": "card"}),
    (
        "trip_start",
        {
            "trip_id": "early",
            "estimated_fare_amount": 12345678.5,
            "pickup_datetime": "2024-06-02 01:00:00",
        },
    ),
    ("trip_end", {"trip_id": "early", "payment_type": None, "tip_amount": -0.125}),
    (
        "trip_start",
        {
            "trip_id": "moved",
            "estimated_fare_amount": "1",
            "pickup_datetime": "1999-01-01 00:00:00",
        },
    ),
    ("trip_start", {"trip_id": 77, "estimated_fare_amount": "1"}),
    (
        "trip_start",
        {
            "trip_id": "77",
            "estimated_fare_amount": "1",
            "pickup_datetime": "soon",
            "fare_amount": "9",
        },
    ),
    ("trip_start", {"trip_id": {"a": "b"}, "estimated_fare_amount": "1"}),
    ("trip_start", {"trip_id": "true", "estimated_fare_amount": " 1"}),
    ("trip_pause", {"trip_id": "other", "estimated_fare_amount": "1"}),
    ("trip_end", {"trip_id": "alone", "pickup_datetime": "2024-06-02 01:00:00"}),
    (
        "trip_start",
        {
            "trip_id": "moved",
            "estimated_fare_amount": "2",
            "pickup_datetime": "2024-06-03T09:00",
        },
    ),
]
CLICKS = [
    {"id": 5, "user_id": 5, "browser": 5},
    {"id": " 6 ", "user_id": " ", "browser": "5", "traffic_source": "true"},
    {"id": "1234567890123456789", "city": 'say ": 12, "', "uri": "x" * 5000},
    {"id": 1.5, "traffic_source": ["Google"]},
    {"id": -7, "traffic_source": "google Email Bing", "browser": "ipad"},
]
READINGS = [
    {
        "hour": "07:00:00",
        "signal": 12,
        "precission": 12345678.25,
        "postal_code": 7,
        "operator": "a\nb",
        "provider": "a=b%",
    },
    {
        "hour": "07:00:01",
        "signal": "3",
        "postal_code": "9" * 300,
        "provider": "m\u00f3vil",
    },
    {"hour": "7:00:00", "signal": "1"},
    {"hour": "24:00:00", "signal": "1"},
    {"hour": "07:00:00\n", "signal": "1"},
    {
        "hour": "07:01:59",
        "signal": "1e3",
        "satellites": "NaN",
        "postal_code": " 007",
        "status": None,
    },
]
SHOP_FILES = {
    "orders/2024-06-20/twice.csv": {
        1: 'order_id,"user_id",status,created_at,num_of_item,status',
        2: '900001,"1","a ""b"", c",2024-06-30T23:30:00.25-01:30,2,ignored',
        3: '900002,1,"",2024-06-05,2,',
        5: '900003,1,"two\nlines",,2,',
    },
    "orders/2024-06-20/wrong.csv": {
        1: "order_id,user_id,status,created_at,num_of_item",
        2: "900004,,x,2024-02-30, 1",
        3: "900005,1,x,2024-06-01 24:00:00,1",
        4: "",
        6: "900002,1,moved,2024-06-09 10:00:00Z,1",
    },
    "orders/2024-06-21/headless.csv": {2: "1,2,x,2024-06-01,1", 3: "1"},
    "products/2024-06-21/bare.csv": {
        1: "id,sku,cost,category,name,retail_price,department"
    },
    "returns/2024-06-21/unknown.csv": {1: "id", 2: "1"},
    "purchase_history/2024-06-22/edge.csv": {
        1: "total_amount_spent,user_id",
        2: "100.99,1",
        3: "101,2",
        4: "1e9,3",
        5: "-500,4",
    },
}


def write_dirty_copy(source: Path, target: Path) -> None:
    rng = random.Random(7)
    for path in sorted(source.glob("*.parquet")):
        source_table = pq.read_table(path)
        rows = source_table.to_pylist()
        if path.stem in CORRUPTION_RULES:
            rows = _corrupt_rows(
                rows, source_table.schema, rng, *CORRUPTION_RULES[path.stem]
            )
        rows += _make_extra_rows(path.stem, rows)
        rng.shuffle(rows)
        (target / path.name).mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], source_table.schema),
                target / path.name / f"{part}.parquet",
            )


def _corrupt_rows(
    rows: list[dict],
    schema: pa.Schema,
    rng: random.Random,
    protected_cols,
    skewed_cols,
    may_repeat,
) -> list[dict]:
    # Duplicates must stay identical, so deduplicate before corrupting and add new duplicates at the end.
    rows = list({repr(row): row for row in rows}.values())
    hot_values = {name: rows[0][name] for name in skewed_cols}
    for row in rows:
        row.update(
            {name: value for name, value in hot_values.items() if rng.random() < 1 / 3}
        )
        for field in schema:
            if field.name not in protected_cols and rng.random() < 0.1:
                row[field.name] = rng.choice(
                    [None, _pick_edge_case_value(field.type, row[field.name], rng)]
                )
    return (
        rows + [rows[1]] * (len(rows) // 4) + rng.sample(rows, len(rows) // 10)
        if may_repeat
        else rows
    )


def _pick_edge_case_value(data_type: pa.DataType, value, rng: random.Random):
    if pa.types.is_string(data_type) or pa.types.is_large_string(data_type):
        return rng.choice(EDGE_CASE_TEXTS)
    if pa.types.is_floating(data_type):
        return rng.choice(EDGE_CASE_NUMBERS)
    if pa.types.is_integer(data_type):
        return rng.choice([0, -1, 2**31 - 1])
    if pa.types.is_timestamp(data_type) and value:
        return rng.choice(
            [*EDGE_CASE_TIMESTAMPS, value + timedelta(microseconds=120_001)]
        )
    return value


def _make_extra_rows(table: str, rows: list[dict]) -> list[dict]:
    if table == "shop_file_lines":
        return [
            {"file_path": path, "line_no": line_no, "line": line}
            for path, lines in SHOP_FILES.items()
            for line_no, line in lines.items()
        ]
    if table == "trip_records":
        records = [
            {"stream_name": name, "data": encoded(payload)} for name, payload in TRIPS
        ]
        records += [
            {"stream_name": "trip_end", "data": data}
            for data in [*map(encoded, MALFORMED_JSON), "e30", "//79"]
        ]
    elif table == "click_records":
        records = [
            {"record_id": f"odd{i}", "data": encoded(payload)}
            for i, payload in enumerate(CLICKS + MALFORMED_JSON)
        ]
    elif table == "coverage_logs":
        records = [
            {"payload": payload}
            for payload in [*map(json.dumps, READINGS), *MALFORMED_JSON]
        ]
    else:
        return []
    arrival_times = sorted(row["arrived_at"] for row in rows)
    return [
        {
            "sequence_number": i,
            "arrived_at": arrival_times[i * len(arrival_times) // len(records)],
            **record,
        }
        for i, record in enumerate(records)
    ]
