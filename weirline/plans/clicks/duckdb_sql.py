"""DuckDB SQL implementations of the clickstream reports."""

from weirline.functions.duckdb_sql import (
    sql_decode_base64_json,
    sql_integer,
    sql_number,
)
from weirline.plans.shop.duckdb_sql import RECORDS, sql_field

_PAYLOAD_FIELDS = [
    "id",
    "user_id",
    "session_id",
    "ip_address",
    "city",
    "state",
    "browser",
    "traffic_source",
    "uri",
    "event_type",
]
_DECODED_CTE = (
    f"decoded AS (SELECT *, {sql_decode_base64_json('data')} AS doc FROM click_records)"
)
_CLASSIFIED_CTES = f"""{_DECODED_CTE},
sent AS (
    SELECT record_id, data, {", ".join(f"coalesce(doc->>'{key}', '') AS {key}" for key in _PAYLOAD_FIELDS)},
           doc IS NOT NULL AND coalesce(json_type(doc, 'browser'), 'VARCHAR') = 'VARCHAR'
               AND coalesce(json_type(doc, 'traffic_source'), 'VARCHAR') = 'VARCHAR' AS is_good
    FROM decoded
),
classified AS (
    SELECT *, if(regexp_matches(browser, 'Mobile|iPhone|Android|iPad'), 'Yes', 'No') AS is_mobile,
           CASE WHEN regexp_matches(traffic_source, 'Google|Bing') THEN 'Search Engine'
                WHEN regexp_matches(traffic_source, 'Facebook|YouTube') THEN 'Social Media'
                WHEN contains(traffic_source, 'Email') THEN 'Email' ELSE 'Direct' END AS traffic_source_category
    FROM sent
)"""
_TEXT_COLUMNS = "session_id, ip_address, city, state, browser, is_mobile, traffic_source, traffic_source_category, uri, event_type"

ENRICHED_LINES = f"""
WITH {_CLASSIFIED_CTES},
written AS (
    SELECT *, array_to_string(['"' || replace(f, '"', '""') || '"' FOR f IN [id, user_id, {_TEXT_COLUMNS}]], ',') AS line
    FROM classified
)
SELECT record_id, if(is_good, 'Ok', 'ProcessingFailed') AS result,
       if(is_good, to_base64(encode(line || chr(10))), data) AS data
FROM written
"""

TYPED_EVENTS = f"""
WITH {_CLASSIFIED_CTES},
trimmed AS (SELECT *, trim(id, ' ') AS id_text, trim(user_id, ' ') AS user_text FROM classified WHERE is_good)
SELECT {sql_integer("id_text")} AS id, {sql_integer("user_text")} AS user_id, {_TEXT_COLUMNS}
FROM trimmed
WHERE (id_text = '' OR {sql_integer("id_text")} IS NOT NULL)
       AND (user_text = '' OR {sql_integer("user_text")} IS NOT NULL)
"""

DISCOUNT_OFFERS = f"""
WITH {_DECODED_CTE}, {RECORDS},
history AS (
    SELECT {sql_field("user_id")} AS user_id, {sql_number(sql_field("total_amount_spent"), "DECIMAL(38,20)")} AS spent
    FROM records WHERE dataset = 'purchase_history' AND NOT is_ragged AND user_id IS NOT NULL AND spent IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT record_id, user_id, 30 AS discount_percentage,
       json_object('user_id', user_id, 'discount_percentage', 30)::VARCHAR AS message
FROM decoded JOIN history ON (doc->>'user_id') = user_id
WHERE json_type(doc, 'user_id') = 'VARCHAR' AND trunc(spent) > 100
"""

KEY_PROFILE = f"""
WITH {_DECODED_CTE},
keyed AS (SELECT doc, unnest(json_keys(doc)) AS field_name FROM decoded),
members AS (SELECT field_name, doc->>('/' || field_name) AS member FROM keyed WHERE field_name != 'ip_address')
SELECT field_name, count(*) AS present_count, (SELECT count(doc) FROM decoded) - count(*) AS absent_count,
       count(*) FILTER (member IS NULL) AS null_count, count(*) FILTER (member = '') AS empty_count,
       count(DISTINCT member) AS distinct_values
FROM members GROUP BY field_name
"""
