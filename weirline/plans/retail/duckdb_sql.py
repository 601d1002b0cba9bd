"""DuckDB SQL equivalents of the retail reports."""

from weirline.functions.duckdb_sql import sql_money, sql_finite

_AMOUNT = sql_money("l_extendedprice")
_REVENUE = f"coalesce(sum({_AMOUNT}), 0)"

FOUND_ORDERS = """
WITH found AS (
    SELECT 'unpaid' AS search_name, * FROM orders WHERE o_orderstatus IN ('O', 'P')
    UNION ALL SELECT 'month', * FROM orders WHERE strftime(o_orderdate, '%Y-%m') = '1997-03'
    UNION ALL SELECT 'day', * FROM orders WHERE o_orderdate::DATE = '1997-03-14'
    UNION ALL SELECT 'instant', * FROM orders WHERE o_orderdate = '1998-07-17 00:00:00'
    UNION ALL SELECT 'customer', * FROM orders WHERE o_custkey = 7
    UNION ALL SELECT 'unpaid_in_month', * FROM orders
              WHERE o_orderstatus IN ('O', 'P') AND strftime(o_orderdate, '%Y-%m') = '1997-03'
)
SELECT search_name, o_orderkey, o_custkey, o_orderstatus, o_orderdate, count(*)
       OVER (PARTITION BY search_name) AS match_count
FROM found
"""

ORDER_COUNTS = """
WITH periods AS (
    SELECT strftime(o_orderdate, '%Y-%m-%d') AS "day", strftime(o_orderdate, '%Y-%m') AS "month",
           strftime(o_orderdate, '%Y') AS "year", dayname(o_orderdate) AS weekday
    FROM orders
)
SELECT grain, period, count(*) AS order_count FROM periods UNPIVOT (period FOR grain IN (COLUMNS(*))) GROUP BY ALL
"""

ORDER_PAGES = """
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY o_orderdate DESC NULLS LAST, o_orderkey) AS position,
           o_orderkey, o_custkey, o_orderstatus, o_orderdate
    FROM orders
)
SELECT 'first' AS page, * FROM numbered WHERE position <= 10
UNION ALL SELECT 'second', * FROM numbered WHERE position BETWEEN 11 AND 20
UNION ALL SELECT 'last', * FROM numbered WHERE position > (SELECT count(*) FROM orders) - 10
"""

ORDER_REVENUE = f"""
SELECT o_orderkey AS order_id, {_REVENUE}::DOUBLE AS total_revenue, count(*) AS item_count,
       min({_AMOUNT})::DOUBLE AS min_subtotal
FROM orders JOIN lineitem ON l_orderkey = o_orderkey GROUP BY ALL
"""

REVENUE_BY_STATUS = f"""
SELECT o_orderstatus AS order_status, count(DISTINCT o_orderkey) AS order_count, {_REVENUE}::DOUBLE AS total_revenue
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey GROUP BY ALL
"""

MONTHLY_OUTSTANDING = f"""
SELECT strftime(o_orderdate, '%Y-%m') AS order_month, {_REVENUE}::DOUBLE AS outstanding_amount
FROM orders LEFT JOIN lineitem ON l_orderkey = CASE WHEN o_orderstatus IN ('O', 'P') THEN o_orderkey END
WHERE o_orderdate IS NOT NULL GROUP BY ALL
"""

CUMULATIVE_ORDER_REVENUE = f"""
SELECT l_orderkey AS order_id, l_linenumber AS line_number, l_partkey AS product_id, {_AMOUNT}::DOUBLE AS subtotal,
       coalesce(sum({_AMOUNT}) OVER items, 0)::DOUBLE AS cumulative_revenue
FROM lineitem
WINDOW items AS (
    PARTITION BY l_orderkey ORDER BY l_linenumber NULLS LAST, l_partkey NULLS LAST, {_AMOUNT} NULLS LAST
    ROWS UNBOUNDED PRECEDING
)
"""

AGGREGATED_ORDER_TOTALS = f"""
WITH tuples AS (
    SELECT l_orderkey, ({_AMOUNT} * 100)::BIGINT AS cents, 1 - coalesce({sql_finite("l_discount")}, 0) AS kept
    FROM lineitem WHERE cents IS NOT NULL AND l_orderkey IS NOT NULL
)
SELECT 'order' AS scope, l_orderkey AS order_id, count(*) AS line_count, sum(cents)::BIGINT AS total_cents,
       min(cents) AS min_cents, product(kept) AS kept_share
FROM tuples GROUP BY l_orderkey
UNION ALL SELECT 'all', NULL, nullif(count(*), 0), sum(cents)::BIGINT, min(cents), NULL FROM tuples
"""

TOP_CUSTOMERS_BY_ORDERS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, o_custkey))::INT AS position, o_custkey AS customer_id,
       count(*) AS order_count
FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey ORDER BY position LIMIT 5
"""

CUSTOMERS_WITH_N_ORDERS = """
SELECT o_custkey AS customer_id, count(*) AS order_count
FROM orders WHERE o_custkey IS NOT NULL GROUP BY ALL HAVING count(*) IN (1, 10)
"""

FIRST_ORDER_DATES = "SELECT o_custkey AS customer_id, min(o_orderdate)::DATE AS first_order_date FROM orders GROUP BY ALL"

ORDERS_PER_CITY = """
SELECT n_name AS city, count(DISTINCT c_custkey) AS customer_count, count(o_orderkey) AS order_count
FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN orders ON o_custkey = c_custkey GROUP BY ALL
"""

CUSTOMERS_PER_STATE = """
SELECT r_name AS state, count(*) AS customer_count,
       (row_number() OVER (ORDER BY count(*) DESC, r_name))::INT AS position
FROM customer JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey GROUP BY r_name
"""

CUSTOMER_SPEND_RANKS = f"""
SELECT o_custkey AS customer_id, {_REVENUE}::DOUBLE AS total_spending, count(DISTINCT o_orderkey) AS total_orders,
       {_REVENUE}::DOUBLE / count(DISTINCT o_orderkey) AS average_order_value,
       dense_rank() OVER (ORDER BY {_REVENUE} DESC) AS spend_rank
FROM orders JOIN lineitem ON l_orderkey = o_orderkey WHERE o_custkey IS NOT NULL GROUP BY o_custkey
"""

PRODUCT_REVENUE_RANKS = f"""
SELECT l_partkey AS product_id, {_REVENUE}::DOUBLE AS total_revenue, rank()
       OVER (ORDER BY {_REVENUE} DESC) AS revenue_rank
FROM lineitem GROUP BY l_partkey
"""

PRODUCT_QUANTITIES = f"""
WITH sold AS (
    SELECT p_name, coalesce(sum({sql_money("l_quantity")}), 0) AS units
    FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_name IS NOT NULL GROUP BY ALL
)
SELECT p_name AS product_name, units::DOUBLE AS total_quantity, row_number()
       OVER (ORDER BY units DESC, p_name) AS position
FROM sold
"""

TOP_PRODUCT_PER_CATEGORY = f"""
SELECT p_type AS category, p_partkey AS product_id, p_name AS product_name, {_REVENUE}::DOUBLE AS total_revenue
FROM lineitem JOIN part ON l_partkey = p_partkey GROUP BY p_type, p_partkey, p_name
QUALIFY rank() OVER (PARTITION BY p_type ORDER BY {_REVENUE} DESC) = 1
"""

MOST_EXPENSIVE_PRODUCTS = """
SELECT (row_number() OVER (ORDER BY p_retailprice DESC, p_partkey))::INT AS position, p_partkey AS product_id,
       p_name AS product_name, p_retailprice AS product_price
FROM part WHERE NOT isnan(p_retailprice) ORDER BY position LIMIT 5
"""

ENRICHED_ORDER_LINES = f"""
WITH priced AS (
    SELECT p_partkey, {sql_money("p_retailprice")} AS price, (price * 900)::BIGINT AS discounted_tenths FROM part
)
SELECT l_orderkey, l_linenumber, l_partkey, {sql_finite("l_quantity")} * price::DOUBLE AS total_cost,
       round(price * 0.9, 2)::DOUBLE AS discounted_price,
       round_even(discounted_tenths / 10, 0) / 100 AS discounted_price_even,
       year(o_orderdate)::INT AS order_year, month(o_orderdate)::INT AS order_month,
       strftime(o_orderdate, '%Y%m%d') AS date_key, dayname(o_orderdate) AS order_day,
       isodow(o_orderdate) > 5 AS is_weekend
FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN priced ON l_partkey = p_partkey
"""

ORDER_DETAILS = """
SELECT * FROM orders FULL JOIN customer ON o_custkey = c_custkey
FULL JOIN lineitem ON o_orderkey = l_orderkey FULL JOIN part ON l_partkey = p_partkey
"""

ORDER_DETAIL_NULLS = f"""
WITH counted AS (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({ORDER_DETAILS}))
SELECT column_name, row_count - filled AS null_count, row_count
FROM counted UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
"""
