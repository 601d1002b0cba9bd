"""DuckDB SQL equivalents of the subscriber reports that need neither randomness nor a trained model."""

from weirline.functions.duckdb_sql import sql_finite
from weirline.plans.subscribers.cleaning import SURVEY_COLUMNS

_ACCOUNTS = f"""accounts AS (
    SELECT * REPLACE ({sql_finite("monthly_charges")} AS monthly_charges,
        {sql_finite("total_charges")} AS total_charges)
    FROM subscribers
)"""

RECORD_RULES = """
SELECT customer_id,
       coalesce(len([1 FOR phone IN phone_numbers IF phone IS NULL OR length(phone) != 10]), 0)::INT AS invalid_phones,
       coalesce(len([1 FOR held IN degrees
                     IF coalesce(held.kind, '') NOT IN ('bachelors', 'masters', 'executive', 'doctorate')]), 0)::INT
           AS unknown_degrees,
       coalesce(salary < 3000, true) AS low_salary,
       invalid_phones = 0 AND unknown_degrees = 0 AND NOT low_salary AS is_accepted
FROM subscribers
"""

COMPLETE_ANSWERS = f"""
SELECT customer_id, age, hours_per_week, {", ".join(f"lower(trim({name}, ' ')) AS {name}" for name in SURVEY_COLUMNS)},
       upper(trim(annual_income, ' ')) AS income
FROM subscribers s
WHERE age IS NOT NULL AND hours_per_week IS NOT NULL
  AND {" AND ".join(f"trim(s.{name}, ' ') NOT IN ('', '?')" for name in [*SURVEY_COLUMNS, "annual_income"])}
"""

IMPUTED_ACCOUNTS = f"""
WITH {_ACCOUNTS},
fills AS (
    SELECT avg(monthly_charges) AS usual_charge, median(tenure::DOUBLE) AS usual_tenure,
           median(total_charges) AS usual_total,
           (SELECT payment_method FROM accounts WHERE payment_method IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS usual_method
    FROM accounts
)
SELECT customer_id, coalesce(a.monthly_charges, usual_charge) AS monthly_charges,
       coalesce(a.tenure, usual_tenure) AS tenure,
       coalesce(a.total_charges, usual_total) AS total_charges,
       coalesce(a.payment_method, usual_method) AS payment_method,
       coalesce(a.contract, 'UNKNOWN') AS contract,
       (a.monthly_charges IS NULL AND usual_charge IS NOT NULL)::INT
       + (a.tenure IS NULL AND usual_tenure IS NOT NULL)::INT
       + (a.total_charges IS NULL AND usual_total IS NOT NULL)::INT
       + (a.payment_method IS NULL AND usual_method IS NOT NULL)::INT + (a.contract IS NULL)::INT AS filled_count
FROM accounts a, fills
"""

SEGMENT_SUMMARIES = f"""
WITH {_ACCOUNTS},
memberships AS (
    SELECT monthly_charges,
           gender = 'Male' AND senior_citizen = 1 AND payment_method = 'Electronic check' AS senior_male_electronic,
           tenure > 70 OR monthly_charges > 100 AS long_or_costly,
           contract = 'Two year' AND payment_method = 'Mailed check' AND churn = 'Yes' AS two_year_mailed_churned,
           monthly_charges >= 50 AND monthly_charges <= 80 AS mid_charges, contract != 'Monthly' AS not_monthly
    FROM accounts
)
SELECT segment, count(*) FILTER (is_member) AS subscriber_count, sum(monthly_charges) FILTER (is_member) AS sum_charges,
       min(monthly_charges) FILTER (is_member) AS min_charges, max(monthly_charges) FILTER (is_member) AS max_charges
FROM memberships UNPIVOT INCLUDE NULLS (is_member FOR segment IN (COLUMNS(* EXCLUDE monthly_charges))) GROUP BY ALL
"""

VALUE_COUNTS = """
WITH counted AS (
    SELECT column_name, value, count(*) AS value_count
    FROM subscribers UNPIVOT (value FOR column_name IN (internet_service, churn, native_country)) GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value))::INT AS position,
       position = 1 AS is_most_common,
       row_number() OVER (PARTITION BY column_name ORDER BY value_count, value) = 1 AS is_least_common
FROM counted
"""

HISTOGRAMS = """
WITH points AS (
    SELECT 'tenure' AS chart, 30 AS bins, 'all' AS class_label, tenure::BIGINT AS x FROM subscribers
    WHERE tenure IS NOT NULL
    UNION ALL SELECT 'age', 20, churn, age FROM subscribers WHERE age IS NOT NULL AND churn IN ('Yes', 'No')
),
ranged AS (SELECT *, min(x) OVER (PARTITION BY chart) AS lo, max(x) OVER (PARTITION BY chart) AS hi FROM points)
SELECT chart, class_label, number::INT AS bin, lo + (hi - lo) * (number - 1) / bins AS bin_start,
       lo + (hi - lo) * number / bins AS bin_end,
       count(*) FILTER (number = CASE WHEN x = hi THEN bins ELSE 1
           + (x - lo) * bins // (hi - lo) END) AS subscriber_count
FROM ranged JOIN range(1, 31) numbers(number) ON number <= bins GROUP BY chart, class_label, number, lo, hi, bins
"""

TENURE_BOX_PLOTS = """
WITH boxed AS (
    SELECT contract, tenure, quantile_cont(tenure::DOUBLE, 0.25) OVER same AS q1,
           quantile_cont(tenure::DOUBLE, 0.5) OVER same AS median, quantile_cont(tenure::DOUBLE, 0.75) OVER same AS q3
    FROM subscribers WHERE contract IS NOT NULL AND tenure IS NOT NULL WINDOW same AS (PARTITION BY contract)
),
fenced AS (SELECT *, tenure BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_inside FROM boxed)
SELECT contract, count(*) AS value_count, q1, median, q3, min(tenure) FILTER (is_inside) AS lower_whisker,
       max(tenure) FILTER (is_inside) AS upper_whisker, count(*) FILTER (NOT is_inside) AS outlier_count
FROM fenced GROUP BY ALL
"""

LABEL_CODES = "SELECT customer_id, {} FROM subscribers".format(
    ", ".join(
        f"if({name} IS NULL, NULL, dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1)::INT AS {name}_code"
        for name in [
            "contract",
            "workclass",
            "education",
            "occupation",
            "native_country",
        ]
    )
)

ONE_HOT_INDICATORS = """
WITH cells AS (
    SELECT customer_id, column_name, value
    FROM subscribers UNPIVOT INCLUDE NULLS (value FOR column_name IN (internet_service, contract, payment_method))
)
SELECT customer_id, column_name, category, (value IS NOT DISTINCT FROM category)::INT AS indicator
FROM cells JOIN (SELECT DISTINCT column_name, value AS category FROM cells WHERE value IS NOT NULL) USING (column_name)
"""


def _scaled(column: str, offset: str, scale: str) -> str:
    stat_query = (
        "(SELECT {} FROM (SELECT "
        + column
        + "::DOUBLE AS x FROM accounts WHERE churn IN ('Yes', 'No')))"
    )
    return f"({column} - {stat_query.format(offset)}) / {stat_query.format(f'if(min(x) = max(x), 1, {scale})')}"


SCALED_FEATURES = f"""
WITH {_ACCOUNTS}
SELECT customer_id, coalesce(churn IN ('Yes', 'No'), false) AS is_training,
       {_scaled("tenure", "avg(x)", "stddev_pop(x)")} AS tenure_z,
       {_scaled("monthly_charges", "avg(x)", "stddev_pop(x)")} AS charges_z,
       {_scaled("tenure", "min(x)", "max(x) - min(x)")} AS tenure_unit,
       {_scaled("monthly_charges", "min(x)", "max(x) - min(x)")} AS charges_unit
FROM accounts
"""

_PREDICTIONS = """scored AS (
    SELECT contract, CASE WHEN tenure < 30 THEN 'Monthly' WHEN tenure < 50 THEN 'One year' ELSE 'Two year' END AS guess
    FROM subscribers WHERE contract IS NOT NULL AND tenure IS NOT NULL
),
classes AS (SELECT contract AS class_label FROM scored UNION SELECT guess FROM scored)"""

CONFUSION_MATRIX = f"""
WITH {_PREDICTIONS}
SELECT a.class_label AS actual_class, p.class_label AS predicted_class,
       count(*) FILTER (contract = a.class_label AND guess = p.class_label) AS row_count,
       count(*) FILTER (contract = guess) AS total_right, count(*) FILTER (contract != guess) AS total_wrong
FROM scored, classes a, classes p GROUP BY 1, 2
"""

CLASS_SCORES = f"""
WITH {_PREDICTIONS},
counted AS (
    SELECT class_label, count(*) FILTER (contract = class_label AND guess = class_label) AS tp,
           count(*) FILTER (contract != class_label AND guess = class_label) AS fp,
           count(*) FILTER (contract = class_label AND guess != class_label) AS fn,
           count(*) FILTER (contract != class_label AND guess != class_label) AS tn,
           avg((contract = guess)::INT) AS accuracy
    FROM scored, classes GROUP BY class_label
)
SELECT class_label, tp + fn AS support, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, tn / nullif(tn + fp, 0) AS specificity,
       tn / nullif(tn + fn, 0) AS negative_predictive_value, accuracy
FROM counted
"""

SALARY_INEQUALITY = """
WITH counted AS (SELECT education, if(salary >= 0, salary::HUGEINT, NULL) AS pay FROM subscribers),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY education ORDER BY pay NULLS LAST) AS place,
        count(pay) OVER (PARTITION BY education) AS n
    FROM counted
)
SELECT education, count(*) AS subscriber_count, n AS salary_count,
    sum(pay * (2 * place - n - 1)) / nullif(n * sum(pay), 0) AS gini,
    avg(pay) FILTER (place > n // 10 AND place <= n - n // 10) AS trimmed_mean
FROM ranked GROUP BY education, n
"""
