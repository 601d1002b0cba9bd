"""Validation, normalisation and imputation of subscriber records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    length,
    lower,
    trim,
    upper,
    zeroifnull,
)

from weirline.functions.text import null_if_placeholder
from weirline.operators.imputation import impute
from weirline.sources.catalog import load_table

PHONE_LENGTH = 10
MINIMUM_SALARY = 3000
DEGREE_KINDS = ["bachelors", "masters", "executive", "doctorate"]
MISSING_VALUE_MARKER = "?"
SURVEY_COLUMNS = [
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "native_country",
]


def _count_invalid_entries(array_column: str, is_valid) -> Column:
    """Count the array elements for which ``is_valid`` is false or null. Returns 0 for a null array."""
    return zeroifnull(
        array_size(
            F.filter(array_column, lambda entry: ~is_valid(entry).eqNullSafe(True))
        )
    )


def subscriber_record_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept each record unless it has a malformed phone number, an unknown degree, or a low or null salary."""
    checks_df = load_table(spark, data_dir, "subscribers").select(
        "customer_id",
        _count_invalid_entries(
            "phone_numbers", lambda phone: length(phone) == PHONE_LENGTH
        ).alias("invalid_phones"),
        _count_invalid_entries(
            "degrees", lambda degree: degree["kind"].isin(DEGREE_KINDS)
        ).alias("unknown_degrees"),
        (col("salary").isNull() | (col("salary") < MINIMUM_SALARY)).alias("low_salary"),
    )
    is_accepted = (
        (col("invalid_phones") == 0)
        & (col("unknown_degrees") == 0)
        & ~col("low_salary")
    )
    return checks_df.withColumn("is_accepted", is_accepted)


def complete_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscribers who answered every survey question, with answers trimmed and case-normalised."""

    def clean_answer(name: str) -> Column:
        return null_if_placeholder(trim(name), ["", MISSING_VALUE_MARKER])

    answers_df = load_table(spark, data_dir, "subscribers").select(
        "customer_id",
        "age",
        "hours_per_week",
        *[lower(clean_answer(name)).alias(name) for name in SURVEY_COLUMNS],
        upper(clean_answer("annual_income")).alias("income"),
    )
    return answers_df.dropna()


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing account values, using a strategy suited to each column's distribution."""
    accounts_df = load_table(spark, data_dir, "subscribers").select(
        "customer_id",
        "monthly_charges",
        "tenure",
        "total_charges",
        "payment_method",
        "contract",
    )
    return impute(
        accounts_df,
        mean=["monthly_charges"],
        median=["tenure", "total_charges"],
        mode=["payment_method"],
        constants={"contract": "UNKNOWN"},
    )
