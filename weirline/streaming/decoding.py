"""Decoding of stream records whose ``data`` column is a base64-encoded JSON object."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weirline.functions.payloads import decode_base64, json_object
from weirline.operators.columns import evaluate_once


def with_decoded_fields(records_df: DataFrame) -> DataFrame:
    """Add ``document`` (decoded text) and ``members`` (parsed map). Malformed records yield nulls, not errors."""
    decoded_df = records_df.withColumn("document", decode_base64(col("data")))
    return evaluate_once(decoded_df, members=json_object(col("document")))
