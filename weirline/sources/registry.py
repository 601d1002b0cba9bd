"""Read headerless datasets using a JSON schema registry.

The registry maps each dataset to its columns, in any order::

    {"orders": [{"column_name": "order_id", "column_position": 1, "data_type": "bigint"}, ...]}
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from weirline.functions.text import null_if_placeholder
from weirline.operators.columns import evaluate_once
from weirline.sources.csv_files import CsvFiles
from weirline.sources.files import list_files, read_text_file


def load_registered_schema(
    spark: SparkSession, registry: str, dataset: str
) -> StructType:
    """Load the dataset's schema, ordered by column position. Columns without a ``data_type`` default to string."""
    columns = sorted(
        json.loads(read_text_file(spark, registry))[dataset],
        key=lambda column: column["column_position"],
    )
    return StructType.fromDDL(
        ", ".join(
            f"`{column['column_name']}` {column.get('data_type') or 'string'}"
            for column in columns
        )
    )


def read_dataset(
    spark: SparkSession, root: str, dataset: str, registry: str
) -> DataFrame:
    """Read the ``part-*`` files in ``<root>/<dataset>`` and cast them to the registered schema.

    Lines whose field count doesn't match the schema are dropped. Empty fields and values that
    cannot be cast become null.
    """
    schema = load_registered_schema(spark, registry, dataset)
    part_files = [
        file
        for file in list_files(spark, f"{root}/{dataset}")
        if file.name.startswith("part-")
    ]
    if not part_files:
        raise FileNotFoundError(f"No part-* file in {root}/{dataset}")
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = CsvFiles(spark, part_files).read_by_position(
        string_schema, header=False, malformed="DROPMALFORMED"
    )
    # With column pruning the parser counts only the fields a query uses, so evaluate all of them in one step.
    typed_columns = {
        field.name: null_if_placeholder(col(field.name)).try_cast(field.dataType)
        for field in schema
    }
    return evaluate_once(raw_df, **typed_columns)
