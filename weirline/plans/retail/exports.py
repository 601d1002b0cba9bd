"""Convert the retail system's headerless exports for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from weirline.sources.csv_files import CsvFiles, write_csv
from weirline.sources.registry import read_dataset

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def convert_export(
    spark: SparkSession, root: str, dataset: str, registry: str, output: str
) -> DataFrame:
    """Convert a registered dataset to JSON Lines and then to CSV with a header, writing both under ``output``.

    Returns the CSV read back as a DataFrame, so the caller can verify that the round trip was lossless.
    """
    df = read_dataset(spark, root, dataset, registry)
    json_path = f"{output}/json/{dataset}"
    csv_path = f"{output}/csv/{dataset}"
    df.write.options(**_JSON_OPTIONS).json(json_path, mode="overwrite")
    write_csv(
        spark.read.options(**_JSON_OPTIONS).json(json_path, schema=df.schema), csv_path
    )
    return CsvFiles.at(spark, csv_path).read_by_name(df.schema)
