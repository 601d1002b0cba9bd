"""Corpus preprocessing pipeline: remove toxic, low-quality and duplicate documents, then pack training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. Both classifiers
are trained on the labelled documents in that directory, so the prediction for a text does not depend on
which other rows remain in the input.

Every stage handles texts of any length without truncation and returns an empty DataFrame for empty input.
The first three preserve all other columns, regardless of name; the last drops them. Very long labelled
texts are excluded from training.
"""

from pyspark.sql import DataFrame, SparkSession

from weirline.llm.jaccard import drop_near_duplicates
from weirline.llm.packing import place_pieces
from weirline.llm.quality_rules import QualityRules, fit_quality_model
from weirline.llm.reports import split_with_checksums
from weirline.llm.toxicity import fit_severity_model
from weirline.sources.catalog import load_table
from weirline.sources.scratch import materialise


def _load_training_tables(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where the predicted P(severity > 0) exceeds 0.5. Null and empty texts are kept."""
    return fit_severity_model(*_load_training_tables(spark, sf_dir)).drop_toxic(docs)


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts."""
    return QualityRules(
        fit_quality_model(*_load_training_tables(spark, sf_dir))
    ).keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ``doc_id``. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each piece's token ``ids``, ``sequence_id`` and ``offset``.

    A null text is encoded as just the end-of-text token. Rows with null or duplicate ids are all packed.
    """
    return place_pieces(split_with_checksums(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_poor),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output to the shared directory."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
