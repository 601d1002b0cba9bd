"""Build feature vectors from DataFrame columns using statistics fitted on the training set."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, concat, lit

from weirline.ml.scaling import fit_scalers
from weirline.operators.joins import lookup_join
from weirline.operators.ordered import with_row_number
from weirline.sources.catalog import create_literal_df
from weirline.sources.scratch import materialise

# Feature vector columns: categories are target-encoded for trees and one-hot encoded (sparse) for linear models.
CODED = "coded_features"
INDICATORS = "indicator_features"


@dataclass(frozen=True)
class Features:
    """A model's input feature columns."""

    numeric: Sequence[str]
    categorical: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    @property
    def coded(self) -> list[str]:
        """The preprocessed columns assembled into the ``CODED`` vector."""
        return [f"{name}_scaled" for name in self.numeric] + [
            f"{name}_order" for name in self.categorical
        ]


def _category(name: str) -> Column:
    """Convert a column to a non-null string key, so that null is treated as its own category."""
    return coalesce(concat(lit("="), col(name).cast("string")), lit(""))


@dataclass(frozen=True)
class Dictionary:
    """Lookup table of each training ``value`` in the categorical ``columns``, with no limit on cardinality.

    Each value has a one-based ``code`` and a ``mean_label``. The optimal binary split of a column's categories
    is always a threshold on those means, so trees use the means instead of the codes.
    """

    columns: Sequence[str]
    entries: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "Dictionary":
        labelled_df = train_df.select(
            "label", *[_category(name).alias(name) for name in columns]
        )
        by_category = labelled_df.unpivot(
            "label", list(columns), "column_name", "value"
        ).groupBy("column_name", "value")
        means_df = materialise(by_category.agg(avg("label").alias("mean_label")))
        return cls(
            columns,
            materialise(
                with_row_number(means_df, "code", [col("value")], ["column_name"])
            ),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code`` and ``<column>_mean``. Both are null for categories not seen in training."""
        encoded_df = df
        for name in self.columns:
            lookup_df = self.entries.where(col("column_name") == name).selectExpr(
                "value AS _category",
                f"code AS `{name}_code`",
                f"mean_label AS `{name}_mean`",
            )
            join_key = _category(name).alias("_category")
            encoded_df = lookup_join(
                encoded_df.select("*", join_key),
                lookup_df,
                "_category",
                "left",
                sampled=df.select(join_key),
            )
            encoded_df = encoded_df.drop("_category")
        return encoded_df


def fit_preprocessing(
    train_df: DataFrame, features: Features, dictionary: Dictionary | None
) -> list[Transformer]:
    """Fit stages that vectorise encoded rows, imputing and standardising numeric columns with training statistics."""
    scaled_cols = [f"{name}_scaled" for name in features.numeric]
    stages = [_fit_standardiser(train_df, features.numeric)] if features.numeric else []
    return [
        *stages,
        *(_fit_category_stages(train_df, dictionary) if dictionary else []),
        VectorAssembler(inputCols=features.coded, outputCol=CODED),
        VectorAssembler(
            inputCols=scaled_cols + [f"{name}_flags" for name in features.categorical],
            outputCol=INDICATORS,
        ),
    ]


def _add_columns_stage(exprs: Sequence[str]) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def _fit_standardiser(train_df: DataFrame, columns: Sequence[str]) -> Transformer:
    """Fit a standardisation stage. Missing values are imputed with the mean, which is 0 after scaling."""
    exprs = []
    for name, scaler in fit_scalers(train_df, columns).items():
        standardised = (
            f"(`{name}` - double('{scaler.mean or 0.0}')) / double('{scaler.spread}')"
        )
        exprs.append(
            f"if(abs(double(`{name}`)) < double('inf'), {standardised}, 0d) AS `{name}_scaled`"
        )
    return _add_columns_stage(exprs)


def _fit_category_stages(
    train_df: DataFrame, dictionary: Dictionary
) -> list[Transformer]:
    """Fit the categorical stages. Unseen categories get the reserved code 0 and the global mean training label."""
    names = dictionary.columns
    global_mean = train_df.agg(avg("label")).first()[0]
    imputer = _add_columns_stage(
        [f"coalesce(`{name}_code`, 0) AS `{name}_slot`" for name in names]
        + [
            f"coalesce(`{name}_mean`, double('{global_mean}')) AS `{name}_order`"
            for name in names
        ]
    )
    cardinalities = dict(
        dictionary.entries.groupBy("column_name").agg(F.max("code")).collect()
    )
    schema = ", ".join(f"`{name}_slot` bigint" for name in names)
    max_codes_df = create_literal_df(
        train_df.sparkSession, [[cardinalities[name] for name in names]], schema
    )
    one_hot_cols = [f"{name}_flags" for name in names]
    return [
        imputer,
        OneHotEncoder(
            inputCols=max_codes_df.columns, outputCols=one_hot_cols, dropLast=False
        ).fit(max_codes_df),
    ]
