"""A fully grown decision tree on a single numeric feature, computed without iterative training.

Such a tree predicts the majority training label for each distinct value, with thresholds midway between values.
It therefore reduces to a single aggregation, with no limit on tree depth or feature cardinality.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, struct, when

from weirline.operators.joins import lookup_join
from weirline.operators.ordered import nearest_non_null, with_running
from weirline.sources.scratch import materialise


def classify_by_full_tree(df: DataFrame, feature: str) -> DataFrame:
    """Fit the tree to ``label`` on rows where ``is_test`` is false, and add a ``prediction`` to all rows.

    Unseen values use the prediction of the nearest training value. Ties resolve to the lower value or class.
    """
    train_label = when(~col("is_test"), col("label"))
    leaves_df = materialise(
        df.groupBy(feature).agg((avg(train_label) > 0.5).cast("int").alias("majority"))
    )
    if leaves_df.where("majority IS NOT NULL").isEmpty():
        raise ValueError("There are no rows to train on")
    value = col(feature).cast("double")
    leaf = when(col("majority").isNotNull(), struct(value.alias("value"), "majority"))
    neighbours = {
        "below": nearest_non_null(leaf),
        "above": nearest_non_null(leaf, backward=True),
    }
    use_upper_leaf = col("below").isNull() | (
        col("above.value") - value < value - col("below.value")
    )
    prediction = (
        when(use_upper_leaf, col("above.majority"))
        .otherwise(col("below.majority"))
        .alias("prediction")
    )
    return lookup_join(
        df,
        with_running(leaves_df, [], [value], neighbours).select(feature, prediction),
        feature,
        "left",
    )
