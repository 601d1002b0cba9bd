"""Feature scaling using statistics fitted on the training data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop

from weirline.functions.numbers import finite


@dataclass(frozen=True)
class ColumnScaler:
    """Statistics of a column's finite values. If there were none, all fields are ``None`` and scaling returns null."""

    mean: float | None
    deviation: float | None
    minimum: float | None
    maximum: float | None

    @property
    def spread(self) -> float:
        """The population standard deviation, or 1 for a constant column, where it is only rounding error."""
        return (
            self.deviation if self.deviation and self.minimum != self.maximum else 1.0
        )

    def standardise(self, column: Column) -> Column:
        """Return the z-score of each value."""
        return (finite(column) - lit(self.mean)) / self.spread

    def to_unit(self, column: Column) -> Column:
        """Apply min-max scaling to [0, 1]. Values not seen during fitting may fall outside that range."""
        value_range = (
            self.maximum - self.minimum if self.minimum != self.maximum else 1.0
        )
        return (finite(column) - lit(self.minimum)) / value_range


def fit_scalers(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnScaler]:
    """Fit a scaler for each column in a single scan."""
    statistics = [
        array(
            *[agg_fn(finite(col(name))) for agg_fn in (avg, stddev_pop, F.min, F.max)]
        )
        for name in columns
    ]
    return {
        name: ColumnScaler(*values)
        for name, values in zip(columns, df.agg(*statistics).first())
    }
