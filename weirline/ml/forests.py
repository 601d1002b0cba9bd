"""Random forests for large datasets, trained with one aggregation per tree level.

The algorithm follows MLlib: each tree weights rows with a Poisson bootstrap and splits each node at the best quantile
of a random feature subset. MLlib passes one row at a time through all trees. Here each task passes its whole
partition through one tree at a time, and pre-aggregates rows when many fall in the same cell (a unique combination
of bins). Histograms are shuffled by tree and splits are chosen on the executors, so only the trees reach the driver.

Bootstrap weights are derived from a hash of the row key (``lots``), so the forest is deterministic regardless of
partitioning or task retries.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil, exp, factorial, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    floor,
    lit,
    struct,
    when,
    xxhash64,
)

from weirline.ml.trees import Tree, take_unchecked
from weirline.operators.ordered import running_sum, with_running
from weirline.operators.quantiles import count_numbers
from weirline.session import cached, distribute_library
from weirline.sources.scratch import scratch_scope

_SUPPORTED_PARAMS = {
    "featuresCol",
    "seed",
    "numTrees",
    "maxDepth",
    "minInstancesPerNode",
    "maxBins",
    "featureSubsetStrategy",
}
# Totals are complex numbers, so one addition accumulates both the weight (real) and the label sum (imaginary).
_BLOCK_SCHEMA = "bins binary, lots binary, totals binary"
_HISTOGRAM_SCHEMA = "tree bigint, slots binary, totals binary"
_TREE_SCHEMA = """
    tree bigint, feature array<bigint>, cut array<double>, left array<bigint>, level array<bigint>,
    mean array<double>, gain array<double>
"""
# Maximum number of pre-aggregated cell totals that a block may store per input row.
_TOTALS_PER_ROW = 8
# Rows per slice, sized so that the working arrays fit in the CPU cache.
_SLICE_ROWS = 1 << 14
# Rows per scoring batch. Rows with identical bins are scored once per batch.
_SCORED_ROWS = 1 << 18
# Maps each 16-bit random value to a Poisson bootstrap weight.
_POISSON_LOOKUP = np.uint8(
    np.cumsum([exp(-1) / factorial(n) for n in range(12)]).searchsorted(
        (np.arange(1 << 16) + 0.5) / (1 << 16)
    )
)


@dataclass(frozen=True)
class Growth:
    """Random forest hyperparameters. Each node considers ``offered`` candidate features out of ``features``."""

    trees: int
    depth: int
    leaf_rows: int
    bins: int
    seed: int
    features: int
    offered: int

    @classmethod
    def of(cls, forest: Estimator, features: int) -> "Growth | None":
        """Extract the hyperparameters of an MLlib forest. Return None for unsupported estimators or params."""
        if (
            not isinstance(forest, (RandomForestClassifier, RandomForestRegressor))
            or forest.getNumTrees() == 1
        ):
            return None
        auto_subset_size = (
            sqrt(features)
            if isinstance(forest, RandomForestClassifier)
            else features / 3
        )
        subset_size = {"auto": ceil(auto_subset_size), "all": features}.get(
            forest.getFeatureSubsetStrategy()
        )
        explicit_params = {param.name for param in forest.params if forest.isSet(param)}
        if not (
            subset_size
            and forest.getMaxDepth()
            and explicit_params <= _SUPPORTED_PARAMS
        ):
            return None
        limits = (
            forest.getMaxDepth(),
            forest.getMinInstancesPerNode(),
            forest.getMaxBins(),
        )
        return cls(
            forest.getNumTrees(), *limits, abs(forest.getSeed()), features, subset_size
        )

    def draws(self, number: int, lots: np.ndarray) -> np.ndarray:
        """Return each row's bootstrap weight for tree ``number``, given the row hashes in ``lots``."""
        multiplier = np.random.default_rng([self.seed, number]).integers(
            1 << 64, dtype=np.uint64
        ) | np.uint64(1)
        return take_unchecked(
            _POISSON_LOOKUP, (lots * multiplier >> np.uint64(48)).view(np.int64)
        )

    def offers(self, number: int, tree: Tree) -> np.ndarray:
        """Sample the candidate split features for each node in the tree's deepest level."""
        rng = np.random.default_rng([self.seed, number, tree.level[-1] + 1])
        return np.sort(
            rng.random((len(tree.last_level), self.features)).argsort()[
                :, : self.offered
            ]
        )


@dataclass(frozen=True)
class Forest:
    """A fitted random forest: its ``trees`` and their feature ``columns``."""

    columns: Sequence[str]
    trees: Mapping[int, Tree]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the mean tree output as ``prediction`` and as a ``probability`` vector for classes 0 and 1."""
        distribute_library(rows.sparkSession)
        broadcast_trees = rows.sparkSession.sparkContext.broadcast(
            list(self.trees.values())
        )
        cuts = self.cuts

        @arrow_udf("double")
        def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _predict_batches(broadcast_trees.value, cuts, batches)

        features = struct(
            *[
                col(name).cast("double").alias(str(i))
                for i, name in enumerate(self.columns)
            ]
        )
        scored_df = rows.withColumn("prediction", predict_udf(features))
        prediction = col("prediction")
        return scored_df.withColumn(
            "probability", array_to_vector(F.array(1 - prediction, prediction))
        )

    @property
    def cuts(self) -> np.ndarray:
        """Each feature's split thresholds across all trees, sorted ascending and padded with infinity."""
        split_features, thresholds = map(
            np.concatenate,
            zip(*[(tree.feature, tree.cut) for tree in self.trees.values()]),
        )
        bin_edges = [
            np.union1d(thresholds[split_features == i], [np.inf])
            for i in range(len(self.columns))
        ]
        return np.array(
            [
                np.pad(edges, (0, max(map(len, bin_edges)) - len(edges)), "edge")
                for edges in bin_edges
            ]
        )

    @property
    def importances(self) -> list[float]:
        """Each feature's share of a tree's total gain, averaged over trees with at least one split."""
        gains = [
            np.bincount(tree.feature, tree.gain, len(self.columns))
            for tree in self.trees.values()
        ]
        return np.mean(
            [gain / gain.sum() for gain in gains if gain.any()] or gains, axis=0
        ).tolist()

    def save(self, spark: SparkSession, folder: str) -> None:
        trees_df = spark.createDataFrame(_trees_to_table(self.trees), _TREE_SCHEMA)
        trees_df.withColumn("columns", lit(list(self.columns))).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forest":
        table = spark.read.parquet(folder).toArrow().sort_by("tree")
        return cls(table["columns"][0].as_py(), _table_to_trees(table))


def fit_forest(
    rows: DataFrame, key: str, columns: Sequence[str], growth: Growth, tasks: int
) -> Forest:
    """Fit a random forest to ``label``. ``key`` must be unique and ``columns`` must contain finite doubles.

    The input is split into ``tasks`` partitions, each of which must fit in memory.
    """
    sc = rows.sparkSession.sparkContext
    distribute_library(rows.sparkSession)
    cuts = _compute_bin_edges(rows, columns, growth.bins)
    hashed_df = rows.select(
        *columns,
        xxhash64(lit(growth.seed), key, lit("bootstrap")).alias("_lot"),
        "label",
    )
    # Co-locate similar rows: they reach few nodes, keeping histograms small. The hash salts identical rows to avoid skew.
    partitioned_df = hashed_df.repartitionByRange(tasks, *columns, "_lot")
    trees = active_trees = {
        tree_id: Tree.leaves(np.zeros(1)) for tree_id in range(growth.trees)
    }
    with cached(
        partitioned_df.mapInArrow(partial(_build_block, growth, cuts), _BLOCK_SCHEMA)
    ) as blocks_df:
        while active_trees:
            broadcast_trees = sc.broadcast(active_trees)
            updated_trees = _table_to_trees(
                _grow_next_level(blocks_df, broadcast_trees, growth, cuts).toArrow()
            )
            broadcast_trees.unpersist()
            active_trees = {
                i: tree
                for i, tree in updated_trees.items()
                if trees[i].level[-1] < tree.level[-1] < growth.depth
            }
            trees = trees | updated_trees
    return Forest(columns, trees)


@scratch_scope()
def _compute_bin_edges(
    rows: DataFrame, columns: Sequence[str], bins: int
) -> np.ndarray:
    """Compute upper bin edges as midpoints between adjacent values. Low-cardinality columns get one bin per value."""
    counts_df = count_numbers(rows, columns)
    value = col("value")
    sizes_df = counts_df.groupBy("column_name").agg(
        count("*").alias("values"), F.sum("count").alias("size")
    )
    cumulative_df = with_running(
        counts_df, ["column_name"], [value], {"through": running_sum(col("count"))}
    )
    quantile = floor((col("through") - col("count") / 2) * bins / col("size"))
    bin_col = when(col("values") <= bins, value).otherwise(quantile).alias("bin")
    by_bin = cumulative_df.join(broadcast(sizes_df), "column_name").groupBy(
        "column_name", bin_col
    )
    bin_ranges = sorted(
        by_bin.agg(F.min(value).alias("low"), F.max(value).alias("high")).collect()
    )
    cuts = np.full((len(columns), bins), np.inf)
    for edges, name in zip(cuts, columns):
        col_ranges = [
            bin_range for bin_range in bin_ranges if bin_range.column_name == name
        ]
        edges[: len(col_ranges) - 1] = [
            (lower.high + upper.low) / 2
            for lower, upper in zip(col_ranges, col_ranges[1:])
        ]
    return cuts


def _assign_bins(cuts: np.ndarray, features: Sequence[np.ndarray]) -> np.ndarray:
    """Return the bin index of every feature for each row."""
    dtype = np.min_scalar_type(cuts.shape[1])
    return np.column_stack(
        [
            edges.searchsorted(values).astype(dtype)
            for edges, values in zip(cuts, features)
        ]
    )


def _find_unique_cells(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct bin combinations (cells) and each row's cell index."""
    order = np.lexsort(bins.T[::-1])
    is_first = np.append(True, np.diff(bins[order], axis=0).any(axis=1))
    cell_indices = np.empty_like(order)
    cell_indices[order] = is_first.cumsum() - 1
    return bins[order[is_first]], cell_indices


def _build_block(
    growth: Growth, cuts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition into one ``_BLOCK_SCHEMA`` row, pre-aggregating by tree and cell if there are few cells.

    Pre-aggregated blocks omit the row hashes, since their bootstrap weights are applied here once for all levels.
    """
    if buffered := list(batches):
        *features, lots, labels = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        bins = _assign_bins(cuts, features)
        lots = lots.view(np.uint64)
        totals = 1 + 1j * labels
        cells, cell_indices = _find_unique_cells(bins)
        if len(cells) * growth.trees <= _TOTALS_PER_ROW * len(lots):
            totals_by_tree = np.zeros((growth.trees, len(cells)), complex)
            for tree_id, cell_totals in enumerate(totals_by_tree):
                np.add.at(
                    cell_totals, cell_indices, growth.draws(tree_id, lots) * totals
                )
            bins = cells
            lots = lots[:0]
            totals = totals_by_tree
        yield pa.record_batch(_packed(bins=bins, lots=lots, totals=totals))


def _bootstrap(
    growth: Growth, number: int, lots: np.ndarray, totals: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a block's row or cell indices and their weighted totals for one tree's bootstrap sample."""
    if len(lots):
        for start in range(0, len(lots), _SLICE_ROWS):
            weights = growth.draws(number, lots[start : start + _SLICE_ROWS])
            indices = np.flatnonzero(weights > 0)
            yield start + indices, take_unchecked(weights, indices) * take_unchecked(
                totals[start:], indices
            )
    else:
        cell_totals = totals.reshape(growth.trees, -1)[number]
        yield np.arange(len(cell_totals)), cell_totals


def _grow_next_level(
    blocks_df: DataFrame, trees: Broadcast, growth: Growth, cuts: np.ndarray
) -> DataFrame:
    """Grow each tree by one level. Each histogram slot corresponds to a (node, candidate feature, bin) triple."""
    slots_per_node = growth.offered * growth.bins
    dtypes = (np.min_scalar_type(growth.bins), np.uint64, complex)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            bins, lots, totals = map(np.frombuffer, block.values(), dtypes)
            for tree_id, tree in trees.value.items():
                router, level = tree.router(cuts), tree.last_level
                # Rows that reach a leaf at an earlier level go to a trailing dummy node, which is discarded.
                node_offsets = (
                    np.append(np.full(level.start, len(level)), np.arange(len(level)))
                    * slots_per_node
                )
                candidate_features = np.pad(
                    growth.offers(tree_id, tree), ((level.start, 0), (0, 0))
                ).T.copy()
                histogram = np.zeros((len(level) + 1) * slots_per_node, complex)
                for row_indices, weighted_totals in _bootstrap(
                    growth, tree_id, lots, totals
                ):
                    row_offsets = row_indices * growth.features
                    nodes = router(bins, row_offsets)
                    slots = take_unchecked(node_offsets, nodes)
                    for i, features in enumerate(candidate_features):
                        feature_bins = take_unchecked(
                            bins, row_offsets + take_unchecked(features, nodes)
                        )
                        np.add.at(
                            histogram[i * growth.bins :],
                            slots + feature_bins,
                            weighted_totals,
                        )
                nonzero = np.flatnonzero(histogram.real[:-slots_per_node] > 0)
                yield pa.record_batch(
                    {
                        "tree": [tree_id],
                        **_packed(slots=nonzero, totals=histogram.take(nonzero)),
                    }
                )

    def split_nodes(histograms: pa.Table) -> pa.Table:
        def unpack_column(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(b"".join(histograms[name].to_pylist()), dtype)

        tree_id = histograms["tree"][0].as_py()
        tree = trees.value[tree_id]
        totals = np.zeros((len(tree.last_level), growth.offered, growth.bins), complex)
        np.add.at(
            totals.ravel(),
            unpack_column("slots", np.int64),
            unpack_column("totals", complex),
        )
        updated_tree = tree.deepened(
            totals.real,
            totals.imag,
            growth.offers(tree_id, tree),
            cuts,
            growth.leaf_rows,
        )
        return _trees_to_table({tree_id: updated_tree})

    parallelism = blocks_df.sparkSession.sparkContext.defaultParallelism
    histograms_df = blocks_df.mapInArrow(
        build_histograms, _HISTOGRAM_SCHEMA
    ).repartition(min(parallelism, growth.trees), "tree")
    return histograms_df.groupBy("tree").applyInArrow(split_nodes, _TREE_SCHEMA)


def _predict_batches(
    trees: Sequence[Tree], cuts: np.ndarray, batches: Iterator[pa.StructArray]
) -> Iterator[pa.Array]:
    """Yield the mean tree prediction for each row. Missing feature values are treated as negative infinity."""
    routers = [tree.router(cuts) for tree in trees]

    def bin_batch(batch: pa.StructArray) -> np.ndarray:
        return _assign_bins(
            cuts,
            [
                np.fmax(values.to_numpy(zero_copy_only=False), -np.inf)
                for values in batch.flatten()
            ],
        )

    def predict(bins: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(0, bins.size, len(cuts))
        total = 0.0
        low = np.inf
        high = -np.inf
        for tree, router in zip(trees, routers):
            leaf_means = take_unchecked(tree.mean, router(bins.ravel(), row_offsets))
            total = total + leaf_means
            low = np.minimum(low, leaf_means)
            high = np.maximum(high, leaf_means)
        return np.clip(total / len(trees), low, high)

    for bins in _rebatch(map(bin_batch, batches)):
        cells, cell_indices = _find_unique_cells(bins)
        predictions = [
            predict(cells[start : start + _SLICE_ROWS])
            for start in range(0, len(cells), _SLICE_ROWS)
        ]
        yield pa.array(np.concatenate(predictions).take(cell_indices))


def _rebatch(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate chunks into non-empty batches of roughly ``_SCORED_ROWS`` rows."""
    buffer, num_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_rows += len(chunk)
        if num_rows >= _SCORED_ROWS:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield np.concatenate(buffer)


def _packed(**arrays: np.ndarray) -> dict[str, list[bytes]]:
    return {name: [array.tobytes()] for name, array in arrays.items()}


def _trees_to_table(trees: Mapping[int, Tree]) -> pa.Table:
    return pa.table(
        [list(trees), *map(list, zip(*trees.values()))], names=["tree", *Tree._fields]
    )


def _table_to_trees(table: pa.Table) -> dict[int, Tree]:
    tree_ids = table["tree"].to_pylist()
    rows = zip(*table.select(Tree._fields).columns)
    return {
        tree_id: Tree(*[field.values.to_numpy() for field in row])
        for tree_id, row in zip(tree_ids, rows)
    }
