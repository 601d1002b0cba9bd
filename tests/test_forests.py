"""Tests for random forests on large tables, using synthetic data and MLlib trees as a reference."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor

from weirline.ml import forests, models
from weirline.ml.features import Features
from weirline.ml.forests import Growth, fit_forest
from weirline.ml.models import (
    FittedModel,
    TreeLimits,
    classify,
    feature_importances,
    fit_model,
    predict,
)
from weirline.ml.trees import Tree

LIMITS = TreeLimits(depth=3, leaf_rows=20)


def make_training_data(spark, size: int, label_expr: str):
    columns = [
        f"double(pmod(hash(id, {i}), 40)) AS {name}"
        for i, name in enumerate(["x", "y", "noise"])
    ]
    return (
        spark.range(size, numPartitions=2)
        .selectExpr("id", *columns)
        .selectExpr("*", f"double({label_expr}) AS label")
    )


def test_large_forest_is_trained_without_mllib_fit(spark):
    df = make_training_data(spark, 60_000, "x > 9 AND y > 19")
    features = Features(["x", "y", "noise"])
    with patch.object(
        RandomForestClassifier, "_fit", side_effect=AssertionError("grown row by row")
    ):
        model = fit_model(df, "id", features, models.forest(LIMITS))
    assert len(model.forest.trees) == 100
    assert classify(model, df).where("prediction != label").count() == 0
    importances = feature_importances(model, features)
    assert (
        sum(importances.values()) == pytest.approx(1)
        and importances["noise"] < 0.01 < importances["x"] < importances["y"]
    )


def test_large_regression_forest_predictions_match_after_save_and_load(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(models, "SMALL_FOREST_ROWS", 0)
    df = make_training_data(spark, 1000, "0.1 + id / 100").selectExpr(
        "id", "id AS x", "string(id % 3) AS kind", "label"
    )
    with patch.object(
        RandomForestRegressor, "_fit", side_effect=AssertionError("grown row by row")
    ):
        model = fit_model(
            df, "id", Features(["x"], ["kind"]), models.regression_forest(LIMITS)
        )
    model.save(str(tmp_path / "model"))
    df = df.union(spark.sql("SELECT -1, NULL, 'unseen', 5.1"))
    scored = predict(model, df).toPandas()
    assert scored["prediction"].between(0.1, 10.09).all()
    assert (scored["prediction"] - scored["label"]).abs().max() < 1
    assert (
        predict(FittedModel.load(spark, str(tmp_path / "model")), df)
        .toPandas()
        .equals(scored)
    )


@pytest.mark.parametrize("has_classes", [True, False])
def test_tree_matches_mllib_without_bootstrap(spark, has_classes):
    class NoBootstrapGrowth(Growth):
        def draws(self, tree_id, row_hashes):
            return np.ones(len(row_hashes))

    df = make_training_data(
        spark, 1000, "x + 2 * y + 3 * noise > 120" if has_classes else "x * y + noise"
    )
    params = NoBootstrapGrowth(
        trees=1, depth=3, leaf_rows=20, bins=64, seed=0, features=2, offered=2
    )
    actual = (
        fit_forest(df, "id", ["x", "y"], params, tasks=2)
        .transform(df)
        .select("id", "prediction")
    )
    expected = predict(
        fit_model(
            df, "id", Features(["x", "y"]), DecisionTreeRegressor(**LIMITS.settings)
        ),
        df,
    )
    assert dict(actual.collect()) == pytest.approx(
        dict(expected.select("id", "prediction").collect())
    )


def test_large_forest_shares_categorical_encoding_with_other_models(spark, monkeypatch):
    monkeypatch.setattr(models, "SMALL_FOREST_ROWS", 0)
    df = make_training_data(spark, 1000, "x % 2").selectExpr(
        "id", "string(x) AS kind", "label"
    )
    estimators = {"logistic": models.logistic(0.01), "forest": models.forest()}
    fitted = models.fit_models(df, "id", Features([], ["kind"]), estimators)
    assert fitted["forest"].forest and not fitted["logistic"].forest
    assert [
        classify(model, df).where("prediction != label").count()
        for model in fitted.values()
    ] == [0, 0]


def test_forest_is_independent_of_partitioning(spark):
    df = make_training_data(spark, 1000, "x + y + noise > 60")
    params = Growth(
        trees=5, depth=3, leaf_rows=5, bins=16, seed=42, features=2, offered=1
    )
    single_task_trees, multi_task_trees = (
        fit_forest(df, "id", ["x", "y"], params, tasks).trees for tasks in (1, 3)
    )
    np.testing.assert_equal(single_task_trees, multi_task_trees)
    assert len({tree.mean[0] for tree in single_task_trees.values()}) == 5


def test_low_cardinality_data_is_bootstrapped_once_for_all_levels(spark):
    draw_count = spark.sparkContext.accumulator(0)

    class CountingGrowth(Growth):
        def draws(self, tree_id, row_hashes):
            draw_count.add(len(row_hashes))
            return super().draws(tree_id, row_hashes)

    df = make_training_data(spark, 1000, "x * x")
    params = CountingGrowth(
        trees=10, depth=3, leaf_rows=5, bins=64, seed=42, features=1, offered=1
    )
    assert {
        tree.level[-1]
        for tree in fit_forest(df, "id", ["x"], params, tasks=2).trees.values()
    } == {3}
    assert draw_count.value == 10 * 1000


def test_low_cardinality_block_size_does_not_grow_with_row_count():
    params = Growth(
        trees=10, depth=3, leaf_rows=5, bins=2, seed=42, features=1, offered=1
    )
    for size in (100, 10_000):
        x, row_hashes = np.arange(size) % 2.0, np.random.default_rng(0).integers(
            1 << 64, size=size, dtype=np.uint64
        )
        batch = pa.record_batch(
            {"x": x, "lot": row_hashes.view(np.int64), "label": x + 2}
        )
        (block,) = forests._build_block(params, np.array([[0.5, np.inf]]), [batch])
        weights = np.array(
            [
                [
                    params.draws(tree_id, row_hashes)[x == bin_id].sum()
                    for bin_id in (0, 1)
                ]
                for tree_id in range(10)
            ]
        )
        assert (
            block["totals"][0].as_py() == (weights * [1 + 2j, 1 + 3j]).tobytes()
            and block.nbytes < 400
        )


def random_tree(thresholds: np.ndarray, depth: int, seed: int = 0) -> Tree:
    rng = np.random.default_rng(seed)
    tree = Tree.leaves(np.zeros(1))
    for _ in range(depth):
        weights = rng.integers(1, 4, (len(tree.last_level), *thresholds.shape)).astype(
            float
        )
        weights[2::3] = 0
        candidate_features = np.tile(np.arange(len(thresholds)), (len(weights), 1))
        tree = tree.deepened(
            weights,
            weights * rng.random(weights.shape),
            candidate_features,
            thresholds,
            leaf_rows=1,
        )
    return tree


def find_leaf(tree: Tree, row) -> int:
    node = 0
    while tree.left[node] != node:
        node = tree.left[node] + (row[tree.feature[node]] > tree.cut[node])
    return node


@pytest.mark.parametrize(
    ("bins", "depth"), [(2, 0), (2, 1), (64, 6), (255, 6), (300, 6)]
)
def test_binned_and_raw_values_reach_same_leaf(bins, depth):
    thresholds = np.tile(np.append(np.arange(bins - 1), np.inf), (3, 1))
    tree = random_tree(thresholds, depth)
    rows = np.random.default_rng(1).integers(-2, 2 * bins, (500, 3)) / 2
    leaves = tree.router(thresholds)(
        forests._assign_bins(thresholds, rows.T).ravel(), 3 * np.arange(500)
    )
    assert leaves.tolist() == [find_leaf(tree, row) for row in rows]


def test_bootstrap_chunks_contain_each_sampled_row_once():
    params = Growth(
        trees=10, depth=3, leaf_rows=5, bins=2, seed=42, features=1, offered=1
    )
    row_hashes = np.random.default_rng(0).integers(
        1 << 64, size=40_000, dtype=np.uint64
    )
    totals = 1 + 1j * np.arange(40_000)
    index_chunks, weighted_total_chunks = zip(
        *forests._bootstrap(params, 3, row_hashes, totals)
    )
    weights = params.draws(3, row_hashes)
    assert len(index_chunks) > 1
    np.testing.assert_equal(np.concatenate(index_chunks), np.flatnonzero(weights))
    np.testing.assert_equal(
        np.concatenate(weighted_total_chunks), (weights * totals)[weights > 0]
    )


def test_binned_predictions_equal_mean_of_trees_for_any_value(spark):
    thresholds = np.tile(np.append(np.arange(7), np.inf), (2, 1))
    forest = forests.Forest(
        ["x", "y"], {seed: random_tree(thresholds, 4, seed) for seed in range(5)}
    )
    assert (
        set(forest.cuts.ravel()) <= set(thresholds.ravel())
        and np.isinf(forest.cuts[:, -1]).all()
    )
    values = [None, np.nan, -np.inf, np.inf, *(np.arange(-1, 15) / 2).tolist()]
    df = spark.createDataFrame(
        [(x, y) for x in values for y in values], "x double, y double"
    )
    for *row, prediction in (
        forest.transform(df).select("x", "y", "prediction").collect()
    ):
        leaf_means = [
            tree.mean[find_leaf(tree, np.array(row, float))]
            for tree in forest.trees.values()
        ]
        assert prediction == pytest.approx(np.mean(leaf_means), rel=1e-12)


def test_scoring_deduplicates_binned_rows_across_batches(monkeypatch):
    monkeypatch.setattr(forests, "_SCORED_ROWS", 400)
    thresholds = np.tile([0.25, 0.5, np.inf], (2, 1))
    routed_counts = []
    tree = random_tree(thresholds, 3)
    rows = np.random.default_rng(0).random((1000, 2))
    route = tree.router(thresholds)

    def count_and_route(bins, row_offsets):
        routed_counts.append(len(row_offsets))
        return route(bins, row_offsets)

    batches = [
        pa.StructArray.from_arrays(list(chunk.T), ["x", "y"])
        for chunk in np.split(rows, 10)
    ]
    with patch.object(Tree, "router", return_value=count_and_route):
        predictions = pa.concat_arrays(
            forests._predict_batches([tree], thresholds, iter(batches))
        )
    assert predictions.to_pylist() == [tree.mean[find_leaf(tree, row)] for row in rows]
    assert routed_counts == [9, 9, 9]
