"""Tests for the ML models against NumPy references, using synthetic subscribers labelled by known rules."""

import numpy as np
import pandas as pd
import pytest

from tests.support import collect_sorted_rows, table, write_parquet
from weirline.ml.clustering import k_means
from weirline.ml.features import Features
from weirline.ml.full_tree import classify_by_full_tree
from weirline.ml.metrics import Outcomes
from weirline.ml.models import (
    TreeLimits,
    classify,
    fit_model,
    forest,
    least_squares,
    logistic,
    predict,
    tree,
)
from weirline.plans.subscribers import (
    churn,
    exploration,
    features,
    income,
    revenue,
    scorecard,
)

SIZE = 1500
SUBSCRIBERS_SCHEMA = """
    customer_id bigint, gender string, senior_citizen int, tenure int, internet_service string, contract string,
    monthly_charges double, total_charges double, churn string, age int, hours_per_week int, workclass string,
    education string, marital_status string, occupation string, native_country string, annual_income string
"""


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    rng = np.random.default_rng(3)
    rows = []
    for customer_id in range(SIZE):
        tenure, age, hours = (
            int(rng.integers(*bounds)) for bounds in [(0, 73), (20, 70), (10, 70)]
        )
        charges = 30 + 0.4 * tenure + rng.uniform(0, 50)
        education = str(rng.choice(["School", " school", "Degree", ""]))
        has_churned = rng.logistic() < -0.08 * tenure + 0.04 * charges
        is_high_income = (
            rng.logistic()
            < 0.08 * (age - 45) + 0.08 * (hours - 40) + 2 * (education == "Degree") - 1
        )
        rows.append(
            {
                "customer_id": customer_id,
                "gender": str(rng.choice(["Female", "Male"])),
                "senior_citizen": int(age > 64),
                "tenure": None if customer_id % 50 == 0 else tenure,
                "contract": [None, "Monthly", "Two year"][customer_id % 3],
                "monthly_charges": float("nan") if customer_id % 70 == 0 else charges,
                "total_charges": (
                    float("inf") if customer_id % 30 == 0 else tenure * charges
                ),
                "churn": (
                    "maybe" if customer_id % 90 == 0 else "Yes" if has_churned else "No"
                ),
                "age": age,
                "hours_per_week": hours,
                "education": education,
                "annual_income": (
                    "?"
                    if customer_id % 100 == 0
                    else " >50k" if is_high_income else "<=50K"
                ),
            }
        )
    data_dir = tmp_path_factory.mktemp("planted")
    write_parquet(data_dir / "subscribers.parquet", rows, SUBSCRIBERS_SCHEMA)
    return str(data_dir)


def split(
    scored: pd.DataFrame, test_fraction: float
) -> tuple[pd.DataFrame, pd.DataFrame]:
    assert scored["is_test"].mean() == pytest.approx(
        test_fraction, abs=2 / len(scored) ** 0.5
    )
    return scored[~scored["is_test"]], scored[scored["is_test"]]


def check_accuracy(test: pd.DataFrame) -> float:
    accuracy = (test["label"] == test["prediction"]).mean()
    assert test["test_accuracy"].unique() == pytest.approx([accuracy])
    return accuracy


def reference_logistic_probabilities(
    features_df: pd.DataFrame, labels: pd.Series
) -> np.ndarray:
    """Return maximum likelihood logistic regression probabilities, fitted with Newton's method."""
    x = np.column_stack([np.ones(len(features_df)), features_df])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (labels - p))
    return p


def test_linear_model_matches_least_squares_fit(spark, planted):
    scored = revenue.fit_charges_linear_model(spark, planted).toPandas()
    train, test = split(scored, 0.3)
    coefficients = np.polyfit(train["tenure"], train["monthly_charges"], 1)
    assert scored["prediction"].to_numpy() == pytest.approx(
        np.polyval(coefficients, scored["tenure"]), rel=1e-9
    )
    assert scored["test_rmse"].unique() == pytest.approx(
        [((test["prediction"] - test["monthly_charges"]) ** 2).mean() ** 0.5]
    )


def test_constant_feature_predicts_label_mean(spark):
    df = table(
        spark, [(1, 7, 10.0), (2, 7, 20.0), (3, 7, 60.0)], "id int, x int, label double"
    )
    model = fit_model(df, "id", Features(["x"]), least_squares())
    assert predict(
        model, table(spark, [(99,)], "x int")
    ).first().prediction == pytest.approx(30, rel=1e-9)


@pytest.mark.parametrize("label", [0, 1])
@pytest.mark.parametrize("estimator", [logistic, tree, forest])
def test_classifiers_handle_single_class_and_unseen_categories(spark, estimator, label):
    train_df = table(
        spark,
        [(key, key, f"kind {key}", label) for key in range(200)],
        "id int, x int, kind string, label int",
    )
    model = fit_model(train_df, "id", Features(["x"], ["kind"]), estimator())
    unseen_df = table(spark, [(None, "unseen"), (5, None)], "x int, kind string")
    assert [row.prediction for row in classify(model, unseen_df).collect()] == [
        label,
        label,
    ]


def test_logistic_models_match_maximum_likelihood_fit(spark, planted):
    subscribers = pd.read_parquet(f"{planted}/subscribers.parquet")
    scored = (
        churn.predict_churn_logistic(spark, planted)
        .toPandas()
        .merge(subscribers, on="customer_id")
    )
    for model_name, feature_cols, test_fraction in [
        ("simple", ["monthly_charges"], 0.35),
        ("multiple", ["tenure", "monthly_charges"], 0.2),
    ]:
        train, test = split(scored[scored["model"] == model_name], test_fraction)
        assert len(train) + len(test) == len(
            subscribers[subscribers["churn"] != "maybe"].dropna(subset=feature_cols)
        )
        assert train["probability"].to_numpy() == pytest.approx(
            reference_logistic_probabilities(train[feature_cols], train["label"]),
            abs=1e-3,
        )
        check_accuracy(test)


def test_full_tree_predicts_majority_label_per_tenure(spark, planted):
    train, test = split(churn.predict_churn_tree(spark, planted).toPandas(), 0.2)
    max_correct = (
        train.groupby("tenure")["label"]
        .agg(lambda labels: labels.value_counts().max())
        .sum()
    )
    assert (train["label"] == train["prediction"]).sum() == max_correct
    check_accuracy(test)


def test_churn_forest_beats_majority_baseline(spark, planted):
    _, test = split(churn.predict_churn_forest(spark, planted).toPandas(), 0.3)
    assert check_accuracy(test) > test["label"].value_counts(normalize=True).max() + 0.1


def test_numeric_models_share_train_test_split(spark, planted):
    metrics = churn.compare_numeric_models(spark, planted).toPandas()
    (positives,), (negatives,) = (metrics["tp"] + metrics["fn"]).unique(), (
        metrics["fp"] + metrics["tn"]
    ).unique()
    assert list(metrics["model"]) == ["logistic", "tree", "forest"]
    assert (
        metrics["accuracy"] > max(positives, negatives) / (positives + negatives) + 0.1
    ).all()


def test_income_models_beat_majority_baseline_and_rank_informative_features_first(
    spark, planted
):
    for _, scored in (
        income.compare_income_models(spark, planted).toPandas().groupby("model")
    ):
        _, test = split(scored, 0.2)
        assert (
            check_accuracy(test)
            > test["label"].value_counts(normalize=True).max() + 0.1
        )
    ranking = (
        income.compute_income_feature_importance(spark, planted)
        .toPandas()
        .sort_values("position")
    )
    assert set(ranking["feature"][:3]) == {"age", "hours_per_week", "education"}
    assert ranking["importance"].sum() == pytest.approx(1)
    assert set(ranking["usable_rows"]) == {SIZE - SIZE // 100}


def test_revenue_forest_predictions_match_after_save_and_load(spark, planted, tmp_path):
    scored = (
        revenue.predict_revenue_forest(spark, planted)
        .toPandas()
        .sort_values("customer_id")
    )
    train, test = split(scored[~scored["is_new"]], 0.2)
    assert scored["is_new"].sum() == SIZE // 30
    assert (
        scored["prediction"]
        .between(train["revenue"].min(), train["revenue"].max())
        .all()
    )
    assert scored["test_mae"].unique() == pytest.approx(
        [(test["prediction"] - test["revenue"]).abs().mean()]
    )
    assert scored["test_rmse"].max() < test["revenue"].std() / 4

    revenue.train_revenue_model(
        spark, f"{planted}/subscribers.parquet", str(tmp_path / "model")
    )
    rescored = revenue.score_revenue(
        spark, f"{planted}/subscribers.parquet", str(tmp_path / "model")
    ).toPandas()
    assert rescored.sort_values("customer_id")[
        "prediction"
    ].to_numpy() == pytest.approx(scored["prediction"].to_numpy())


def test_sample_and_splits_have_expected_sizes(spark, planted):
    sample = exploration.sample_subscribers(spark, planted).toPandas()
    assert sample["customer_id"].nunique() == 333
    split_flags = (
        features.train_test_split(spark, planted).toPandas().drop(columns="customer_id")
    )
    assert len(split_flags) == SIZE
    assert list(split_flags.mean()) == pytest.approx(
        [0.2, 0.3, 0.35], abs=2 / SIZE**0.5
    )


def test_k_means_recovers_known_clusters_and_reports_centroid_distances(spark):
    points = np.random.default_rng(4).normal(size=(300, 2)) + np.repeat(
        [[0, 0], [20, 20]], [100, 200], axis=0
    )
    points[0, 0] = np.nan
    df = table(
        spark,
        [(i, *point, 5.0, None) for i, point in enumerate(points)],
        "id int, x double, y double, c double, n double",
    )
    actual = (
        k_means(df, "id", ["x", "y", "c", "n"], k=2, seed=42)
        .toPandas()
        .sort_values("id", ignore_index=True)
    )

    imputed = pd.DataFrame(points).apply(lambda column: column.fillna(column.mean()))
    scaled = (imputed - imputed.min()) / (imputed.max() - imputed.min())
    squared_distances = (
        (scaled - scaled.groupby(actual["cluster"]).transform("mean")) ** 2
    ).sum(axis=1)
    assert (
        actual["cluster"][1:100].nunique()
        == actual["cluster"][100:].nunique()
        == 1
        < actual["cluster"].nunique()
    )
    assert actual["squared_distance"].to_numpy() == pytest.approx(
        squared_distances.to_numpy()
    )
    assert actual["inertia"].unique() == pytest.approx([squared_distances.sum()])


def test_identical_points_form_one_cluster(spark):
    df = table(spark, [(1, 5.0), (2, None)], "id int, x double")
    assert collect_sorted_rows(k_means(df, "id", ["x"], k=2, seed=42)) == [
        (1, 0, 0.0, 0.0),
        (2, 0, 0.0, 0.0),
    ]


def test_fit_model_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="no rows to train on"):
        fit_model(
            table(spark, [], "id int, x int, label int"), "id", Features(["x"]), tree()
        )


def test_outcomes_report_metrics_for_both_classes():
    outcomes = Outcomes(tp=3, fp=1, fn=2, tn=4)
    assert (outcomes.accuracy, outcomes.precision, outcomes.recall, outcomes.f1) == (
        0.7,
        0.75,
        0.6,
        6 / 9,
    )
    assert "[[4, 1], [2, 3]]" in str(
        outcomes
    ) and "class 0: precision 0.667, recall 0.800" in str(outcomes)
    assert Outcomes(0, 0, 0, 5).precision == 0


@pytest.mark.parametrize("estimator", [logistic, tree, forest])
def test_classifiers_learn_from_high_cardinality_categorical_feature(spark, estimator):
    df = spark.range(4000).selectExpr(
        "id", "string(id % 400) AS kind", "pmod(hash(id % 400), 2) AS label"
    )
    scored = classify(fit_model(df, "id", Features([], ["kind"]), estimator()), df)
    assert scored.where("prediction = label").count() >= 0.99 * 4000


def test_full_tree_fits_alternating_labels_and_splits_at_midpoints(spark):
    train_rows = [(10 * i, i % 2, False) for i in range(2000)]
    df = table(
        spark,
        [*train_rows, *[(x, 0, True) for x in (-9, 5, 6, 10**6)]],
        "x int, label int, is_test boolean",
    )
    scored = classify_by_full_tree(df, "x")
    assert scored.where("NOT is_test AND prediction != label").isEmpty()
    assert collect_sorted_rows(scored.where("is_test").select("x", "prediction")) == [
        (-9, 0),
        (5, 0),
        (6, 1),
        (10**6, 1),
    ]


def test_trees_grow_to_configured_limits(spark):
    df = spark.range(100).selectExpr("id", "id AS x", "int(id / 10) % 2 AS label")
    for limits, is_perfect_fit in [
        (TreeLimits(depth=2, leaf_rows=1), False),
        (TreeLimits(30, 1, bins=100), True),
    ]:
        scored = classify(fit_model(df, "id", Features(["x"]), tree(limits)), df)
        assert scored.where("prediction != label").isEmpty() == is_perfect_fit


def test_per_class_metrics_use_one_split_per_task(spark, planted):
    scores = scorecard.compute_model_class_scores(spark, planted).toPandas()
    assert (
        len(scores) == 12
        and (scores.groupby(["task", "label"])["support"].nunique() == 1).all()
    )
    assert list(scores["precision"]) == pytest.approx(
        list(scores["correct_rows"] / scores["predicted_rows"])
    )
    for (task, _), metrics in scores.groupby(["task", "model"]):
        test_size = metrics["support"].sum()
        assert test_size / metrics["class_rows"].sum() == pytest.approx(
            {"income": 0.2, "churn": 0.3}[task], abs=0.05
        )
        assert set(metrics["accuracy"]) == {metrics["correct_rows"].sum() / test_size}
        assert metrics["correct_rows"].sum() > metrics["support"].max()
