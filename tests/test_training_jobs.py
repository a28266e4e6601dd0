"""Tests for the validation accuracy and saved artifacts of the tree and neural network training jobs."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pytest import approx
from tabwright.models.fitting import fit_classic_models
from tabwright.plans import prediction, training
from tabwright.schema import FEATURES
from tabwright.sources.bundles import load_bundle
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_csv_folder,
    read_json,
    to_pandas,
)


@pytest.fixture(scope="module")
def data(tables):
    return brute_force.prepare_training_set(tables["train_samples"])


def linear_r2(data, features=FEATURES) -> float:
    return brute_force.regression_metrics(
        data.y[data.val], brute_force.predict_linear_validation(data, features)
    )["r2"]


def load_saved_model(
    bundle_dir, kind: str, target: str = "x11_mean"
) -> brute_force.SavedModel:
    defaults = dict.fromkeys(
        ["saved_trees", "saved_layers"], pd.DataFrame({"model_id": []})
    )
    return brute_force.SavedModel(
        defaults | {p.stem: pd.read_parquet(p) for p in bundle_dir.glob("*.parquet")},
        target,
        kind,
    )


def test_train_and_compare_models(spark, data_dir, tables, data, tmp_path):
    leaderboard = to_pandas(
        training.train_and_compare_models(spark, data_dir, str(tmp_path))
    ).set_index("model_kind")
    assert leaderboard.r2_normalized["linear"] == approx(linear_r2(data))
    assert leaderboard.r2_normalized.min() > linear_r2(data) - 0.05
    assert leaderboard.index[leaderboard.is_best].tolist() == [
        leaderboard.r2_normalized.idxmax()
    ]
    assert (set(leaderboard.train_rows), set(leaderboard.val_rows)) == (
        {(~data.val).sum()},
        {data.val.sum()},
    )

    predictions = read_csv_folder(tmp_path / "validation_predictions")
    metrics = read_json(tmp_path / "metrics.json")
    for kind in leaderboard.index:
        expected_metrics = brute_force.regression_metrics(
            predictions.true_original, predictions[f"{kind}_original"]
        )
        assert leaderboard.mae_original[kind] == approx(expected_metrics["mae"])
        assert metrics[kind]["original"] == approx(
            {"n": len(predictions), **expected_metrics}
        )
    non_finite_count = (
        (~np.isfinite(tables["train_samples"][list(FEATURES)])).sum(axis=1).sum()
    )
    assert read_json(tmp_path / "preparation.json")["filled_cells"] == non_finite_count
    assert (
        len(read_csv_folder(tmp_path / "leaderboard"))
        == len(load_bundle(spark, str(tmp_path / "bundle")))
        == 3
    )


def test_fit_forest_model(spark, data_dir, data, tmp_path):
    actual = to_pandas(training.fit_forest_model(spark, data_dir, str(tmp_path)))
    model = load_saved_model(tmp_path / "bundle", "forest")
    expected = {
        "id": data.ids[data.val],
        "label": data.y[data.val],
        "prediction": model.output(data.x[data.val]),
    }
    assert_same_rows(actual, pd.DataFrame(expected))
    assert len(model.trees) == 100
    assert (
        brute_force.regression_metrics(actual.label, actual.prediction)["r2"]
        > linear_r2(data) - 0.05
    )


def test_fit_boosted_model(spark, data_dir, data, tmp_path):
    curve = to_pandas(
        training.fit_boosted_model(spark, data_dir, str(tmp_path))
    ).set_index("round_no")
    best_round = curve.val_rmse.idxmin()
    assert curve.index.tolist() == list(range(1, min(best_round + 20, 200) + 1))
    assert curve.index[curve.is_best].tolist() == [best_round]
    assert (
        1 - curve.val_rmse[best_round] ** 2 / data.y[data.val].var()
        > linear_r2(data) - 0.05
    )
    predictions = load_saved_model(tmp_path / "bundle", "boosted").output(
        data.x[data.val]
    )
    assert brute_force.regression_metrics(data.y[data.val], predictions)[
        "rmse"
    ] == approx(curve.val_rmse.iloc[-1])
