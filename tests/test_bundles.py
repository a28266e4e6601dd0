import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tabwright.plans import prediction
from tabwright.sources import bundles
from tabwright.sources.bundles import (
    LAYERS,
    MODELS,
    TREES,
    IncompleteBundleError,
    load_bundle,
    save_bundle,
)
from tests import brute_force
from tests.support import replace_tables, replace_values


def test_round_trip_preserves_predictions_for_all_model_kinds(
    spark, data_dir, tables, tmp_path
):
    models = load_bundle(spark, data_dir, ["x4_mean"])
    save_bundle(spark, models, str(tmp_path))
    for original, reloaded in zip(
        models, load_bundle(spark, str(tmp_path)), strict=True
    ):
        assert {**vars(original), "predictor": None} == {
            **vars(reloaded),
            "predictor": None,
        }
        x = brute_force.impute_features(
            tables["test_samples"], features=original.features
        )
        np.testing.assert_array_equal(
            original.predictor.predict(x), reloaded.predictor.predict(x)
        )


def test_incomplete_bundle_reports_all_errors_and_blocks_scoring(
    spark, small_dir, tmp_path
):
    models, trees, layers = (
        pq.read_table(f"{small_dir}/{name}.parquet") for name in (MODELS, TREES, LAYERS)
    )
    models = models.filter(pc.field("target_name") == "x11_mean").sort_by("model_kind")
    model_ids = dict(
        zip(models["model_kind"].to_pylist(), models["model_id"].to_pylist())
    )
    corrupt_dir = replace_tables(
        small_dir,
        tmp_path / "data",
        saved_models=replace_values(models, "coefficients", {2: [1.0]}).slice(1),
        saved_trees=trees.filter(pc.field("model_id") == model_ids["forest"]).slice(1),
        saved_layers=layers.filter(
            (pc.field("model_id") != model_ids["network"]) | (pc.field("layer_no") != 2)
        ),
    )
    with pytest.raises(IncompleteBundleError) as exc_info:
        load_bundle(spark, corrupt_dir, ["x11_mean"])
    assert exc_info.value.gaps == [
        "x11_mean has no boosted model",
        "the forest model of x11_mean is incomplete: it has 99 of 100 trees",
        "the linear model of x11_mean is incomplete: coefficients do not cover its 163 features",
        "the network model of x11_mean is incomplete: it has 4 of 5 layers",
    ]
    with pytest.raises(IncompleteBundleError):
        prediction.score_test_samples(spark, corrupt_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_error_lists_missing_tables(spark, small_dir, tmp_path):
    with pytest.raises(
        IncompleteBundleError, match="saved_models.*saved_trees.*saved_layers"
    ):
        load_bundle(spark, str(tmp_path))
    dir_without_trees = replace_tables(small_dir, tmp_path, saved_trees=None)
    with pytest.raises(
        IncompleteBundleError, match="saved_trees is missing.*boosted.*forest"
    ):
        load_bundle(spark, dir_without_trees, ["x11_mean"])
    assert len(load_bundle(spark, dir_without_trees, kinds=["linear"])) == 6


def test_checks_size_limit_before_loading_large_models(spark, small_dir, monkeypatch):
    monkeypatch.setattr(bundles, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(bundles, "MAX_LOADED_BYTES", 2**20)
    assert (
        len(load_bundle(spark, small_dir, ["x11_mean"], ["forest", "network_top"])) == 2
    )
    with pytest.raises(ValueError, match="fewer targets"):
        load_bundle(spark, small_dir, kinds=["network_top"])
