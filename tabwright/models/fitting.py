"""Fit each supported model type on a prepared training set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from tabwright.models.boosting import BoostingSettings, boost
from tabwright.models.forest import ForestSettings, grow_forest
from tabwright.models.histograms import DEFAULT_BINS, BinnedShards
from tabwright.models.linear import RegressionProblem, compute_co_moments
from tabwright.models.model import Model
from tabwright.models.network_training import (
    NetworkSettings,
    TrainingResult,
    train_network,
)
from tabwright.operators.preparation import TrainingSet
from tabwright.runtime.parallel import run_concurrently
from tabwright.runtime.session import new_shared_path
from tabwright.runtime.storage import Folder


@dataclass(frozen=True)
class TreeSettings:
    """Settings for the boosted and forest models, including their shared number of bins per feature."""

    boosting: BoostingSettings = BoostingSettings()
    forest: ForestSettings = ForestSettings()
    bins: int = DEFAULT_BINS


def fit_linear_models(training_sets: Sequence[TrainingSet]) -> list[Model]:
    """Fit least-squares models for multiple targets of the same table in a single scan."""
    if not training_sets:
        return []
    problems = [
        RegressionProblem(data.training_label, data.fill_value)
        for data in training_sets
    ]
    moments = compute_co_moments(
        training_sets[0].table, training_sets[0].features, problems
    )
    return [
        Model.trained_on(data, "linear", target_moments.least_squares())
        for data, target_moments in zip(training_sets, moments)
    ]


def fit_linear(data: TrainingSet) -> Model:
    """Fit minimum-norm least squares with intercept on the standardized training features."""
    data.require_training_rows()
    return fit_linear_models([data])[0]


def fit_forest(data: TrainingSet, settings: TreeSettings = TreeSettings()) -> Model:
    """Fit a bootstrap forest on the unscaled training features."""
    with BinnedShards(data, settings.bins) as shards:
        return Model.trained_on(data, "forest", grow_forest(shards, settings.forest))


def fit_boosted(
    data: TrainingSet, settings: TreeSettings = TreeSettings()
) -> tuple[Model, list[float]]:
    """Fit boosted trees and return the model and the validation RMSE after each boosting round."""
    with BinnedShards(data, settings.bins) as shards:
        ensemble, val_rmse = boost(shards, settings.boosting)
    return Model.trained_on(data, "boosted", ensemble), val_rmse


def fit_classic_models(
    data: TrainingSet, settings: TreeSettings = TreeSettings()
) -> list[Model]:
    """Fit the boosted, forest and linear models concurrently. The tree models share one binned copy of the data."""
    with BinnedShards(data, settings.bins) as shards:
        return run_concurrently(
            data.table.sparkSession,
            lambda: Model.trained_on(
                data, "boosted", boost(shards, settings.boosting).ensemble
            ),
            lambda: Model.trained_on(
                data, "forest", grow_forest(shards, settings.forest)
            ),
            lambda: fit_linear(data),
        )


def fit_network(
    data: TrainingSet,
    settings: NetworkSettings = NetworkSettings(),
    kind: str = "network",
    checkpoint_dir: str | None = None,
    stop_after: int | None = None,
) -> tuple[Model, TrainingResult]:
    """Fit a neural regressor on the unscaled features, resuming from ``checkpoint_dir`` if it has a checkpoint."""
    spark = data.table.sparkSession
    checkpoint_folder = Folder(
        spark, checkpoint_dir or new_shared_path(spark, "network")
    )
    result = train_network(data, checkpoint_folder, settings, stop_after)
    return Model.trained_on(data, kind, result.network), result
