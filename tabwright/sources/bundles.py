"""Model bundles: an engine-independent format that stores any number of models in three Parquet tables.

``saved_models`` has one row per model with its target transform, fill value, ordered feature names and, for a
linear model, its feature scaler and coefficients. ``saved_trees`` has one row per tree and ``saved_layers`` one per
network layer. Imported models and models trained here share this layout; imported models may lack the trees'
``split_gain``, which is only needed for feature importances.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tabwright.functions.target import TargetTransform
from tabwright.models.linear import LinearModel
from tabwright.models.model import (
    MODEL_KINDS,
    NETWORK_KINDS,
    TREE_KINDS,
    Model,
    Predictor,
)
from tabwright.models.network import Layer, Network
from tabwright.models.trees import LEAF, TreeEnsemble, allocate_leaves
from tabwright.runtime.parallel import run_concurrently
from tabwright.runtime.small_tables import collect_small_table, create_local_df
from tabwright.runtime.storage import Folder
from tabwright.sources.outputs import JobOutput
from tabwright.sources.tables import load_table

MODELS = "saved_models"
TREES = "saved_trees"
LAYERS = "saved_layers"

SMALL_TABLE_BYTES = 16 * 2**20
MAX_LOADED_BYTES = 2**30
MAX_MODELS = 10_000

_SCHEMAS = {
    MODELS: "model_id bigint, target_name string, model_kind string, log_kind string, target_mean double, "
    "target_scale double, fill_value double, feature_names array<string>, piece_count int, intercept double, "
    "feature_means array<double>, feature_scales array<double>, coefficients array<double>",
    TREES: "tree_id bigint, model_id bigint, split_feature array<int>, threshold array<double>, "
    "left_child array<int>, right_child array<int>, leaf_value array<double>, split_gain array<double>",
    LAYERS: "layer_id bigint, model_id bigint, layer_no int, weights array<array<double>>, bias array<double>, "
    "norm_mean array<double>, norm_var array<double>, norm_gain array<double>, norm_shift array<double>",
}
_COMPONENT_MODEL_KINDS = {TREES: TREE_KINDS, LAYERS: NETWORK_KINDS}
_COMPONENT_BYTES_SQL = {
    TREES: "36L * size(threshold)",
    LAYERS: "8L * size(flatten(weights))",
}
_NODE_COLUMNS = {
    "feature": "split_feature",
    "threshold": "threshold",
    "left": "left_child",
    "right": "right_child",
    "value": "leaf_value",
    "gain": "split_gain",
}


class IncompleteBundleError(ValueError):
    """Raised when models are missing or incomplete. ``gaps`` lists every problem so all can be fixed at once."""

    def __init__(self, location: str, gaps: Sequence[str]):
        super().__init__(f"Cannot use the models in {location}: {'; '.join(gaps)}")
        self.gaps = list(gaps)


def save_bundle(spark: SparkSession, models: Sequence[Model], location: str) -> None:
    """Save models to a folder. The models table is written last, so an interrupted save never looks complete."""
    rows = {MODELS: [], TREES: [], LAYERS: []}
    for model_id, model in enumerate(models, start=1):
        predictor = model.predictor
        transform = model.transform
        if isinstance(predictor, LinearModel):
            predictor_fields = (
                0,
                predictor.intercept,
                predictor.means,
                predictor.scales,
                predictor.coefficients,
            )
        elif isinstance(predictor, TreeEnsemble):
            predictor_fields = (
                len(predictor.trees),
                predictor.intercept,
                *[np.empty(0)] * 3,
            )
            for tree in predictor.trees:
                rows[TREES].append(
                    (
                        len(rows[TREES]) + 1,
                        model_id,
                        *(tree[field].copy() for field in _NODE_COLUMNS),
                    )
                )
        else:
            predictor_fields = (len(predictor.layers), 0.0, *[np.empty(0)] * 3)
            for layer_no, (weights, *vectors) in enumerate(predictor.layers, start=1):
                rows[LAYERS].append(
                    (len(rows[LAYERS]) + 1, model_id, layer_no, list(weights), *vectors)
                )
        common_fields = (
            transform.log_kind,
            transform.mean,
            transform.scale,
            model.fill_value,
            list(model.features),
        )
        rows[MODELS].append(
            (model_id, model.target, model.kind, *common_fields, *predictor_fields)
        )

    folder = JobOutput(spark, location)

    def write(table: str) -> None:
        folder.parquet(
            table, create_local_df(spark, rows[table], _SCHEMAS[table]).coalesce(1)
        )

    folder.vacate(f"{MODELS}.parquet")
    run_concurrently(
        spark,
        *(partial(write, table) for table in _COMPONENT_MODEL_KINDS if rows[table]),
    )
    write(MODELS)


def load_bundle(
    spark: SparkSession,
    location: str,
    targets: Sequence[str] | None = None,
    kinds: Sequence[str] = MODEL_KINDS,
) -> list[Model]:
    """Load the models of the given kinds, ordered by target and kind.

    Each of the ``targets`` must have a model of every requested kind; without ``targets``, all available targets are
    loaded. If several models share a target and kind, the one with the highest ``model_id`` is used.
    """
    folder = Folder(spark, location)
    missing_tables = [
        table for table in _SCHEMAS if not folder.exists(f"{table}.parquet")
    ]
    if MODELS in missing_tables:
        raise IncompleteBundleError(
            location, [f"the table {table} is missing" for table in missing_tables]
        )

    predicate = F.col("model_kind").isin(*kinds) & (
        F.col("target_name").isin(*targets) if targets else F.lit(True)
    )
    models_pdf = collect_small_table(
        load_table(spark, location, MODELS, _SCHEMAS[MODELS]).where(predicate),
        MAX_MODELS,
    ).to_pandas()
    headers = {
        (header.target_name, header.model_kind): header
        for header in models_pdf.sort_values("model_id").itertuples()
    }
    errors = [
        f"{t} has no {kind} model"
        for t in targets or ()
        for kind in kinds
        if (t, kind) not in headers
    ]
    if not headers and not errors:
        errors.append(f"there is no model of kind {' or '.join(kinds)}")

    read_tasks = []
    for table, model_kinds in _COMPONENT_MODEL_KINDS.items():
        model_ids = [
            header.model_id
            for header in headers.values()
            if header.model_kind in model_kinds
        ]
        if model_ids and table in missing_tables:
            errors.append(f"the table {table} is missing")
        elif model_ids:
            read_tasks.append(partial(_collect_components, folder, table, model_ids))
    components = defaultdict(list)
    for components_pdf in run_concurrently(spark, *read_tasks):
        for component in components_pdf.itertuples():
            components[component.model_id].append(component)

    models = []
    for target in targets or dict.fromkeys(target for target, _ in headers):
        for header in (
            headers[target, kind] for kind in kinds if (target, kind) in headers
        ):
            try:
                models.append(_build_model(header, components[header.model_id]))
            except ValueError as exc:
                errors.append(
                    f"the {header.model_kind} model of {target} is incomplete: {exc}"
                )
    if errors:
        raise IncompleteBundleError(location, errors)
    return models


def _collect_components(
    folder: Folder, table: str, model_ids: Sequence[int]
) -> pd.DataFrame:
    """Collect the given models' trees or layers, checking their total size first unless the whole table is small."""
    components_df = load_table(folder.spark, folder.location, table, _SCHEMAS[table])
    components_df = components_df.where(
        f"model_id IN ({', '.join(map(str, model_ids))})"
    )
    if folder.size(f"{table}.parquet") > SMALL_TABLE_BYTES:
        [[size]] = components_df.selectExpr(
            f"coalesce(sum({_COMPONENT_BYTES_SQL[table]}), 0)"
        ).collect()
        if size > MAX_LOADED_BYTES:
            raise ValueError(
                f"The chosen models have {size} bytes of {table}; load fewer targets or kinds at a time"
            )
    return components_df.toArrow().to_pandas()


def _build_model(header, components: list) -> Model:
    if header.model_kind == "linear":
        predictor: Predictor = _build_linear_model(header)
    elif len(components) != header.piece_count or not components:
        component_type = "trees" if header.model_kind in TREE_KINDS else "layers"
        raise ValueError(
            f"it has {len(components)} of {header.piece_count} {component_type}"
        )
    elif header.model_kind in TREE_KINDS:
        trees = [
            _build_tree(row, len(header.feature_names))
            for row in sorted(components, key=lambda row: row.tree_id)
        ]
        predictor = TreeEnsemble(
            trees, averaged=header.model_kind == "forest", intercept=header.intercept
        )
    else:
        predictor = _build_network(
            sorted(components, key=lambda row: row.layer_no), len(header.feature_names)
        )
    transform = TargetTransform(
        header.log_kind, header.target_mean, header.target_scale
    )
    features = tuple(header.feature_names)
    return Model(
        header.target_name,
        header.model_kind,
        features,
        header.fill_value,
        transform,
        predictor,
    )


def _build_linear_model(header) -> LinearModel:
    num_features = len(header.feature_names)
    fields = ("feature_means", "feature_scales", "coefficients")
    invalid_fields = [
        field
        for field in fields
        if np.isfinite(getattr(header, field)).sum() != num_features
    ]
    if invalid_fields:
        raise ValueError(
            f"{' and '.join(invalid_fields)} do not cover its {num_features} features"
        )
    return LinearModel(
        header.feature_means,
        header.feature_scales,
        header.coefficients,
        header.intercept,
    )


def _build_tree(piece, width: int) -> np.ndarray:
    tree = allocate_leaves(len(piece.split_feature))
    for field, column in _NODE_COLUMNS.items():
        values = (
            np.full(len(tree), np.nan)
            if field == "gain" and piece.split_gain is None
            else getattr(piece, column)
        )
        if len(values) != len(tree):
            raise ValueError(f"the node lists of tree {piece.tree_id} differ in length")
        tree[field] = values
    if ((tree["feature"] < LEAF) | (tree["feature"] >= width)).any():
        raise ValueError(
            f"tree {piece.tree_id} tests a feature that the model does not have"
        )
    return tree


def _build_network(layer_rows: list, width: int) -> Network:
    layers = []
    for layer_no, row in enumerate(layer_rows, start=1):
        layer = Layer(
            np.stack(row.weights), *(getattr(row, field) for field in Layer._fields[1:])
        )
        is_last = layer_no == len(layer_rows)
        units = 1 if is_last else len(layer.bias)
        expected_shapes = [(units, width), (units,), *[(0 if is_last else units,)] * 4]
        if (
            row.layer_no != layer_no
            or [array.shape for array in layer] != expected_shapes
        ):
            raise ValueError(
                f"layer {layer_no} is missing or does not fit the one before it"
            )
        layers.append(layer)
        width = units
    return Network(layers)
