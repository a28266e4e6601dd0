"""Single-machine reference implementations, written for clarity and sharing no code with the library."""

from __future__ import annotations

import csv
import hashlib
import math
import re
from statistics import NormalDist
from types import SimpleNamespace

import numpy as np
import pandas as pd

from tabwright.schema import FEATURES, MEASUREMENTS, TARGETS

MODEL_KINDS = ["boosted", "forest", "linear", "network", "network_top"]
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NULL_TOKENS = {"", "NA", "N/A", "NaN", "nan", "null", "NULL", "None"}


def finite_values(values) -> np.ndarray:
    values = np.asarray(values, float)
    return values[np.isfinite(values)]


def impute_features(
    rows: pd.DataFrame, fill_value: float | None = None, features=FEATURES
) -> np.ndarray:
    values = rows[list(features)].to_numpy()
    return np.where(
        np.isfinite(values),
        values,
        np.median(finite_values(values)) if fill_value is None else fill_value,
    )


def filter_outliers(rows: pd.DataFrame, iqr_multiplier: float = 8) -> pd.DataFrame:
    for target in TARGETS:
        q1, q3 = np.quantile(finite_values(rows[target]), [0.25, 0.75])
        margin = iqr_multiplier * (q3 - q1)
        rows = rows[~((rows[target] < q1 - margin) | (rows[target] > q3 + margin))]
    return rows


def validation_mask(ids, fraction: float = 0.2, seed: int = 42) -> np.ndarray:
    shuffled_ids = sorted(
        ids, key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    )
    return np.isin(
        ids, shuffled_ids[: math.ceil(round(fraction * len(shuffled_ids), 9))]
    )


def prepare_training_set(
    rows: pd.DataFrame, target: str = "x11_mean", force_log1p: bool = False
) -> SimpleNamespace:
    valid_mask = (np.isfinite(rows[target]) & (rows[target] > -1)).to_numpy()
    values = rows[target].to_numpy()[valid_mask]
    ids = rows["id"].to_numpy()[valid_mask]
    shift = int(force_log1p or values.min() <= 0)
    log_values = np.log(values + shift)
    return SimpleNamespace(
        ids=ids,
        x=impute_features(rows)[valid_mask],
        values=values,
        logs=log_values,
        y=(log_values - log_values.mean()) / log_values.std(),
        val=validation_mask(ids),
        restore=lambda z: np.exp(z * log_values.std() + log_values.mean()) - shift,
    )


def least_squares(x: np.ndarray, y: np.ndarray) -> SimpleNamespace:
    means = x.mean(axis=0)
    scales = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)
    coefficients = np.linalg.lstsq((x - means) / scales, y - y.mean(), rcond=1e-9)[0]
    return SimpleNamespace(
        means=means,
        scales=scales,
        coefficients=coefficients,
        intercept=y.mean(),
        predict=lambda rows: (rows - means) / scales @ coefficients + y.mean(),
    )


def predict_linear_validation(
    dataset: SimpleNamespace, features=FEATURES
) -> np.ndarray:
    x = dataset.x[:, [FEATURES.index(name) for name in features]]
    return least_squares(x[~dataset.val], dataset.y[~dataset.val]).predict(
        x[dataset.val]
    )


def absolute_correlations(dataset: SimpleNamespace) -> np.ndarray:
    return np.array(
        [
            abs(np.corrcoef(x, dataset.y)[0, 1]) if np.ptp(x) else np.nan
            for x in dataset.x.T
        ]
    )


def regression_metrics(actual, predicted, suffix: str = "") -> dict:
    actual = np.asarray(actual)
    errors = np.asarray(predicted) - actual
    if len(actual) < 2:
        r2 = np.nan
    else:
        r2 = (
            1 - np.mean(errors**2) / actual.var()
            if np.ptp(actual)
            else float(not errors.any())
        )
    return {
        f"r2{suffix}": r2,
        f"rmse{suffix}": np.sqrt(np.mean(errors**2)),
        f"mae{suffix}": np.abs(errors).mean(),
    }


class SavedModel:
    """Reference scorer for one ``saved_models`` row. Evaluates trees node by node and networks layer by layer."""

    def __init__(self, tables: dict, target: str, kind: str):
        models = tables["saved_models"]
        self.row = models[
            (models.target_name == target) & (models.model_kind == kind)
        ].iloc[0]
        self.kind, self.shift = kind, int(self.row.log_kind == "log1p")
        self.trees, self.layers = (
            tables[name][tables[name].model_id == self.row.model_id]
            for name in ("saved_trees", "saved_layers")
        )

    def inputs(self, rows: pd.DataFrame, own_fill: bool = False) -> np.ndarray:
        fill_value = (
            self.row.fill_value
            if own_fill
            else np.median(finite_values(rows[list(FEATURES)]))
        )
        return impute_features(rows, fill_value, self.row.feature_names)

    def output(self, x: np.ndarray) -> np.ndarray:
        row = self.row
        if self.kind == "linear":
            return (
                row.intercept
                + (x - row.feature_means) / row.feature_scales @ row.coefficients
            )
        if self.kind in ("boosted", "forest"):
            leaf_values = np.array(
                [_predict_tree(tree, x, 0) for tree in self.trees.itertuples()]
            )
            return (
                leaf_values.mean(axis=0)
                if self.kind == "forest"
                else row.intercept + leaf_values.sum(axis=0)
            )
        for layer in self.layers.sort_values("layer_no").itertuples():
            x = x @ np.stack(layer.weights).T + layer.bias
            if len(layer.norm_gain):
                x = (
                    layer.norm_gain
                    * (x - layer.norm_mean)
                    / np.sqrt(layer.norm_var + 1e-5)
                    + layer.norm_shift
                )
                x = np.maximum(x, 0)
        return x[:, 0]

    def restore(self, z: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            values = (
                np.exp(z * self.row.target_scale + self.row.target_mean) - self.shift
            )
        return np.clip(values, 0, 1e6) if self.kind.startswith("network") else values

    def predict(self, rows: pd.DataFrame, own_fill: bool = False) -> np.ndarray:
        return self.restore(self.output(self.inputs(rows, own_fill)))

    def labels(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.row.target_name].to_numpy() + self.shift
        log_values = np.log(
            np.where(np.isfinite(values) & (values > 0), values, np.nan)
        )
        return (log_values - self.row.target_mean) / self.row.target_scale


def _predict_tree(tree, x: np.ndarray, node: int) -> np.ndarray:
    if tree.split_feature[node] < 0:
        return np.full(len(x), tree.leaf_value[node])
    left = _predict_tree(tree, x, tree.left_child[node])
    right = _predict_tree(tree, x, tree.right_child[node])
    return np.where(x[:, tree.split_feature[node]] <= tree.threshold[node], left, right)


def fit_predict_greedy_tree(
    x: np.ndarray, y: np.ndarray, depth: int, l2_penalty: float
) -> np.ndarray:
    """Fit a regression tree by trying every split of every feature and return its fitted values."""

    def leaf_score(mask: np.ndarray) -> float:
        return y[mask].sum() ** 2 / (mask.sum() + l2_penalty)

    fitted = np.full(len(y), y.sum() / (len(y) + l2_penalty))
    splits = (
        [values <= threshold for values in x.T for threshold in np.unique(values)[:-1]]
        if depth
        else []
    )
    best_mask = max(
        splits,
        key=lambda left_mask: leaf_score(left_mask) + leaf_score(~left_mask),
        default=None,
    )
    if best_mask is not None and leaf_score(best_mask) + leaf_score(
        ~best_mask
    ) > leaf_score(best_mask | ~best_mask):
        for mask in (best_mask, ~best_mask):
            fitted[mask] = fit_predict_greedy_tree(
                x[mask], y[mask], depth - 1, l2_penalty
            )
    return fitted


def qq_line(values: np.ndarray) -> pd.DataFrame:
    values, n = np.sort(values), len(values)
    positions = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    positions[0], positions[-1] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
    theoretical = np.array([NormalDist().inv_cdf(p) for p in positions])
    slope, intercept = np.polyfit(theoretical, values, 1)
    line = {
        "slope": slope,
        "intercept": intercept,
        "r": np.corrcoef(theoretical, values)[0, 1],
    }
    return pd.DataFrame(
        {"place": range(1, n + 1), "value": values, "theoretical": theoretical, **line}
    )


def shapiro_w(values: np.ndarray) -> float:
    """Compute the Shapiro-Wilk W statistic with explicit Royston weights. Requires at least four values."""
    values, n = np.sort(values), len(values)
    scores = np.array(
        [NormalDist().inv_cdf((rank - 0.375) / (n + 0.25)) for rank in range(1, n + 1)]
    )
    corrections = [
        np.polyval([-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0], n**-0.5),
        np.polyval([-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], n**-0.5),
    ][: 2 if n > 5 else 1]
    tail = scores[::-1][: len(corrections)] / np.linalg.norm(scores) + corrections
    middle = scores[len(tail) : -len(tail)]
    weights = np.r_[
        -tail,
        middle / np.linalg.norm(middle) * np.sqrt(1 - 2 * tail @ tail),
        tail[::-1],
    ]
    return (weights @ values) ** 2 / (n * values.var())


def parse_files(lines: pd.DataFrame):
    """Yield each file's name, header fields and records as (line, is repeated header, fields or None if malformed)."""
    for file_name, group in lines.sort_values("line_no").groupby("file_name"):
        texts = [
            (line, (line.line_text or "").removeprefix(BOM).removesuffix("\r"))
            for line in group.itertuples()
        ]
        (_, header), *data_lines = [(line, text) for line, text in texts if text]
        yield file_name, _split_line(header), [
            (line, text == header, _split_line(text)) for line, text in data_lines
        ]


def judged_lines(lines: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Validate CSV lines and return the accepted samples and the rejected lines."""
    accepted, rejected = [], []
    for file_name, header, records in parse_files(lines):
        for line, _, fields in records:
            row = dict(
                zip(
                    (column.lower().replace(".", "_") for column in header),
                    fields or [],
                )
            )
            tokens = [row.get(column, "") for column in MEASUREMENTS]
            violations = {
                "open_quote": fields is None,
                "extra_cells": len(fields or []) > len(header),
                "bad_id": not is_integer(row.get("id", "")),
                "bad_number": not all(
                    token in NULL_TOKENS or is_number(token) for token in tokens
                ),
            }
            if any(violations.values()):
                rejected.append(
                    (
                        file_name,
                        line.line_no,
                        line.line_text,
                        max(violations, key=violations.get),
                    )
                )
            else:
                values = [
                    np.nan if token in NULL_TOKENS else float(token) for token in tokens
                ]
                accepted.append(
                    (file_name, line.line_no, int(row["id"]), values[:-6], *values[-6:])
                )
    return (
        pd.DataFrame(
            accepted, columns=["file_name", "line_no", "id", "features", *TARGETS]
        ),
        pd.DataFrame(rejected, columns=["file_name", "line_no", "line_text", "reason"]),
    )


def is_integer(token: str) -> bool:
    return bool(re.fullmatch(r"[+-]?[0-9]+", token)) and -(2**63) <= int(token) < 2**63


def is_number(token: str) -> bool:
    return bool(
        re.fullmatch(
            r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf", token
        )
    )


def _split_line(text: str) -> list[str] | None:
    if text.count('"') % 2:
        return None
    return [
        field.strip(" ") for field in next(csv.reader([text], skipinitialspace=True))
    ]
