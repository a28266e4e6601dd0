"""Prepare model input from a raw table: impute missing values, drop unlabelled rows, normalize the target and split.

The fill value and the target transform are fitted on all rows, before the split. This leaks three summary statistics
into the validation set, which is negligible for any realistically sized training table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import array_from_sql, column, finite_sql
from tabwright.functions.target import TargetTransform, in_log_domain
from tabwright.operators.imputation import pooled_median_with_count
from tabwright.operators.selection import require_columns, require_numeric
from tabwright.operators.split import (
    DEFAULT_SEED,
    DEFAULT_VALIDATION_FRACTION,
    Split,
    fit_splits,
)
from tabwright.operators.transforms import fit_targets
from tabwright.runtime.parallel import run_concurrently


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """A source table and its fitted preprocessing parameters for one target.

    Model input is a projection and a filter of the table, so preparing it requires no copy or shuffle.
    """

    table: DataFrame
    key: str
    features: tuple[str, ...]
    target: str
    fill_value: float
    transform: TargetTransform
    split: Split
    filled_cells: int
    unlabelled_rows: int
    out_of_domain_labels: int

    @property
    def label(self) -> Column:
        """The normalized target; null for rows without a valid label."""
        return self.transform.normalize(self.target)

    @property
    def training_label(self) -> Column:
        """The label on training rows, and null elsewhere."""
        return F.when(~self.split.is_validation, self.label)

    @property
    def validation_label(self) -> Column:
        """The label on validation rows, and null elsewhere."""
        return F.when(self.split.is_validation, self.label)

    @property
    def labelled(self) -> DataFrame:
        """The source rows that have a valid label."""
        return self.table.filter(in_log_domain(self.target))

    @property
    def training(self) -> DataFrame:
        return self.labelled.filter(~self.split.is_validation)

    @property
    def validation(self) -> DataFrame:
        return self.labelled.filter(self.split.is_validation)

    def rows(self) -> DataFrame:
        """Return the key, ``split``, ``label`` and imputed, unscaled ``features`` of every labelled row."""
        features = array_from_sql(
            finite_sql(name, self.fill_value) for name in self.features
        )
        return self.labelled.select(
            column(self.key),
            self.split.name.alias("split"),
            self.label.alias("label"),
            features.alias("features"),
        )

    def require_training_rows(self) -> None:
        if not self.split.train_rows:
            raise ValueError(
                f"{self.target} needs at least two labelled rows to train on"
            )

    def summary(self) -> dict:
        """Return the fitted parameters and the imputation and exclusion counts as a JSON-serializable dict."""
        return {
            "target_name": self.target,
            "fill_value": self.fill_value,
            "transform": asdict(self.transform),
            "split": asdict(self.split),
            "filled_cells": self.filled_cells,
            "unlabelled_rows": self.unlabelled_rows,
            "out_of_domain_labels": self.out_of_domain_labels,
            "feature_names": list(self.features),
        }


def prepare_targets(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    targets: Sequence[str],
    mode: str = "auto",
    share: float = DEFAULT_VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> list[TrainingSet]:
    """Build one training set per target, sharing the passes over the data.

    All targets use the same fill value, but each has its own labelled rows, transform and split.
    ``mode`` is passed to ``fit_targets``. A target with no labels produces an empty training set.
    """
    require_columns(df, [key, *targets, *features])
    require_numeric(df, [*targets, *features])
    (finite_count, median), fits, splits = run_concurrently(
        df.sparkSession,
        lambda: pooled_median_with_count(df, features),
        lambda: fit_targets(df, targets, mode),
        lambda: fit_splits(
            df, key, [in_log_domain(target) for target in targets], share, seed
        ),
    )
    return [
        TrainingSet(
            df,
            key,
            tuple(features),
            target,
            median or 0.0,
            fit.transform or TargetTransform("log1p", 0.0, 1.0),
            split,
            fit.table_rows * len(features) - finite_count,
            fit.unlabelled,
            fit.out_of_domain,
        )
        for (target, fit), split in zip(fits.items(), splits)
    ]


def prepare_target(
    df: DataFrame, key: str, features: Sequence[str], target: str, **options
) -> TrainingSet:
    """Build the training set for a single target. ``options`` are passed to ``prepare_targets``."""
    return prepare_targets(df, key, features, [target], **options)[0]
