"""Tests for profiling and cleaning jobs that have no SQL definition, and for the files that such jobs write."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tabwright.operators.selection import ColumnError
from tabwright.plans import exploration, ingest, preparation
from tabwright.schema import FEATURES, MEASUREMENTS, TARGETS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_csv_folder,
    read_json,
    read_json_folder,
    replace_tables,
    to_pandas,
)


def assert_rank_within(
    values: np.ndarray, estimate: float, probability: float, relative_error: float
) -> None:
    assert (values < estimate).sum() <= (probability + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - relative_error) * len(
        values
    ) - 1


def test_audit_columns(spark, data_dir, tables, tmp_path):
    for table, actual in to_pandas(
        ingest.audit_columns(spark, data_dir, str(tmp_path))
    ).groupby("table_name"):
        measurements = tables[table].filter(MEASUREMENTS)
        assert len(actual) == 169 and set(actual.column_name[actual.present]) == set(
            measurements
        )
        finite = measurements.where(np.isfinite(measurements))
        stats = {
            "missing_count": measurements.isna().sum(),
            "infinite_count": np.isinf(measurements).sum(),
        }
        stats |= {"min_value": finite.min(), "max_value": finite.max()}
        expected = pd.DataFrame({"row_count": len(measurements), **stats})
        assert_same_rows(
            actual[actual.present][["column_name", *expected]],
            expected.reset_index(names="column_name"),
        )
        assert (
            read_json(tmp_path / "missing_feature_cells.json")[table]
            == expected.missing_count[list(FEATURES)].sum()
        )


def test_feature_correlations(spark, data_dir, tables):
    features = tables["train_samples"][list(FEATURES)]
    is_finite, (a, b) = np.isfinite(features).to_numpy(), np.triu_indices(163, 1)
    expected = {
        "feature_a": features.columns[a],
        "feature_b": features.columns[b],
        "n": (is_finite.T @ is_finite.astype(int))[a, b],
        "r": features.where(is_finite).corr().to_numpy()[a, b],
    }
    assert_same_rows(
        exploration.feature_correlations(spark, data_dir), pd.DataFrame(expected)
    )


def test_qq_points(spark, data_dir, tables):
    lines = {
        target: brute_force.qq_line(
            brute_force.finite_values(tables["train_samples"][target])
        )
        for target in TARGETS
    }
    assert_same_rows(
        exploration.qq_points(spark, data_dir),
        pd.concat(lines, names=["target_name"]).reset_index(0),
    )


def test_shapiro_wilk_test(spark, data_dir, tables):
    rows = exploration.shapiro_wilk_test(spark, data_dir).collect()
    assert len(rows) == 12
    for row in rows:
        values = brute_force.finite_values(tables["train_samples"][row.target_name])
        values = np.log1p(values[values > -1]) if row.stage == "log" else values
        assert (row.n, row.w, row.p_reliable) == (
            len(values),
            approx(brute_force.shapiro_w(values)),
            True,
        )


def test_approximate_column_percentiles(spark, data_dir, tables):
    rows = exploration.approximate_column_percentiles(spark, data_dir).collect()
    assert len(rows) == 169 * 9
    for row in rows:
        values = brute_force.finite_values(tables["train_samples"][row.column_name])
        assert row.n == len(values)
        assert_rank_within(values, row.estimate, row.percentile_no / 100, 0.001)


def test_approximate_pooled_median(spark, data_dir, tables):
    rows = exploration.approximate_pooled_median(spark, data_dir).collect()
    assert len(rows) == 3
    for row in rows:
        features = tables[row.table_name][list(FEATURES)]
        values = brute_force.finite_values(features)
        assert (row.n, row.missing_cells) == (len(values), features.size - len(values))
        assert_rank_within(values, row.estimate, 0.5, 0.0001)


@pytest.mark.parametrize(
    ("job", "reports"),
    [
        (
            exploration.explore_targets,
            {"audit": 6, "histograms": 200, "box_plots": 4, "correlations": 4},
        ),
        (
            exploration.diagnose_targets,
            {"summary": 2, "histograms": 100, "normal_curves": 200, "normality": 2},
        ),
        (
            exploration.log_normalization_summary,
            {"summary": 2, "histograms": 300, "box_plots": 6},
        ),
    ],
)
def test_reports_skip_missing_target_columns(spark, small_dir, tmp_path, job, reports):
    train = pq.read_table(f"{small_dir}/train_samples.parquet")
    two_targets = train.drop_columns(TARGETS[2:])
    input_dir = replace_tables(
        small_dir, tmp_path / "two", train_samples=two_targets, target_titles=None
    )
    assert set(to_pandas(job(spark, input_dir, str(tmp_path))).target_name) == set(
        TARGETS[:2]
    )
    assert {name: len(read_csv_folder(tmp_path / name)) for name in reports} == reports
    with pytest.raises(ColumnError):
        job(
            spark,
            replace_tables(
                small_dir, tmp_path / "none", train_samples=train.drop_columns(TARGETS)
            ),
        )


def test_export_overwrites_previous_output(spark, data_dir, small_dir, tmp_path):
    ingest.export_samples_csv(spark, data_dir, str(tmp_path))
    ingest.export_samples_csv(spark, small_dir, str(tmp_path))
    expected = pd.read_parquet(f"{small_dir}/train_samples.parquet")
    assert_same_rows(read_csv_folder(tmp_path / "samples"), expected, tolerance=0)


def test_feed_merge_is_idempotent(spark, data_dir, tables, tmp_path):
    ingest.merge_feed_into_training(spark, data_dir, str(tmp_path / "once"))
    merged = pq.read_table(tmp_path / "once" / "train_samples.parquet")
    assert merged.column_names == list(tables["train_samples"])
    merged_dir = replace_tables(data_dir, tmp_path / "data", train_samples=merged)
    ingest.merge_feed_into_training(spark, merged_dir, str(tmp_path / "twice"))
    assert_same_rows(
        pd.read_parquet(tmp_path / "twice" / "train_samples.parquet"),
        merged.to_pandas(),
        tolerance=0,
    )
    feed = tables["sample_feed"]
    quarantined = pd.read_parquet(tmp_path / "once" / "quarantine.parquet")
    assert sorted(quarantined.message_id) == sorted(
        set(feed.message_id[feed["id"].isna()])
    )


def test_fitted_transforms_are_saved(spark, data_dir, tmp_path):
    summary = to_pandas(
        preparation.fit_target_transforms(spark, data_dir, str(tmp_path))
    )
    saved_transforms = pd.DataFrame(read_json_folder(tmp_path / "transforms"))
    assert_same_rows(
        saved_transforms,
        summary[["target_name", "log_kind", "target_mean", "target_scale"]],
    )
    normalized = to_pandas(
        preparation.normalize_holdout_targets(spark, data_dir, str(tmp_path))
    )
    assert (
        read_csv_folder(tmp_path / "out_of_domain").out_of_domain.sum()
        == normalized.normalized.isna().sum()
        > 0
    )


def test_strict_shortlist_rejects_unknown_column(spark, small_dir):
    with pytest.raises(ColumnError, match="did you mean"):
        preparation.select_shortlisted_features(spark, small_dir, strict=True)
