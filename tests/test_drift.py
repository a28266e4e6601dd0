import numpy as np
import pytest
from pytest import approx

from tabwright.operators.drift import MIN_BIN_FRACTION, column_drift
from tabwright.operators.selection import ColumnError
from tabwright.plans.exploration import feature_drift_report
from tabwright.schema import FEATURES
from tests.support import INF, NAN, make_numeric_df, to_pandas


def test_population_stability_index_matches_formula(spark):
    baseline_df = make_numeric_df(spark, x=[1] * 5 + [2] * 3 + [3] * 2)
    drifted_df = make_numeric_df(spark, x=[None, NAN, INF, 2, 3, 3, 3, 9])
    actual = to_pandas(
        column_drift(baseline_df, {"same": baseline_df, "moved": drifted_df}, ["x"])
    ).set_index("table_name")
    p = np.array([3, 0, 1, 4]) / 8
    q = np.array([0, 5, 3, 2]) / 10
    psi = ((p - q) * np.log(p.clip(MIN_BIN_FRACTION) / q.clip(MIN_BIN_FRACTION))).sum()
    assert actual.loc["same"].tolist() == ["x", 10, 0, 0, 0, False, 0, "stable"]
    assert actual.loc["moved"].tolist() == [
        "x",
        5,
        3 / 8,
        0,
        approx((4 - 1.7) / 0.61**0.5),
        True,
        approx(psi),
        "major",
    ]


def test_drift_with_constant_missing_and_empty_columns(spark):
    baseline_df = make_numeric_df(spark, flat=[1, 1], gaps=[None, NAN])
    other_df = make_numeric_df(spark, flat=[2, 2], gaps=[1, None])
    actual = column_drift(
        baseline_df, {"other": other_df, "empty": other_df.limit(0)}, ["flat", "gaps"]
    ).collect()
    assert sorted(
        (row.table_name, row.column_name, row.mean_shift, row.leaves_range, row.drift)
        for row in actual
    ) == [
        ("other", "flat", None, True, "stable"),
        ("other", "gaps", None, None, "major"),
    ]
    assert (
        column_drift(baseline_df.limit(0), {"other": other_df}, ["flat"]).collect()
        == []
    )
    with pytest.raises(ColumnError):
        column_drift(baseline_df, {"other": other_df.drop("flat")}, ["flat"])


def test_drift_report_covers_all_test_and_holdout_features(spark, data_dir, tables):
    report = (
        to_pandas(feature_drift_report(spark, data_dir))
        .set_index(["table_name", "feature_name"])
        .sort_index()
    )
    train, *others = (
        tables[name][list(FEATURES)].where(np.isfinite)
        for name in ("train_samples", "test_samples", "holdout_samples")
    )
    non_constant_columns = train.columns[train.nunique() > 1]
    assert len(report) == 2 * len(FEATURES) and (report.psi >= 0).all()
    for name, other in zip(("test_samples", "holdout_samples"), others):
        shifts = (other.mean() - train.mean()) / train.std(ddof=0)
        assert report.mean_shift[name][non_constant_columns].tolist() == approx(
            shifts[non_constant_columns].tolist()
        )
