from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tabwright.functions.normal import with_normal_quantile
from tabwright.operators.profile import (
    box_stats,
    describe,
    diagnose,
    histogram,
    normal_fit_curve,
)
from tests.support import (
    INF,
    NAN,
    make_numeric_df,
    physical_plan,
    to_pandas,
    collect_column,
)

SKEWED_VALUES = [1, 2, 3, 4, 10, 100]


def make_padded_df(spark, **columns):
    size = max(map(len, columns.values()))
    return make_numeric_df(
        spark,
        **{
            name: [*values, *[None] * (size - len(values))]
            for name, values in columns.items()
        },
    )


def collect_by_column_name(report_df) -> dict:
    return {row.column_name: row for row in report_df.collect()}


def test_diagnose_returns_expected_statistics(spark):
    name = "soil.depth `0.5`cm"
    [row] = diagnose(
        make_numeric_df(spark, **{name: [*SKEWED_VALUES, None, NAN, INF, -INF]}),
        [name],
        {name: "Depth"},
    ).collect()
    assert (row.column_name, row.title, row.n, row.missing_count, row.missing_pct) == (
        name,
        "Depth",
        6,
        4,
        40,
    )
    assert (row.mean, row.q1, row.median, row.q3) == (20, 2.25, 3.5, 8.5)
    assert (row.std, row.skewness, row.kurtosis) == approx(
        (39.319207, 2.414806, 5.861566)
    )
    assert (
        row.lower_fence,
        row.upper_fence,
        row.outliers_count,
        row.z_outliers_count,
    ) == (-7.125, 17.875, 1, 0)


def test_moments_of_short_constant_and_empty_columns(spark):
    df = make_padded_df(
        spark, empty=[], one=[5], two=[1, 2], three=[1, 2, 4], constant=[0.1] * 7
    )
    stats = collect_by_column_name(diagnose(df, df.columns[1:]))
    assert "empty" not in stats
    assert (stats["one"].std, stats["two"].skewness, stats["three"].kurtosis) == (
        None,
        None,
        None,
    )
    assert stats["three"].skewness == approx(pd.Series([1, 2, 4]).skew())
    constant = stats["constant"]
    assert (constant.mean, constant.std, constant.skewness, constant.kurtosis) == (
        0.1,
        0,
        0,
        0,
    )
    assert (constant.outliers_count, constant.z_outliers_count) == (0, 0)


def test_histogram_matches_numpy_including_values_on_bin_edges(spark):
    columns = {
        "skewed": SKEWED_VALUES,
        "tenths": np.arange(31) / 10,
        "constant": [3, 3],
    }
    actual = to_pandas(
        histogram(make_padded_df(spark, **columns), list(columns), bins=30)
    ).sort_values("bin_no")
    for name, values in columns.items():
        counts, edges = np.histogram(values, 30)
        bins = actual[actual.column_name == name]
        assert bins.n.tolist() == counts.tolist()
        assert [*bins.lower_edge, bins.upper_edge.iloc[-1]] == edges.tolist()
        assert bins.density.tolist() == approx(
            np.histogram(values, 30, density=True)[0]
        )


def test_box_stats_clamps_whiskers_to_quartiles(spark):
    [row] = box_stats(make_numeric_df(spark, x=[0, 0, 0, 100]), ["x"]).collect()
    assert (
        row.q3,
        row.whisker_high,
        row.whisker_low,
        row.above_count,
        row.below_count,
    ) == (25, 25, 0, 1, 0)


@pytest.mark.parametrize("standard", [False, True])
def test_normal_fit_curve_matches_normal_pdf(spark, standard):
    curve = to_pandas(
        normal_fit_curve(
            make_padded_df(spark, x=SKEWED_VALUES, flat=[2, 2]),
            ["x", "flat"],
            5,
            standard,
        )
    )
    dist, bounds = (
        (NormalDist(), (-4, 4))
        if standard
        else (NormalDist.from_samples(SKEWED_VALUES), (1, 100))
    )
    assert curve.x.tolist() == approx(np.linspace(*bounds, 5))
    assert curve.density.tolist() == approx([dist.pdf(x) for x in curve.x])


def test_normal_quantiles_match_standard_library(spark):
    probabilities = [1e-300, 1e-12, 1e-5, 0.074, 0.076, 0.3, 0.5, 0.93, 1 - 1e-13]
    quantiles_df = with_normal_quantile(
        make_numeric_df(spark, p=probabilities), F.col("p"), "z"
    )
    assert collect_column(quantiles_df, "z") == approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=1e-14
    )


def test_histogram_prunes_unused_columns(spark, small_dir):
    plan = physical_plan(
        histogram(spark.read.parquet(f"{small_dir}/train_samples.parquet"), ["x4_mean"])
    )
    assert "ReadSchema: struct<x4_mean:double>" in plan
