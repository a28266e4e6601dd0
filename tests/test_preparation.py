import math
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from tabwright.functions.target import TargetTransform
from tabwright.operators import transforms
from tabwright.operators.imputation import impute_median, pooled_median
from tabwright.operators.preparation import prepare_target, prepare_targets
from tabwright.operators.selection import (
    ColumnError,
    drop_missing,
    select_columns,
    select_features,
)
from tabwright.operators.split import fit_splits, train_val_split
from tests import brute_force
from tests.support import INF, NAN, make_numeric_df, physical_plan, collect_column


def test_selects_features_by_position(spark):
    df = make_numeric_df(spark, **{"a.1": [1], "b": [2], "c": [3]})
    assert select_features(df).columns == ["a.1", "b", "c"]
    assert select_features(df, 1, 3, keep=["id"]).columns == ["id", "a.1", "b"]


def test_selects_columns_by_exact_name(spark):
    df = make_numeric_df(spark, depth=[1], height=[2])
    assert select_columns(
        df, ["height", "Depth", None, "depth ", "depth", "height"]
    ).columns == ["height", "depth"]
    with pytest.raises(ColumnError, match=r"'Depth' \(did you mean depth"):
        select_columns(df, ["height", "Depth"], strict=True)
    with pytest.raises(ColumnError, match="'zzz'"):
        select_columns(df, ["zzz"])


def test_drop_missing_keeps_infinite_values(spark):
    assert collect_column(
        drop_missing(make_numeric_df(spark, x=[1, None, NAN, INF]), "x"), "id"
    ) == [1, 4]


def test_imputes_all_columns_with_pooled_median(spark):
    imputed_df = impute_median(
        make_numeric_df(spark, a=[1, 2, None, 4, INF], b=[100, NAN, 300, 400, -INF]),
        ["a", "b"],
    )
    assert collect_column(imputed_df, "a") == [1, 2, 52, 4, sys.float_info.max]
    assert collect_column(imputed_df, "b") == [100, 52, 300, 400, -sys.float_info.max]


def test_pooled_median_is_none_without_finite_values(spark):
    df = make_numeric_df(spark, x=[None, NAN])
    assert pooled_median(df, ["x"]) is None
    assert collect_column(impute_median(df, ["x"]), "x") == [None, None]


@pytest.mark.parametrize(
    ("method", "plain", "shifted"),
    [
        ("log", math.log(10), math.log(10)),
        ("log10", 1, 1),
        ("log1p", math.log(11), math.log(10)),
    ],
)
def test_log_transform_shifts_column_with_any_non_positive_value(
    spark, method, plain, shifted
):
    log_df = transforms.log_transform(
        make_numeric_df(spark, a=[10, INF, NAN], b=[9, 0, -1]), ["a", "b"], method
    )
    assert collect_column(log_df, "a") == [approx(plain), None, None]
    assert collect_column(log_df, "b") == [approx(shifted), 0, None]


def test_rejects_unknown_transform_methods(spark):
    df = make_numeric_df(spark, x=[1])
    with pytest.raises(ValueError, match="log10"):
        transforms.log_transform(df, ["x"], "log2")
    with pytest.raises(ValueError, match="auto"):
        transforms.normalize_target(df, "x", "log2")


def test_fitted_scalers_apply_to_new_data(spark):
    train_df = make_numeric_df(spark, x=[1, 3, NAN], flat=[0.1] * 3)
    scalers = transforms.fit_standard_scalers(train_df, ["x", "flat"])
    scaled_df = transforms.standardize(
        make_numeric_df(spark, x=[5, INF], flat=[0.1, 1.1]), ["x", "flat"], scalers
    )
    assert (collect_column(scaled_df, "x"), collect_column(scaled_df, "flat")) == (
        [3, None],
        [0, approx(1)],
    )
    minmax_df = transforms.minmax_scale(train_df, ["x", "flat"])
    assert (collect_column(minmax_df, "x"), collect_column(minmax_df, "flat")) == (
        [0, 1, None],
        [None] * 3,
    )


def test_log_kind_is_inferred_from_labels(spark):
    df = make_numeric_df(
        spark,
        positive=[1, 2, -5],
        zero=[0, 2, 3],
        flat=[4, 4, None],
        none=[-1, NAN, INF],
    )
    fits = transforms.fit_targets(df, df.columns[1:])
    assert [fit.transform and fit.transform.log_kind for fit in fits.values()] == [
        "log",
        "log1p",
        "log",
        None,
    ]
    assert fits["flat"].transform.scale == 1
    assert (fits["none"].n, fits["none"].out_of_domain, fits["none"].unlabelled) == (
        0,
        1,
        2,
    )
    assert (
        transforms.fit_targets(df, ["positive"], "log1p")["positive"].transform.log_kind
        == "log1p"
    )
    assert tuple(transforms.summarize_targets(df, ["none"]).first()) == (
        "none",
        0,
        1,
        0,
        *[None] * 9,
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.floats(-0.999, 1e12), min_size=1, max_size=20))
def test_target_transform_round_trip(spark, values):
    labels_df, transform = transforms.normalize_target(
        make_numeric_df(spark, x=values), "x"
    )
    assert collect_column(
        transforms.inverse_transform_target(labels_df, "x", transform), "x"
    ) == approx(values, rel=1e-9, abs=1e-9)


def test_safe_inverse_transform_clips_to_valid_range(spark):
    predictions_df = make_numeric_df(spark, z=[NAN, INF, -INF, -1, 0, 1, 20, None])
    restored_df = transforms.safe_inverse_transform_target(
        predictions_df, "z", TargetTransform("log1p", 0.0, 1.0)
    )
    assert collect_column(restored_df, "z") == approx(
        [0, 1e6, 0, 0, 0, math.e - 1, 1e6, 0]
    )


@pytest.mark.parametrize(
    ("size", "share", "seed"),
    [(1, 0.2, 42), (35, 0.2, 42), (100, 0.07, 7), (60_000, 0.2, 42)],
)
def test_train_val_split_is_exact_regardless_of_partitioning(spark, size, share, seed):
    split_df = train_val_split(
        spark.range(-3, size - 3).repartition(5), "id", share, seed
    )
    expected = brute_force.validation_mask(np.arange(-3, size - 3), share, seed)
    assert [
        name == "validation" for name in collect_column(split_df, "split")
    ] == expected.tolist()


def test_subsets_are_split_independently(spark):
    df = spark.range(30_000)
    subsets = [F.col("id") < 17, F.col("id") >= 17, F.lit(None).cast("boolean")]
    splits = fit_splits(df, "id", subsets)
    assert [(split.train_rows, split.val_rows) for split in splits] == [
        (13, 4),
        (23_986, 5997),
        (0, 0),
    ]
    assert [
        df.filter(subset & split.is_validation).count()
        for subset, split in zip(subsets, splits)
    ] == [4, 5997, 0]


def test_imputation_runs_before_unlabelled_rows_are_dropped(spark):
    df = make_numeric_df(
        spark, a=[INF, 1, 10, 20, 30], y=[1, 2, None, -1, INF], empty=[None] * 5
    )
    dataset, empty_dataset = prepare_targets(df, "id", ["a"], ["y", "empty"])
    assert collect_column(dataset.rows(), "features") == [[15], [1]]
    assert (
        dataset.unlabelled_rows,
        dataset.out_of_domain_labels,
        dataset.filled_cells,
    ) == (2, 1, 1)
    assert "Exchange" not in physical_plan(dataset.rows())
    assert empty_dataset.rows().count() == 0


def test_prepare_target_reports_unknown_and_non_numeric_columns(spark):
    df = make_numeric_df(spark, a=[1], x11_mean=[1]).selectExpr(
        "*", "'dry' AS note", "true AS flag"
    )
    with pytest.raises(ColumnError, match="did you mean x11_mean"):
        prepare_target(df, "id", ["a"], "X11_mean")
    with pytest.raises(ColumnError, match=r"note \(string\), flag \(boolean\)"):
        prepare_target(df, "id", ["a", "note", "flag"], "x11_mean")
