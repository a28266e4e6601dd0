import pytest

from tabwright.operators import outliers
from tabwright.operators.selection import ColumnError
from tests.support import INF, NAN, make_numeric_df, collect_column


@pytest.fixture
def pair(spark):
    return make_numeric_df(
        spark, a=[1, 2, 3, 4, 5, 6, 7, 1000, None], b=[1, 2, 3, 4, 5, 6, 10, 500, 3]
    )


@pytest.mark.parametrize(("order", "removed"), [("ab", {7, 8}), ("ba", {8})])
def test_sequential_filter_fits_each_step_on_remaining_rows(pair, order, removed):
    filtered_df = outliers.filter_outliers_sequential(
        pair, [*order, "absent"], "strict"
    )
    assert set(range(1, 10)) - set(collect_column(filtered_df, "id")) == removed


def test_filter_keeps_missing_and_boundary_values_and_drops_infinities(spark):
    df = make_numeric_df(spark, x=[-1, 2, 3, 4, 7, None, NAN, INF, -INF])
    assert collect_column(outliers.filter_outliers(df, "x", 1.5), "id") == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]
    assert collect_column(outliers.filter_outliers(df, "x", 1.49), "id") == [
        2,
        3,
        4,
        6,
        7,
    ]


def test_filter_keeps_all_rows_when_column_has_no_finite_values(spark):
    df = make_numeric_df(spark, x=[None, NAN, INF])
    [step] = outliers.fit_outlier_filter(df, ["x"]).report(df, "id").collect()
    assert tuple(step) == (1, "x", 1, 0, 0.0, 3, None, None, [])
    assert outliers.fit_approximate_filter(df, ["x"]).apply(df).count() == 3


def test_removed_row_is_attributed_to_first_rejecting_step(pair):
    outlier_filter = outliers.fit_outlier_filter(pair, ["a", "b"], "strict")
    assert sorted(map(tuple, outlier_filter.removed(pair, "id").collect())) == [
        (7, 2, "b", 10),
        (8, 1, "a", 1000),
    ]
    assert outlier_filter.tally(pair) == [(8, 8, 1, 8), (8, 8, 1, 7)]


def test_report_examples_are_outliers_with_lowest_keys(spark):
    df = make_numeric_df(spark, x=[90, -80, 70, 60, *[0] * 20])
    assert outliers.fit_outlier_filter(df, ["x"]).report(
        df, "id", examples=3
    ).first().examples == [90, -80, 70]


def test_filter_passes_repeat_until_convergence(spark):
    df = make_numeric_df(spark, x=[1, 2, 3, 4, 5, 6, 11, 13, 1000])
    passes = list(outliers.iter_filter_passes(df, ["x"], 1.0))
    assert [counts[0].removed for _, counts in passes] == [1, 1, 1, 0]
    assert collect_column(
        outliers.intersect_filters([fitted for fitted, _ in passes]).apply(df), "x"
    ) == [1, 2, 3, 4, 5, 6]


def test_retention_is_null_for_empty_table(spark):
    [row] = outliers.retention_summary(
        make_numeric_df(spark, x=[]), ["x"], ["loose"]
    ).collect()
    assert tuple(row) == ("loose", 2.5, 0, 0, 0, None)


def test_iqr_and_zscore_outliers_match_known_values(spark):
    df = make_numeric_df(spark, x=[1, 2, 3, 4, 10, 100, INF], flat=[0.1] * 7)
    assert [tuple(row) for row in outliers.iqr_outliers(df, "id", ["x"]).collect()] == [
        (6, "x", 100, -7.125, 17.875)
    ]
    assert outliers.zscore_outliers(df, "id", ["x", "flat"]).count() == 0
    assert collect_column(
        outliers.zscore_outliers(df, "id", ["x", "flat"], 0.9), "z"
    ) == [pytest.approx(2.2288, abs=1e-4)]


@pytest.mark.parametrize("strength", ["gentle", -1, NAN])
def test_rejects_invalid_strength(pair, strength):
    with pytest.raises(ValueError, match="super_loose"):
        outliers.filter_outliers(pair, "a", strength)


def test_rejects_unknown_column(pair):
    with pytest.raises(ColumnError, match="did you mean a"):
        outliers.filter_outliers(pair, "A")
