from dataclasses import replace

import numpy as np
import pytest
from pytest import approx
from tabwright.models.fitting import fit_classic_models
from tabwright.models.trees import tree_depth, allocate_leaves
from tabwright.operators.preparation import prepare_target
from tests.support import INF, NAN, make_numeric_df, to_pandas

FEATURES = ["step", "slope", "noise.1", "flat", "gappy"]


@pytest.fixture(scope="module")
def data(spark):
    """Build a dataset with low-cardinality features, so binning is lossless. The label depends on the first two."""
    rng, size = np.random.default_rng(8), 1500
    step, slope, noise = rng.integers(0, 8, (3, size)) / 10
    target = np.exp(2 * (step > 0.35) * slope + slope + rng.normal(0, 0.15, size))
    columns = dict(
        zip(
            FEATURES,
            [
                step,
                slope,
                noise,
                np.full(size, 0.1),
                rng.choice([NAN, INF, 1, 2], size),
            ],
        )
    )
    return prepare_target(
        make_numeric_df(spark, **columns, y=target), "id", FEATURES, "y"
    )


@pytest.fixture(scope="module")
def sides(data):
    by_split = to_pandas(data.rows()).groupby("split")
    return {
        split: (np.stack(rows.features), rows.label.to_numpy())
        for split, rows in by_split
    }


def test_training_requires_at_least_two_labelled_rows(spark):
    with pytest.raises(ValueError, match="at least two"):
        fit_classic_models(
            prepare_target(
                make_numeric_df(spark, x=[1, 2], y=[1, None]), "id", ["x"], "y"
            )
        )


@pytest.mark.parametrize("child", [0, 7, -1], ids=["cycle", "beyond the end", "absent"])
def test_tree_depth_rejects_invalid_child_index(child):
    nodes = allocate_leaves(3)
    nodes["feature"][0], nodes["left"][0], nodes["right"][0] = 0, 1, child
    with pytest.raises(ValueError, match="leaf"):
        tree_depth(nodes)
