import numpy as np
import pytest
from pytest import approx

from tabwright.operators import grouped
from tests.support import INF, NAN, make_numeric_df


@pytest.mark.parametrize(
    "max_group_cells", [1, 4, 1000], ids=["all large", "mixed", "all small"]
)
def test_pooled_median_by_group_is_exact_without_ranking(
    spark, monkeypatch, max_group_cells
):
    monkeypatch.setattr(grouped, "GROUPS_PER_SEARCH", 3)
    monkeypatch.setattr(
        grouped, "with_places", lambda *_: pytest.fail("The cells were ranked")
    )
    large_group = np.random.default_rng(2).normal(size=(300, 2))
    rows = [
        (1, 5, NAN),
        (1, 1, 2),
        (None, 3, 8),
        (2, INF, None),
        (3, -INF, 7),
        *((4, *row) for row in large_group),
    ]
    df = make_numeric_df(spark, **dict(zip(["site", "a", "b"], zip(*rows))))
    actual = grouped.pooled_median_by(df, "site", ["a", "b"], max_group_cells).collect()
    assert len(actual) == 4 and dict(actual) == {
        1: 2,
        None: 5.5,
        3: 7,
        4: approx(np.median(large_group), abs=1e-15),
    }
