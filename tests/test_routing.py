import numpy as np
import pytest

from tabwright.models.trees import Router, allocate_leaves


def random_tree(rng, num_splits: int) -> np.ndarray:
    """Build a random unbalanced tree on five features. Thresholds may be fractional or outside the uint8 range."""
    tree = allocate_leaves(2 * num_splits + 1)
    leaves = [0]
    for child in range(1, len(tree), 2):
        threshold = rng.choice([*rng.integers(0, 512, 20) / 2, -0.5, 300, np.inf])
        tree[leaves.pop(rng.integers(len(leaves)))] = (
            rng.integers(5),
            threshold,
            child,
            child + 1,
            0,
            0,
            0,
        )
        leaves += [child, child + 1]
    return tree


@pytest.mark.parametrize("splits", [0, 1, 20, 400])
@pytest.mark.parametrize(
    "rows, column_levels", [(0, 0), (1000, 0), (20_000, 5), (300_000, 8)]
)
def test_binned_rows_use_columnar_routing_for_upper_levels(
    monkeypatch, splits, rows, column_levels
):
    rng = np.random.default_rng(splits)
    router = Router(random_tree(rng, splits))
    columns = rng.integers(0, 256, (5, rows), np.uint8)
    expected = router.leaves(columns.astype(float))
    step_calls = []
    original_step = Router.step
    monkeypatch.setattr(
        Router, "step", lambda *args: step_calls.append(1) or original_step(*args)
    )
    np.testing.assert_array_equal(router.leaves(columns), expected)
    assert len(step_calls) == max(0, router.depth - column_levels)
