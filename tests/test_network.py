import pickle
import tracemalloc
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pytest import approx
from tabwright.models.network import Learner, Network, network_from_state
from tabwright.operators.preparation import prepare_target
from tabwright.operators.scoring import validation_predictions
from tests.support import INF, NAN, make_numeric_df


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(9)
    a, b = rng.normal(size=(2, 2000))
    target = np.exp(2 + 0.3 * a - 0.3 * np.abs(b) + rng.normal(0, 0.05, 2000))
    a[:3], target[3:6] = (NAN, INF, -INF), (NAN, -4, -0.5)
    df = make_numeric_df(spark, a=a, b=b, flat=np.ones(2000), y=target)
    return prepare_target(df, "id", ["a", "b", "flat"], "y", mode="log1p")


def test_gradients_match_finite_differences():
    widths = (4, 6, 5, 1)
    rng = np.random.default_rng(0)
    state = Learner.initial(widths, seed=1).state.astype(np.float64)
    state[0] += rng.normal(0, 0.1, state.shape[1])
    inputs = rng.normal(size=(9, 4))
    labels = rng.normal(size=9)
    gradient = np.zeros_like(state)

    def compute_loss(params: np.ndarray, grad_buffer: np.ndarray) -> float:
        gradients = Learner(widths, grad_buffer, 0).layers
        return Learner(widths, params.copy(), 0).backpropagate(
            inputs, labels, 0.3, np.random.default_rng(2), gradients
        )

    compute_loss(state, gradient)
    for index, delta in enumerate(np.eye(state.shape[1]) * 1e-6):
        numerical_grad = (
            compute_loss(state + delta, state.copy())
            - compute_loss(state - delta, state.copy())
        ) / 2e-6
        assert gradient[0, index] == approx(numerical_grad, abs=1e-6)


def test_updates_match_reference_adam():
    widths, rng = (3, 4, 1), np.random.default_rng(0)
    inputs = rng.normal(size=(8, 3))
    labels = rng.normal(size=8)
    state = Learner.initial(widths, seed=1).state.astype(np.float64)
    learner = Learner(widths, state.copy(), 0)
    reference = Learner(widths, state, 0)
    grads = Learner(widths, 0 * state, 0)
    moment1 = moment2 = 0
    for step in range(1, 6):
        learner.train(inputs, labels, 8, 0.01, 0.0, rng)
        reference.backpropagate(inputs, labels, 0.0, rng, grads.layers)
        moment1 = 0.9 * moment1 + 0.1 * grads.state[0]
        moment2 = 0.999 * moment2 + 0.001 * grads.state[0] ** 2
        reference.state[0] -= (
            0.01
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
        )
    np.testing.assert_allclose(learner.state[0], reference.state[0], atol=1e-9)


@pytest.mark.parametrize(
    ("rows", "batches"), [(1, 1), (64, 1), (65, 1), (66, 2), (129, 2)]
)
def test_trailing_single_row_batch_is_merged_into_previous_batch(rows, batches):
    rng = np.random.default_rng(0)
    inputs = rng.random((rows, 2), np.float32)
    losses = Learner.initial((2, 3, 1), seed=1).train(
        inputs, np.ones(rows), 64, 0.001, 0.3, rng
    )
    assert len(losses) == batches and np.isfinite(losses).all()


def test_prediction_is_independent_of_row_position():
    widths = (20, 256, 128, 64, 32, 1)
    network = network_from_state(widths, Learner.initial(widths, seed=1).state[0])
    row = np.random.default_rng(0).normal(size=(1, 20))
    assert set(network.predict(row.repeat(421, axis=0))) == set(network.predict(row))


def test_repeatable_predictions_are_independent_of_summation_order():
    widths = (163, 64, 1)
    rng = np.random.default_rng(0)
    network = network_from_state(widths, Learner.initial(widths, seed=1).state[0])
    inputs = rng.normal(size=(50, 163)) * 10.0 ** rng.integers(-2, 4, 163)
    permutation = rng.permutation(163)
    hidden_layer, output_layer = network.layers
    permuted_network = Network(
        [
            hidden_layer._replace(weights=hidden_layer.weights[:, permutation]),
            output_layer,
        ]
    )
    assert (
        permuted_network.predict(inputs[:, permutation]).tolist()
        == network.predict(inputs).tolist()
    )
    assert network.predict(inputs) == approx(
        network.predict(inputs, repeatable=False), rel=1e-9
    )


def test_later_batches_allocate_less_than_one_layer_of_activations():
    widths = (163, 512, 256, 128, 64, 1)
    rng = np.random.default_rng(0)
    learner, grads = (Learner.initial(widths, seed=1) for _ in range(2))
    batch_args = (
        rng.random((64, 163), np.float32),
        rng.random(64),
        0.3,
        rng,
        grads.layers,
    )
    learner.backpropagate(*batch_args)
    tracemalloc.start()
    try:
        learner.backpropagate(*batch_args)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 64 * 512 * 4


class LazyExecutor:
    """Fake executor that defers tasks until a result is requested, then runs them in submission order."""

    def __init__(self):
        self.work, self.results = [], []

    def submit(self, fn, *args):
        index = len(self.work)
        self.work.append(lambda: fn(*args))
        return SimpleNamespace(result=lambda: self.result(index))

    def result(self, index: int):
        while len(self.results) <= index:
            self.results.append(self.work[len(self.results)]())
        return self.results[index]


@pytest.mark.parametrize(
    "widths", [(163, 512, 256, 128, 64, 1), (5, 7, 3, 1), (5, 7, 1), (5, 1)]
)
@pytest.mark.parametrize("rows", [1, 129, 339])
def test_training_is_deterministic_regardless_of_executor_timing(widths, rows):
    def run_training(executor) -> tuple:
        learner = Learner.initial(widths, seed=1).replica(executor)
        rng = np.random.default_rng(0)
        inputs = rng.random((rows, widths[0]), np.float32)
        labels = rng.random(rows)
        losses = [learner.train(inputs, labels, 64, 0.01, 0.3, rng) for _ in range(2)]
        return losses, learner.steps, learner.state.tobytes()

    lazy_executor = LazyExecutor()
    with ThreadPoolExecutor(1) as thread_pool:
        assert (
            run_training(None)
            == run_training(thread_pool)
            == run_training(lazy_executor)
        )
    assert len(lazy_executor.results) == len(lazy_executor.work) > 0


def test_dead_neuron_leaves_no_subnormal_moments():
    learner = Learner.initial((3, 8, 4, 1), seed=1)
    rng = np.random.default_rng(0)
    inputs = rng.random((8000, 3), np.float32)
    labels = rng.random(8000)
    learner.train(inputs[:80], labels[:80], 8, 0.001, 0.3, rng)
    learner.layers[0].norm_shift[0] = -100
    learner.train(inputs, labels, 8, 0.001, 0.3, rng)
    assert (
        np.abs(learner.state[learner.state != 0]).min()
        >= np.finfo(np.float32).smallest_normal
    )
