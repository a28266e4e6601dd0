"""A feed-forward regressor: hidden layers of linear transform, batch normalization, ReLU and dropout, then one output.

Spark ML has no neural network regressor, so this module implements the math that each task runs on its local rows.
See ``network_training`` for the Spark job that drives it.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from concurrent.futures import Executor
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np

NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1
ADAM_DECAYS = (0.9, 0.999)
ADAM_EPSILON = 1e-8

_TILE_ROWS = 192
_CACHE_LINE = 64
_ADAM_SLICE_SIZE = 32_768
# Two threads contend for the GIL between array operations, so fewer, larger operations are faster.
_PARALLEL_ADAM_SLICE_SIZE = 98_304

# A moment at the threshold is too small to affect a weight, and takes more than one interval to become subnormal.
_MOMENT_FLUSH_THRESHOLD = 1e-30
_MOMENT_FLUSH_INTERVAL = 64


class Layer(NamedTuple):
    """``weights`` has one row per unit. The four normalization vectors are empty in the output layer."""

    weights: np.ndarray
    bias: np.ndarray
    norm_mean: np.ndarray
    norm_var: np.ndarray
    norm_gain: np.ndarray
    norm_shift: np.ndarray


@dataclass(frozen=True, eq=False)
class Network:
    layers: Sequence[Layer]

    @property
    def nbytes(self) -> int:
        return sum(array.nbytes for layer in self.layers for array in layer)

    def predict(self, matrix: np.ndarray, repeatable: bool = True) -> np.ndarray:
        """Run inference using the stored normalization statistics, without dropout.

        Rounding in a matrix product can depend on a row's position in the batch. If ``repeatable``, each product is
        built from exact partial products, so equal rows get equal outputs on any machine, at three times the cost.
        """
        outputs = np.empty(len(matrix))
        for start in range(0, len(matrix), _TILE_ROWS):
            x = matrix[start : start + _TILE_ROWS].astype(np.float64)
            for layer_idx, layer in enumerate(self.layers):
                if repeatable:
                    (high, low), (high_weights, low_weights) = (
                        _ozaki_split(x),
                        self._split_weights[layer_idx],
                    )
                    x = high @ high_weights.T + (
                        high @ low_weights.T + low @ high_weights.T
                    )
                else:
                    x = x @ layer.weights.T
                if len(layer.norm_gain):
                    x += layer.bias - layer.norm_mean
                    x *= layer.norm_gain / np.sqrt(layer.norm_var + NORM_EPSILON)
                    x += layer.norm_shift
                    np.maximum(x, 0, out=x)
            outputs[start : start + _TILE_ROWS] = x[:, 0] + self.layers[-1].bias
        return outputs

    @cached_property
    def _split_weights(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [_ozaki_split(layer.weights) for layer in self.layers]


class _BackpropCache(NamedTuple):
    """A hidden layer's intermediate values, saved for the backward pass.

    ``signal`` is the layer's input, ``scores`` the normalized pre-activations, ``precision`` the inverse standard
    deviation, ``gate`` the combined dropout and ReLU mask, and ``blame`` the buffer for the backpropagated gradient.
    """

    signal: np.ndarray
    scores: np.ndarray
    precision: np.ndarray
    gate: np.ndarray
    blame: np.ndarray


class _Workspace:
    """Preallocated row-by-unit buffers for each hidden layer, reused across batches to avoid per-step allocation."""

    def __init__(self, rows: int, hidden_widths: Sequence[int], dtype: np.dtype):
        buffers = _aligned_zeros((4, rows * sum(hidden_widths)), dtype)
        spans = itertools.pairwise(
            itertools.accumulate((rows * units for units in hidden_widths), initial=0)
        )
        self.layers = [
            tuple(buffers[:, start:end].reshape(4, rows, -1)) for start, end in spans
        ]
        self._gates = buffers[0]

    def draw_dropout(self, dropout: float, rng) -> _Workspace:
        """Sample an inverted dropout mask into each layer's first buffer, with zeros for dropped units."""
        uniforms = rng.random(
            dtype=np.float32, out=self._gates.view(np.float32)[: len(self._gates)]
        )
        np.copyto(self._gates, uniforms >= dropout)
        self._gates *= self._gates.dtype.type(1) / (1 - dropout)
        return self


class Learner:
    """A trainable network, with all its state in one single-precision matrix so that replicas can be averaged.

    The matrix has three rows: the layer parameters, and Adam's first and second moments of their gradients.

    An optional single-threaded ``helper`` executor samples the next batch's dropout masks and updates the later
    layers, while the calling thread updates the first layer and starts the next forward pass through it. Results are
    identical with and without it.
    """

    def __init__(
        self,
        widths: Sequence[int],
        state: np.ndarray,
        steps: float,
        helper: Executor | None = None,
    ):
        self.widths = tuple(widths)
        self.state = state
        self.steps = steps
        self.layers = _layer_views(widths, state[0])
        self._helper = helper
        self._workspaces: dict[tuple[int, int], _Workspace] = {}

    @classmethod
    def initial(cls, widths: Sequence[int], seed: int) -> Learner:
        """Initialize with Xavier-uniform weights and zero biases. ``widths`` is the input width, then each layer's."""
        size = sum(
            int(np.prod(shape)) for shapes in _layer_shapes(widths) for shape in shapes
        )
        learner = cls(widths, np.zeros((3, size), np.float32), 0)
        rng = np.random.default_rng(seed)
        for layer in learner.layers:
            bound = np.sqrt(6 / sum(layer.weights.shape))
            layer.weights[:] = rng.uniform(-bound, bound, layer.weights.shape)
            layer.norm_var[:] = layer.norm_gain[:] = 1
        return learner

    def replica(self, helper: Executor | None = None) -> Learner:
        """Return a copy that can be trained without modifying this learner."""
        state = _aligned_zeros(self.state.shape, self.state.dtype)
        state[:] = self.state
        return Learner(self.widths, state, self.steps, helper)

    def train(
        self, inputs, labels, batch_size: int, learning_rate: float, dropout: float, rng
    ) -> list[float]:
        """Run one Adam step per shuffled mini-batch and return the per-batch losses."""
        gradient = _aligned_zeros(self.state[0].shape, self.state.dtype)
        gradient_layers = _layer_views(self.widths, gradient)
        # Batch normalization needs at least two rows, so a trailing single row is merged into the previous batch.
        batches = np.split(
            rng.permutation(len(labels)), range(batch_size, len(labels) - 1, batch_size)
        )
        # With a helper thread, consecutive batches overlap in time, so the workspace is double-buffered.
        buffer_ids = range(2 if self._helper else 1)
        workspaces = map(
            self._workspace, map(len, batches), itertools.cycle(buffer_ids)
        )
        mask_tasks = (
            self._start(workspace.draw_dropout, dropout, rng)
            for workspace in workspaces
        )
        pending_masks = [next(mask_tasks, None) for _ in buffer_ids]
        pending_updates = []
        losses = []
        hidden_indices = range(len(self.layers) - 1)
        first_layer_size = sum(array.size for array in self.layers[0])
        for batch_idx, row_indices in enumerate(batches):
            workspace, trace = pending_masks.pop(0)(), []
            x = self._forward(inputs[row_indices], workspace, hidden_indices[:1], trace)
            # Only the first layer is safe to use while the previous batch is still updating the others.
            _run_pending(pending_updates)
            if batch_idx % _MOMENT_FLUSH_INTERVAL == 0:
                self._clear_spent_moments()
            x = self._forward(x, workspace, hidden_indices[1:], trace)
            loss, delta = self._output(x, labels[row_indices], gradient_layers[-1])
            losses.append(loss)
            self.steps += 1

            delta = self._backward(delta, trace, hidden_indices[1:], gradient_layers)
            pending_updates.append(
                self._start(_write_weight_gradients, trace[1:], gradient_layers[1:])
            )
            self._backward(delta, trace, hidden_indices[:1], gradient_layers)
            pending_updates.append(
                self._start(
                    self._adam_step,
                    gradient,
                    learning_rate,
                    slice(first_layer_size, None),
                )
            )
            pending_masks.append(next(mask_tasks, None))
            _write_weight_gradients(trace[:1], gradient_layers)
            self._adam_step(gradient, learning_rate, slice(first_layer_size))
        _run_pending(pending_updates)
        return losses

    def backpropagate(
        self, inputs, labels, dropout: float, rng, gradients: Sequence[Layer]
    ) -> float:
        """Write one batch's MSE gradients to ``gradients``, update the running statistics and return the loss."""
        workspace = self._workspace(len(labels), 0).draw_dropout(dropout, rng)
        hidden_indices = range(len(self.layers) - 1)
        trace = []
        loss, delta = self._output(
            self._forward(inputs, workspace, hidden_indices, trace),
            labels,
            gradients[-1],
        )
        self._backward(delta, trace, hidden_indices, gradients)
        _write_weight_gradients(trace, gradients)
        return loss

    def _start(self, func: Callable, *args: Any) -> Callable[[], Any]:
        """Submit ``func`` to the helper, or run it inline without one. Return a callable that waits for the result."""
        if self._helper:
            return self._helper.submit(func, *args).result
        result = func(*args)
        return lambda: result

    def _forward(
        self,
        x: np.ndarray,
        workspace: _Workspace,
        indices: range,
        trace: list[_BackpropCache],
    ) -> np.ndarray:
        """Run a forward pass through the given hidden layers, update their running stats and append to ``trace``."""
        n_rows = len(x)
        for layer_idx in indices:
            layer, (mask, x_hat, output, delta) = (
                self.layers[layer_idx],
                workspace.layers[layer_idx],
            )
            np.matmul(x, layer.weights.T, out=x_hat)
            mean = np.add.reduce(x_hat) / n_rows
            x_hat -= mean
            variance = np.add.reduce(np.square(x_hat, out=output)) / n_rows
            layer.norm_mean[:] += NORM_MOMENTUM * (mean + layer.bias - layer.norm_mean)
            layer.norm_var[:] += NORM_MOMENTUM * (
                variance * (n_rows / max(n_rows - 1, 1)) - layer.norm_var
            )
            inv_std = 1 / np.sqrt(variance + NORM_EPSILON)
            x_hat *= inv_std
            np.multiply(x_hat, layer.norm_gain, out=output)
            output += layer.norm_shift
            mask *= output > 0
            output *= mask
            trace.append(_BackpropCache(x, x_hat, inv_std, mask, delta))
            x = output
        return x

    def _output(
        self, x: np.ndarray, labels: np.ndarray, layer_grads: Layer
    ) -> tuple[float, np.ndarray]:
        """Write the output layer's gradients, and return the MSE and its gradient with respect to each prediction."""
        output_layer = self.layers[-1]
        errors = (
            x @ output_layer.weights[0] + output_layer.bias - labels.astype(x.dtype)
        )
        delta = errors[:, None] * (2 / len(labels))
        layer_grads.weights[:], layer_grads.bias[:] = delta.T @ x, delta.sum()
        return float(np.square(errors).mean()), delta

    def _backward(
        self,
        delta: np.ndarray,
        trace: Sequence[_BackpropCache],
        indices: range,
        gradients,
    ) -> np.ndarray:
        """Backpropagate ``delta`` through the given hidden layers and write their batch normalization gradients."""
        n_rows = len(delta)
        for layer_idx in reversed(indices):
            (_, x_hat, inv_std, mask, delta_buffer), layer_grads = (
                trace[layer_idx],
                gradients[layer_idx],
            )
            delta = np.matmul(
                delta, self.layers[layer_idx + 1].weights, out=delta_buffer
            )
            delta *= mask
            np.add.reduce(
                np.multiply(delta, x_hat, out=mask), out=layer_grads.norm_gain
            )
            np.add.reduce(delta, out=layer_grads.norm_shift)
            # Batch normalization cancels any constant shift, so the preceding bias has zero gradient.
            x_hat *= layer_grads.norm_gain / n_rows
            x_hat += layer_grads.norm_shift / n_rows
            delta -= x_hat
            delta *= self.layers[layer_idx].norm_gain * inv_std
        return delta

    def _workspace(self, rows: int, buffer_id: int) -> _Workspace:
        if (rows, buffer_id) not in self._workspaces:
            self._workspaces[rows, buffer_id] = _Workspace(
                rows, self.widths[1:-1], self.state.dtype
            )
        return self._workspaces[rows, buffer_id]

    def _clear_spent_moments(self) -> None:
        """Flush tiny moments to zero. A dead unit's moments would otherwise stay subnormal and slow down every step."""
        for moments in self.state[1:]:
            moments[np.abs(moments) < _MOMENT_FLUSH_THRESHOLD] = 0

    def _adam_step(
        self, gradient: np.ndarray, learning_rate: float, span: slice
    ) -> None:
        """Update the parameters in ``span`` in CPU-cache-sized slices, overwriting their gradient as scratch space."""
        gradient = gradient[span]
        state = self.state[:, span]
        slice_size = _PARALLEL_ADAM_SLICE_SIZE if self._helper else _ADAM_SLICE_SIZE
        # The moments are stored as exponentially decayed sums; these factors convert them to bias-corrected means.
        first_correction, second_correction = (
            (1 - decay) / (1 - decay**self.steps) for decay in ADAM_DECAYS
        )
        for start in range(0, len(gradient), slice_size):
            step = gradient[start : start + slice_size]
            params, first_moment, second_moment = state[:, start : start + slice_size]
            first_moment *= ADAM_DECAYS[0]
            first_moment += step
            second_moment *= ADAM_DECAYS[1]
            second_moment += np.square(step, out=step)
            np.sqrt(second_moment, out=step)
            step += ADAM_EPSILON / second_correction**0.5
            np.divide(first_moment, step, out=step)
            step *= learning_rate * first_correction / second_correction**0.5
            params -= step


def network_from_state(widths: Sequence[int], params: np.ndarray) -> Network:
    """Build a double-precision network from the first row of a learner's state."""
    return Network(_layer_views(widths, params.astype(np.float64)))


def _write_weight_gradients(
    trace: Sequence[_BackpropCache], gradients: Sequence[Layer]
) -> None:
    for cache, layer_grads in zip(trace, gradients):
        np.matmul(cache.blame.T, cache.signal, out=layer_grads.weights)


def _run_pending(pending: list[Callable[[], Any]]) -> None:
    while pending:
        pending.pop()()


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed array with cache-line-aligned rows, so that SIMD loads never span two cache lines."""
    *leading_dims, length = shape
    row_bytes = math.ceil(length * dtype.itemsize / _CACHE_LINE) * _CACHE_LINE
    size = math.prod(leading_dims) * row_bytes
    buffer = np.zeros(size + _CACHE_LINE, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE :][:size]
        .reshape(*leading_dims, row_bytes)
        .view(dtype)[..., :length]
    )


def _ozaki_split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each row into high- and low-order parts, following Ozaki et al. (2012).

    Each part holds small multiples of one power of two per row, so the dot product of two parts is exact in double
    precision regardless of summation order. Adding and subtracting a large number rounds to a multiple of that power.
    """
    bits = (53 - (matrix.shape[1] - 1).bit_length()) // 2
    high_offset = np.ldexp(
        1.5, np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1] + 52 - bits
    )
    low_offset = high_offset / 2**bits
    high = matrix + high_offset - high_offset
    return high, matrix - high + low_offset - low_offset


def _layer_shapes(widths: Sequence[int]) -> list[list[tuple[int, ...]]]:
    sizes = list(itertools.pairwise(widths))
    return [
        [
            (units, fan_in),
            (units,),
            *[(units if layer_idx < len(sizes) - 1 else 0,)] * 4,
        ]
        for layer_idx, (fan_in, units) in enumerate(sizes)
    ]


def _layer_views(widths: Sequence[int], values: np.ndarray) -> list[Layer]:
    layers, start = [], 0
    for shapes in _layer_shapes(widths):
        views = []
        for shape in shapes:
            views.append(values[start : start + int(np.prod(shape))].reshape(shape))
            start += views[-1].size
        layers.append(Layer(*views))
    return layers
