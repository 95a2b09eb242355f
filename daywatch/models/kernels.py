"""NumPy kernels that run inside Spark tasks on blocks of bounded size.

These functions depend only on NumPy and are pickled by value, so executors do not need the
package installed.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649
ADAM_DECAYS = (0.9, 0.999)
ADAM_EPSILON = 1e-7


def iter_blocks(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Group consecutive rows by the block ID in the last column and drop it, regardless of Arrow batch boundaries."""
    chunks = (
        chunk
        for rows in matrices
        for chunk in np.split(rows, np.flatnonzero(np.diff(rows[:, -1])) + 1)
    )
    for _, block_chunks in groupby(filter(len, chunks), lambda chunk: chunk[0, -1]):
        yield np.concatenate(list(block_chunks))[:, :-1]


def layer_views(
    parameters: np.ndarray, widths: Sequence[int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each layer's weight matrix and bias as views into the flat parameter vector."""
    views, offset = [], 0
    for fan_in, fan_out in pairwise(widths):
        layer = parameters[offset : offset + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        views.append((layer[:-1], layer[-1]))
        offset += layer.size
    return views


def _forward_pass(
    layers: list[tuple[np.ndarray, np.ndarray]], rows: np.ndarray
) -> list[np.ndarray]:
    activations = [rows]
    for weights, bias in layers[:-1]:
        activations.append(np.maximum(activations[-1] @ weights + bias, 0.0))
    weights, bias = layers[-1]
    return [*activations, activations[-1] @ weights + bias]


def total_reconstruction_error(
    parameters: np.ndarray, widths: Sequence[int], rows: np.ndarray
) -> float:
    """Return the sum of the per-row mean squared reconstruction errors."""
    return float(
        np.square(_forward_pass(layer_views(parameters, widths), rows)[-1] - rows).sum()
        / widths[-1]
    )


def run_adam_steps(
    state: np.ndarray,
    widths: Sequence[int],
    batches: Iterable[np.ndarray],
    learning_rate: float,
) -> None:
    """Take one Adam step per batch, in place. The rows of `state` are parameters, two moments and the step count."""
    parameters, first_moment, second_moment, steps = state
    gradient = np.empty_like(parameters)
    layers = layer_views(parameters, widths)
    layer_grads = layer_views(gradient, widths)
    beta1, beta2 = ADAM_DECAYS
    for batch in batches:
        *activations, output = _forward_pass(layers, batch)
        delta = (output - batch) * (2 / batch.size)
        for activation, (weights, _), (weight_grad, bias_grad) in zip(
            activations[::-1], layers[::-1], layer_grads[::-1]
        ):
            np.matmul(activation.T, delta, out=weight_grad)
            delta.sum(axis=0, out=bias_grad)
            delta = (delta @ weights.T) * (activation > 0)
        steps += 1
        first_moment += (1 - beta1) * (gradient - first_moment)
        second_moment += (1 - beta2) * (gradient * gradient - second_moment)
        step_size = (
            learning_rate * (1 - beta2 ** steps[0]) ** 0.5 / (1 - beta1 ** steps[0])
        )
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + ADAM_EPSILON)


def grow_tree(
    sample: np.ndarray, max_depth: int, rng: np.random.Generator
) -> list[dict]:
    """Return an isolation tree's nodes, root first, splitting randomly until a row is isolated or at `max_depth`."""
    nodes, queue = [], [(sample, 0)]
    for rows, depth in queue:
        nodes.append({"n_samples": len(rows)})
        if depth == max_depth or len(rows) == 1:
            continue
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if len(splittable_features):
            feature = int(splittable_features[rng.integers(len(splittable_features))])
            threshold = min(
                rng.uniform(low[feature], high[feature]),
                np.nextafter(high[feature], -np.inf),
            )
            left_mask = rows[:, feature] <= threshold
            left_id = len(queue)
            nodes[-1].update(
                feature=feature,
                threshold=float(threshold),
                left_child=left_id,
                right_child=left_id + 1,
            )
            queue += [(rows[left_mask], depth + 1), (rows[~left_mask], depth + 1)]
    return nodes


def expected_depth(num_samples: int) -> float:
    """Return the average number of splits needed to isolate one of `num_samples` rows."""
    if num_samples <= 2:
        return float(num_samples == 2)
    return (
        2 * (np.log(num_samples - 1) + EULER_GAMMA)
        - 2 * (num_samples - 1) / num_samples
    )


def tree_to_arrays(
    nodes: Sequence[dict],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Return a tree's feature, threshold, child and path length arrays, plus its depth. Leaves point to themselves."""
    features = np.zeros(len(nodes), np.intp)
    thresholds = np.zeros(len(nodes))
    path_lengths = np.zeros(len(nodes))
    children = np.repeat(np.arange(len(nodes)), 2)
    queue = [(0, 0)]
    for node_id, depth in queue:
        node = nodes[node_id]
        if "feature" in node:
            features[node_id], thresholds[node_id] = node["feature"], node["threshold"]
            children[2 * node_id : 2 * node_id + 2] = (
                node["left_child"],
                node["right_child"],
            )
            queue += [(node["left_child"], depth + 1), (node["right_child"], depth + 1)]
        else:
            path_lengths[node_id] = depth + expected_depth(node["n_samples"])
    return features, thresholds, children, path_lengths, queue[-1][1]


def mean_path_lengths(trees: Sequence[tuple], rows: np.ndarray) -> np.ndarray:
    """Return each row's mean path length across the trees, using a vectorized level-by-level traversal."""
    values = rows.ravel()
    row_offsets = np.arange(len(rows)) * rows.shape[1]
    total_lengths = np.zeros(len(rows))
    for features, thresholds, children, path_lengths, depth in trees:
        node_ids = np.zeros(len(rows), np.intp)
        for _ in range(depth):
            node_ids = children[
                2 * node_ids
                + (values[row_offsets + features[node_ids]] > thresholds[node_ids])
            ]
        total_lengths += path_lengths[node_ids]
    return total_lengths / len(trees)
