"""Inference for the four sentiment classifiers: load weights from tables and score batches of features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from textpulse.ml.layers import Layer, MalformedModelError, load_layers
from textpulse.runtime import collect_bounded

LOGISTIC, SVC, PERCEPTRON, RANDOM_FOREST = CLASSIFIERS = (
    "logistic",
    "svc",
    "perceptron",
    "random_forest",
)
_ALIASES = {"svm": SVC, "forest": RANDOM_FOREST}

# Single-pass scoring uses up to 180 MB per Python worker at this limit. See deep_forest for larger forests.
MAX_FOREST_NODES = 4_000_000

_ROWS_PER_TRAVERSAL = 256


def classifier_name(name: str) -> str:
    """Resolve the aliases 'svm' and 'forest' to the names used in logs and reports, and reject unknown names."""
    if name not in (*CLASSIFIERS, *_ALIASES):
        raise ValueError(
            f"unknown classifier {name!r}; choose from {', '.join((*CLASSIFIERS, *_ALIASES))}"
        )
    return _ALIASES.get(name, name)


@dataclass(frozen=True)
class DenseClassifier:
    """A linear model, or a perceptron with sigmoid hidden layers. Its score is the margin of class 1."""

    layers: Sequence[Layer]
    cutoff: ClassVar[float] = 0.0

    @classmethod
    def from_table(
        cls, units_df: DataFrame, name: str, n_features: int
    ) -> DenseClassifier:
        """Load the named model and validate that it is a binary classifier with ``n_features`` inputs."""
        layers = load_layers(units_df, name)
        shape = [layer.n_units for layer in layers]
        has_valid_shape = shape[-1] == 2 if name == PERCEPTRON else shape == [1]
        if layers[0].n_inputs != n_features or not has_valid_shape:
            raise MalformedModelError(
                f"model {name!r} has layers {shape} over {layers[0].n_inputs} inputs, for {n_features} features"
            )
        return cls(layers)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the margin for each row of features."""
        *hidden_layers, output_layer = self.layers
        for layer in hidden_layers:
            # Compute the sigmoid via tanh to avoid overflow.
            features = 0.5 + 0.5 * np.tanh(0.5 * layer.apply(features))
        logits = output_layer.apply(features)
        return (
            logits[:, 0] if output_layer.n_units == 1 else logits[:, 1] - logits[:, 0]
        )


@dataclass(frozen=True)
class Forest:
    """A random forest stored as flat node arrays. Its score is the mean class 1 probability across trees.

    Leaves point to themselves as children, so all trees can be traversed together, one level at a time.
    """

    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    share: np.ndarray
    depth: int
    cutoff: ClassVar[float] = 0.5

    @classmethod
    def from_table(
        cls, nodes_df: DataFrame, n_features: int, n_trees: int | None = None
    ) -> Forest:
        """Load a forest and validate that its trees are complete and their count matches ``n_trees``, if given."""
        table = collect_bounded(nodes_df, MAX_FOREST_NODES, "the forest")
        return cls.from_arrow(
            table, n_features, np.arange(n_trees or len(table["tree_no"].unique()))
        )

    @classmethod
    def from_arrow(
        cls, table: pa.Table, n_features: int, tree_numbers: np.ndarray
    ) -> Forest:
        """Build a forest from a node table, which must contain exactly the trees in ``tree_numbers``, all complete."""
        if not table.num_rows or any(column.null_count for column in table.columns):
            raise MalformedModelError(
                "the forest is empty, or has nodes with missing values"
            )
        table = table.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        nodes = {name: table[name].to_numpy() for name in table.column_names}
        is_leaf = nodes["left_no"] < 0
        roots = np.flatnonzero(nodes["node_no"] == 0)
        if not np.array_equal(nodes["tree_no"][roots], tree_numbers):
            raise MalformedModelError("the forest lacks or repeats a tree")
        children = _resolve_child_indices(nodes, is_leaf)
        feature = np.where(is_leaf, 0, nodes["feature_no"]).astype(np.intp)
        if (
            feature.min() < 0
            or feature.max() >= n_features
            or not np.isfinite(nodes["threshold"]).all()
        ):
            raise MalformedModelError(
                f"the forest has a split that does not fit {n_features} features"
            )
        weight = nodes["n_negative"] + nodes["n_positive"]
        if (weight[is_leaf] <= 0).any():
            raise MalformedModelError("the forest has a leaf without weight")
        probs = nodes["n_positive"] / np.maximum(weight, 1)
        return cls(
            roots,
            children,
            feature,
            nodes["threshold"],
            probs,
            _compute_max_depth(roots, children, is_leaf),
        )

    def tree_shares(
        self, features: np.ndarray, depths: Sequence[int]
    ) -> Iterator[np.ndarray]:
        """Yield class 1 probabilities per row chunk, shaped (depths, rows, trees), truncating trees at each depth."""
        last_level = min(max(depths), self.depth)
        for chunk in np.split(
            features, range(_ROWS_PER_TRAVERSAL, len(features), _ROWS_PER_TRAVERSAL)
        ):
            row_offsets = np.arange(len(chunk))[:, None] * chunk.shape[1]
            levels = [np.broadcast_to(self.roots, (len(chunk), len(self.roots)))]
            for _ in range(last_level):
                node_idx = levels[-1]
                goes_right = chunk.take(
                    row_offsets + self.feature.take(node_idx)
                ) > self.threshold.take(node_idx)
                levels.append(self.children.take(2 * node_idx + goes_right))
            yield self.share.take([levels[min(depth, last_level)] for depth in depths])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the class 1 probability for each row of features."""
        return np.concatenate(
            [
                probs[0].mean(axis=1)
                for probs in self.tree_shares(features, [self.depth])
            ]
        )


Classifier = DenseClassifier | Forest


def _resolve_child_indices(
    nodes: dict[str, np.ndarray], is_leaf: np.ndarray
) -> np.ndarray:
    """Convert per-tree child node numbers to indices into the sorted node arrays."""
    prefix = nodes["tree_no"].astype(np.int64) << 32
    keys = prefix + nodes["node_no"]
    child_keys = np.stack(
        [
            np.where(is_leaf, keys, prefix + nodes[side])
            for side in ("left_no", "right_no")
        ],
        axis=1,
    )
    each_has_one_parent = np.array_equal(
        np.sort(child_keys[~is_leaf], axis=None), keys[nodes["node_no"] != 0]
    )
    if (np.diff(keys) == 0).any() or not each_has_one_parent:
        raise MalformedModelError("the forest lacks or repeats a node")
    return np.searchsorted(keys, child_keys)


def _compute_max_depth(
    roots: np.ndarray, children: np.ndarray, is_leaf: np.ndarray
) -> int:
    depth, internal_nodes = 0, roots[~is_leaf[roots]]
    while len(internal_nodes):
        next_level = children[internal_nodes].ravel()
        depth = depth + 1
        internal_nodes = next_level[~is_leaf[next_level]]
    return depth
