"""Dense layers and their serialization to a table with one row per unit."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.ml import ragged
from textpulse.runtime import collect_bounded
from textpulse.sources.tables import SCHEMAS

MAX_UNITS = 20_000


class MalformedModelError(ValueError):
    """Raised when a saved model is incomplete or inconsistent."""


class Layer(NamedTuple):
    """A dense layer with an (inputs, units) weight matrix and one bias per unit."""

    weights: np.ndarray
    bias: np.ndarray

    @property
    def n_inputs(self) -> int:
        """The input dimension of the layer."""
        return self.weights.shape[0]

    @property
    def n_units(self) -> int:
        """The output dimension of the layer."""
        return self.weights.shape[1]

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        """Compute the pre-activation outputs for each input row.

        Rows are multiplied independently using a stacked matmul. In a single matrix product, floating-point
        rounding can depend on a row's position in the batch, giving identical posts different scores.
        """
        return np.matmul(inputs[:, None, :], self.weights)[:, 0] + self.bias


def flatten(layers: Sequence[Layer]) -> np.ndarray:
    """Flatten layers into one vector in ``pyspark.ml`` order: each layer's row-major weights, then its biases."""
    return np.concatenate([params.ravel() for layer in layers for params in layer])


def unflatten_layers(flat_params: np.ndarray, sizes: Sequence[int]) -> list[Layer]:
    """Build layers as views of a flat vector. ``sizes`` lists the input dimension, then each layer's unit count."""
    layers = []
    for n_inputs, n_units in itertools.pairwise(sizes):
        weights, bias, flat_params = np.split(
            flat_params, [n_inputs * n_units, (n_inputs + 1) * n_units]
        )
        layers.append(Layer(weights.reshape(n_inputs, n_units), bias))
    return layers


def load_layers(units_df: DataFrame, model: str) -> list[Layer]:
    """Load a model's layers and validate that every unit appears exactly once with one finite weight per input."""
    units = collect_bounded(
        units_df.filter(F.col("model") == model), MAX_UNITS, f"model {model!r}"
    )
    layer_numbers = set(units["layer_no"].to_pylist())
    if not layer_numbers or layer_numbers != set(range(1, len(layer_numbers) + 1)):
        raise MalformedModelError(f"model {model!r} is missing, or lacks a layer")
    layers: list[Layer] = []
    for layer_no in sorted(layer_numbers):
        rows = units.filter(pc.field("layer_no") == layer_no).sort_by("unit_no")
        if rows["unit_no"].to_pylist() != list(range(rows.num_rows)):
            raise MalformedModelError(
                f"layer {layer_no} of model {model!r} lacks or repeats a unit"
            )
        weight_counts = pc.list_value_length(rows["weights"]).to_pylist()
        n_inputs = layers[-1].n_units if layers else weight_counts[0]
        if not n_inputs or set(weight_counts) != {n_inputs}:
            raise MalformedModelError(
                f"layer {layer_no} of model {model!r} does not have one weight per input"
            )
        layer = Layer(
            ragged.to_matrix(rows["weights"], n_inputs).T.copy(),
            rows["bias"].to_numpy(),
        )
        if not (np.isfinite(layer.weights).all() and np.isfinite(layer.bias).all()):
            raise MalformedModelError(
                f"layer {layer_no} of model {model!r} holds a number that is not finite"
            )
        layers.append(layer)
    return layers


def layers_to_table(
    spark: SparkSession, model: str, layers: Sequence[Layer]
) -> DataFrame:
    """Serialize layers to the table format read by :func:`load_layers`."""
    layer_tables = [
        pa.table(
            {
                "model": [model] * layer.n_units,
                "layer_no": np.full(layer.n_units, layer_no, np.int32),
                "unit_no": np.arange(layer.n_units, dtype=np.int32),
                "bias": layer.bias.astype(np.float64),
                "weights": ragged.from_matrix(layer.weights.T.astype(np.float64)),
            }
        )
        for layer_no, layer in enumerate(layers, start=1)
    ]
    return spark.createDataFrame(
        pa.concat_tables(layer_tables), SCHEMAS["saved_layers"]
    ).coalesce(1)
