"""Distributed Platt scaling on held-out logits."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.logistic import NewtonSolver, logistic_sums
from smeltery.llm.training import run_solvers
from smeltery.llm.views import VIEWS

# For the initial estimate, logits are binned to a relative precision of about 1 / this value,
# and each bin is represented by its mean.
_LOGIT_QUANTIZATION_STEPS = 32


class HoldoutSet:
    """Materialized rows with a binary `label`, its label index `place`, and a logit per view."""

    def __init__(self, rows: DataFrame):
        bins = [
            F.round(F.asinh(view) * _LOGIT_QUANTIZATION_STEPS).alias(f"{view}_step")
            for view in VIEWS
        ]
        self._rows = rows.withColumn("rows", F.lit(1))
        self._pooled = (
            rows.groupBy("place", "label", *bins)
            .agg(
                F.count("*").alias("rows"), *(F.avg(view).alias(view) for view in VIEWS)
            )
            .toArrow()
        )

    def calibrate(self, specs: Sequence[tuple[int, np.ndarray]]) -> list[np.ndarray]:
        """Return the fitted slopes, followed by the intercept, for each calibration spec.

        A spec pairs a label index (`place`) with a matrix that maps the logits and a constant to
        input features. Regularization keeps the coefficients small when labels are scarce. The
        exact fit is warm-started from the binned rows, so it rarely needs more than one pass.
        """
        fits = []
        for place, mixing in specs:
            labels, counts = _columns(self._pooled, place, ["label", "rows"])
            num_negative = counts @ (1 - labels)
            num_positive = counts @ labels
            smoothed_targets = np.array(
                [1 / (num_negative + 2), (num_positive + 1) / (num_positive + 2)]
            )
            compute_sums = partial(
                _compute_calibration_sums, place, mixing, smoothed_targets
            )
            approx_solver = NewtonSolver(np.zeros(mixing.shape[1]), penalty=0.1)
            while not approx_solver.done:
                approx_solver.advance(compute_sums(self._pooled, approx_solver.weights))
            fits.append(
                (NewtonSolver(approx_solver.weights, penalty=0.1), compute_sums)
            )
        run_solvers(self._rows, fits)
        return [solver.weights for solver, _ in fits]


def _columns(
    rows: pa.Table | pa.RecordBatch, place: int, column_names: list[str]
) -> list[np.ndarray]:
    mask = rows["place"].to_numpy() == place
    return [rows[name].to_numpy()[mask] for name in column_names]


def _compute_calibration_sums(
    place: int,
    mixing: np.ndarray,
    targets: np.ndarray,
    rows: pa.Table | pa.RecordBatch,
    weights: np.ndarray,
) -> np.ndarray:
    labels, counts, *logits = _columns(rows, place, ["label", "rows", *VIEWS])
    features = np.column_stack([*logits, np.ones(len(labels))]) @ mixing
    return logistic_sums(features, targets[labels], weights, counts)
