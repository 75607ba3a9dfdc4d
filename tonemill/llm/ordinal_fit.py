"""Distributed training of a cumulative-link model, without collecting the examples to the driver.

The examples are hash-partitioned into partitions of bounded size. Each partition is first fitted independently,
and the mean of those fits initialises the model. Tasks then sum the log loss and its gradient over their partitions.

The L1 penalty keeps most weights at 0, so the full gradient is aggregated in Spark and only the *working set*
is collected: the nonzero weights, and those whose gradient exceeds the penalty in magnitude. The driver
updates these with OWL-QN, the orthant-wise quasi-Newton method (Andrew and Gao, "Scalable training of
L1-regularized log-linear models", 2007), and then reselects the working set from all features.

Partitions are derived from example ids and summed in fixed point, so the fit is independent of Spark's partitioning.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tonemill.functions.sql import literal, literals
from tonemill.llm.arrays import counts_to_offsets, find, segment_sums
from tonemill.llm.corpus import Columns, map_batches
from tonemill.llm.shards import create_shard_store
from tonemill.llm.text_features import SLOT_BITS
from tonemill.operators.relational import aggregate, project, in_memory_bytes
from tonemill.settings import MEBIBYTE

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_PART_BYTES = 6 * MEBIBYTE
# Each task returns one value per working-set slot, so capping the task count bounds the data collected per pass.
_MAX_TASKS = 8
# The threshold parameters, followed by the loss, are indexed after the feature slots.
_FIRST_THRESHOLD_SLOT = 1 << SLOT_BITS
_UNIT, _LARGEST = 2.0**-20, 2.0**30
_LBFGS_HISTORY_SIZE = 10
_PATIENCE = 5


class FitResult(NamedTuple):
    """The sorted ``thresholds``, and the sorted ``slots`` that have nonzero ``weights``."""

    thresholds: np.ndarray
    slots: np.ndarray
    weights: np.ndarray


def fit_cumulative_link(
    examples: DataFrame,
    grades: np.ndarray,
    penalty: float,
    tolerance: float,
    max_passes: int,
) -> FitResult:
    """Fit materialized examples with ``rated_id``, a ``grade`` from the sorted ``grades``, and packed 32-bit ``slots``.

    Minimises the total log loss plus ``penalty`` times the L1 norm of the weights. A working set converges when
    the relative improvement over five steps is below ``tolerance``. The fit converges when the relative
    improvement from optimising an entire working set is below it.
    """
    partitions, num_passes = _PartitionedExamples(examples, grades), 0

    def solve(
        objective: Objective,
        slots: np.ndarray,
        example_counts: np.ndarray,
        initial: np.ndarray,
        pass_limit: int,
    ) -> tuple:
        return minimise(
            objective,
            initial,
            penalty * (slots < _FIRST_THRESHOLD_SLOT),
            (example_counts + 1) ** -0.5,
            tolerance,
            pass_limit,
        )

    def fit_partition(partition: _ExamplePartition) -> np.ndarray:
        return solve(
            partition.objective,
            partition.slots,
            partition.holders(),
            np.zeros(len(partition.slots)),
            max_passes,
        )[0]

    def objective(
        slots: np.ndarray, parameters: np.ndarray
    ) -> tuple[float, np.ndarray]:
        nonlocal num_passes
        num_passes += 1
        totals = partitions.add_up(
            partial(_ExamplePartition.slopes, slots=slots, parameters=parameters)
        )
        return totals[-1], totals[:-1]

    slots, _, parameter_sums = partitions.select(fit_partition, beyond=0)
    parameters, has_improved = parameter_sums / partitions.count, True
    while has_improved and num_passes < max_passes:
        working_set, example_counts, _ = partitions.select(
            partial(_ExamplePartition.urges, slots=slots, parameters=parameters),
            beyond=penalty,
        )
        initial, slots = (
            _lookup_slot_values(working_set, slots, parameters),
            working_set,
        )
        parameters, has_improved = solve(
            partial(objective, slots),
            slots,
            example_counts,
            initial,
            max_passes - num_passes,
        )
    weights, threshold_params = np.split(parameters, [1 - len(grades)])
    return FitResult(
        _decode_thresholds(threshold_params),
        slots[np.flatnonzero(weights)],
        weights[weights != 0],
    )


def minimise(
    objective: Objective,
    point: np.ndarray,
    penalties: np.ndarray,
    scales: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, bool]:
    """Minimise a smooth objective plus L1 penalties with OWL-QN; ``scales`` estimates the inverse Hessian diagonal.

    Returns the best point, and whether its relative improvement over the initial point exceeds ``tolerance``.
    """
    loss, gradient = objective(point)
    costs = [loss + np.sum(penalties * np.abs(point))]
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    direction = None
    for _ in range(max_passes - 1):
        if direction is None:
            # A parameter at 0 stays there unless the magnitude of its gradient exceeds its penalty.
            pseudo_gradient = gradient + np.where(
                point,
                np.sign(point) * penalties,
                -np.clip(gradient, -penalties, penalties),
            )
            orthant = np.sign(np.where(point, point, -pseudo_gradient))
            direction = -_lbfgs_direction(pseudo_gradient, scales, history)
        trial = point + direction
        trial[np.sign(trial) != orthant] = 0
        loss, trial_gradient = objective(trial)
        cost = loss + np.sum(penalties * np.abs(trial))
        changed = np.flatnonzero(trial != point)
        step = trial[changed] - point[changed]
        grad_delta = trial_gradient[changed] - gradient[changed]
        if (
            not cost
            <= costs[-1]
            + 1e-4 * min(np.sum(pseudo_gradient[changed] * step), 0)
            + _UNIT
        ):
            direction /= 4
            continue
        if np.sum(step * grad_delta) > 0:
            history.append((changed, step, grad_delta))
        point = trial
        gradient = trial_gradient
        direction = None
        costs.append(cost)
        if len(costs) > _PATIENCE and costs[-1 - _PATIENCE] - cost <= tolerance * cost:
            break
    return point, costs[0] - costs[-1] > tolerance * costs[-1]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _lbfgs_direction(
    gradient: np.ndarray, scales: np.ndarray, history: deque
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return scales * gradient / max(math.sqrt(np.sum(scales * gradient**2)), 1)
    result, alphas = gradient.copy(), []
    for changed, step, grad_delta in reversed(history):
        alphas.append(np.sum(step * result[changed]) / np.sum(step * grad_delta))
        result[changed] -= alphas[-1] * grad_delta
    changed, step, grad_delta = history[-1]
    result *= (
        scales
        * (np.sum(step * grad_delta) / np.sum(scales[changed] * grad_delta**2))
        * (gradient != 0)
    )
    for changed, step, grad_delta in history:
        result[changed] += (
            alphas.pop()
            - np.sum(grad_delta * result[changed]) / np.sum(step * grad_delta)
        ) * step
    return result


def _decode_thresholds(parameters: np.ndarray) -> np.ndarray:
    """Decode an unconstrained first threshold followed by log gaps, which keeps the thresholds ordered."""
    return np.cumsum(np.append(parameters[0], np.exp(np.clip(parameters[1:], -20, 20))))


def _lookup_slot_values(
    wanted: np.ndarray, slots: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return np.append(values, 0)[find(slots, wanted)]


def _to_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.rint(np.clip(values, -_LARGEST, _LARGEST) / _UNIT).astype(np.int64)


class _ExamplePartition:
    """One partition of examples. ``slots`` holds its sorted feature slots, followed by the threshold slots."""

    def __init__(self, examples: pa.Table, grades: np.ndarray):
        examples = examples.sort_by("rated_id")
        packed = examples["slots"].to_numpy()
        unique_slots, features = np.unique(
            np.frombuffer(b"".join(packed), np.int32), return_inverse=True
        )
        self.slots = np.append(
            unique_slots, _FIRST_THRESHOLD_SLOT + np.arange(len(grades) - 1)
        )
        self._width = len(unique_slots)
        self._features = features.astype(np.int32)
        self._bounds = counts_to_offsets([len(row) // 4 for row in packed])
        self._levels = np.searchsorted(grades, examples["grade"].to_numpy())

    def holders(self) -> np.ndarray:
        """Count the examples that contribute to each slot."""
        counts = np.bincount(self._features, minlength=len(self.slots))
        counts[self._width :] = len(self._levels)
        return counts

    def objective(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the total log loss and its gradient, given one parameter per slot."""
        levels = self._levels
        thresholds = _decode_thresholds(parameters[self._width :])
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = segment_sums(parameters.take(self._features), self._bounds, np.float64)

        # A level's probability is sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap)).
        lower_margin = scores - cutpoints[levels]
        upper_margin = cutpoints[levels + 1] - scores
        gap = np.diff(cutpoints)[levels]
        loss = np.sum(
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(-np.expm1(-gap))
        )
        lower_term = sigmoid(-lower_margin)
        upper_term = sigmoid(-upper_margin)
        gap_term = np.exp(-gap) / -np.expm1(-gap)
        lower_sums, upper_sums = (
            np.bincount(levels, term + gap_term, len(cutpoints) - 1)
            for term in (lower_term, upper_term)
        )
        threshold_gradient = lower_sums[1:] - upper_sums[:-1]

        gradient = np.zeros(len(parameters))
        np.add.at(
            gradient,
            self._features,
            np.repeat(upper_term - lower_term, np.diff(self._bounds)),
        )
        gradient[self._width :] = np.cumsum(threshold_gradient[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        return loss, gradient

    def slopes(self, slots: np.ndarray, parameters: np.ndarray) -> np.ndarray:
        """Return the gradient at ``slots`` with the loss appended, treating all other weights as 0."""
        loss, gradient = self.objective(
            _lookup_slot_values(self.slots, slots, parameters)
        )
        return np.append(_lookup_slot_values(slots, self.slots, gradient), loss)

    def urges(self, slots: np.ndarray, parameters: np.ndarray) -> np.ndarray:
        """Score this partition's slots for the working set: the gradient where the weight is 0, otherwise infinity."""
        local_params = _lookup_slot_values(self.slots, slots, parameters)
        return np.where(local_params, np.inf, self.objective(local_params)[1])


class _PartitionedExamples:
    """The training set, stored as ``count`` partitions in shared storage."""

    def __init__(self, examples: DataFrame, grades: np.ndarray):
        spark = examples.sparkSession
        self._shelf = store = create_shard_store(spark)
        partition_expr = f"pmod(xxhash64(rated_id), {math.ceil(in_memory_bytes(examples) / _PART_BYTES)})"
        grouped = project(examples, "*", part=partition_expr).groupBy("part")
        shards = grouped.applyInArrow(
            lambda group: pa.table(
                {"name": [store.put(_ExamplePartition(group, grades))]}
            ),
            "name STRING",
        )
        shard_names = [row.name for row in shards.collect()]
        self.count = len(shard_names)
        shard_ids = spark.range(self.count, numPartitions=min(self.count, _MAX_TASKS))
        self._names = project(shard_ids, name=f"array({literals(shard_names)})[id]")

    def add_up(self, function: Callable[[_ExamplePartition], np.ndarray]) -> np.ndarray:
        """Apply ``function`` to each partition and sum the resulting vectors, which must have equal length."""

        def sum_partitions(
            partitions: Iterator[_ExamplePartition],
        ) -> Iterator[Columns]:
            yield {
                "units": [
                    sum(
                        _to_fixed_point(function(partition)) for partition in partitions
                    ).tobytes()
                ]
            }

        return (
            sum(
                np.frombuffer(row.units, np.int64)
                for row in self._map(sum_partitions, "units BINARY").collect()
            )
            * _UNIT
        )

    def select(
        self, function: Callable[[_ExamplePartition], np.ndarray], beyond: float
    ) -> tuple[np.ndarray, ...]:
        """Sum per-slot values across partitions, and return the sorted slots, their example counts and their sums.

        Only threshold slots, and slots whose absolute sum exceeds ``beyond``, are collected.
        """

        def emit_slot_values(
            partitions: Iterator[_ExamplePartition],
        ) -> Iterator[Columns]:
            for partition in partitions:
                yield {
                    "slot": partition.slots,
                    "holders": partition.holders(),
                    "units": _to_fixed_point(function(partition)),
                }

        values = self._map(
            emit_slot_values, "slot BIGINT, holders BIGINT, units BIGINT"
        )
        totals = aggregate(
            values,
            ["slot"],
            holders="sum(holders)",
            total=f"sum(units) * {literal(_UNIT)}",
        )
        selected = totals.filter(
            f"slot >= {_FIRST_THRESHOLD_SLOT} OR abs(total) > {literal(float(beyond))}"
        )
        return tuple(
            column.to_numpy() for column in selected.toArrow().sort_by("slot").columns
        )

    def _map(
        self,
        function: Callable[[Iterator[_ExamplePartition]], Iterator[Columns]],
        schema: str,
    ) -> DataFrame:
        store = self._shelf

        def load_and_apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return function(
                store.get(name)
                for batch in batches
                for name in batch["name"].to_pylist()
            )

        return map_batches(self._names, load_and_apply, schema, "name")
