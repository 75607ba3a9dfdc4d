"""Incremental training of a weight table by subgradient descent on the hinge loss.

MLlib can neither report the loss after each step nor resume a learning rate schedule across batches.
Here each step is one join and one aggregation, so the weights stay distributed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tonemill.functions.sql import literal
from tonemill.operators.relational import (
    aggregate,
    fits_broadcast,
    coalesce_if_tiny,
    find_hot_keys,
    lookup_join,
    project,
)
from tonemill.operators.svm import PENALTY
from tonemill.storage import checkpoint, new_scratch_folder, write_table


@dataclass(frozen=True)
class StepSchedule:
    """Learning rate schedule: step t uses ``step_size / sqrt(t)``, with t starting at ``first_step``."""

    step_size: float
    penalty: float = PENALTY
    first_step: int = 1


@dataclass(frozen=True)
class DescentStep:
    """One step's result per feature: input ``weight``, updated weight (``moved``) and contribution to the mean ``loss``."""

    table: DataFrame

    def weights(self, column: str) -> DataFrame:
        """Return ``feature_index`` and ``weight`` from before ('weight') or after ('moved') the update."""
        return project(
            self.table.filter("feature_index IS NOT NULL"),
            "feature_index",
            weight=column,
        )

    def loss_and_norm(self) -> tuple[float, float]:
        """Return the mean hinge loss and L2 norm of the weights before the update."""
        return tuple(
            aggregate(
                coalesce_if_tiny(self.table),
                loss="sum(loss)",
                norm="sqrt(sum(weight * weight))",
            ).first()
        )


def run_gradient_descent(
    examples: DataFrame, initial_weights: DataFrame, schedule: StepSchedule
) -> Iterator[DescentStep]:
    """Yield descent steps indefinitely over materialized examples with ``example_id``, ``label`` and ``features``.

    Empty input yields nothing. Output alternates between two directories, so step t is readable until
    step t + 2 overwrites it. Close the iterator to unpersist the cached examples.
    """
    spark = examples.sparkSession
    last_indices = project(
        examples, "example_id", place="try_element_at(features.feature_index, -1)"
    )
    num_examples, num_features = aggregate(
        last_indices.union(initial_weights.selectExpr("NULL", "feature_index")),
        count="count(example_id)",
        width="max(place) + 1",
    ).first()
    if not num_examples:
        return
    zero_weights = project(
        spark.range(num_features or 1), feature_index="id", weight="0D"
    )
    weights = initial_checkpoint = checkpoint(
        aggregate(
            zero_weights.unionByName(initial_weights),
            ["feature_index"],
            weight="sum(weight)",
        )
    )

    # Cache the feature entries partitioned and sorted by example, so summing margins needs no further shuffle or sort.
    partitioned = examples.repartition("example_id").sortWithinPartitions("example_id")
    entries = project(
        partitioned.selectExpr(
            "example_id", "label", "posexplode_outer(features) AS (place, cell)"
        ),
        "example_id",
        "cell.feature_index",
        value="(2 * label - 1) * cell.feature_value",
        is_first="nvl(place, 0) = 0",
    ).persist()
    scratch_dir = new_scratch_folder(spark, "descent")
    step_number = schedule.first_step
    try:
        hot_keys = (
            None
            if fits_broadcast(initial_checkpoint)
            else find_hot_keys(entries, ["feature_index"])
        )
        while True:
            with_weights = lookup_join(
                entries,
                weights,
                ["feature_index"],
                no_larger_than=initial_checkpoint,
                hot=hot_keys,
            )
            margins = project(
                with_weights,
                "*",
                margin="nvl(sum(value * weight) OVER (PARTITION BY example_id), 0D)",
            )
            updates = project(
                margins.filter("margin < 1"),
                "feature_index",
                pull="value",
                loss="IF(is_first, 1 - margin, 0D)",
            )
            learning_rate = schedule.step_size / math.sqrt(step_number)
            decay_factor, update_scale = literal(
                1 - schedule.penalty * learning_rate
            ), literal(learning_rate / num_examples)
            updated_weights = aggregate(
                weights.unionByName(updates, allowMissingColumns=True),
                ["feature_index"],
                weight="sum(weight)",
                moved=f"sum(weight) * {decay_factor} + nvl(sum(pull), 0D) * {update_scale}",
                loss=f"nvl(sum(loss), 0D) / {num_examples}",
            )
            step = DescentStep(
                write_table(updated_weights, f"{scratch_dir}/{step_number % 2}")
            )
            yield step
            weights, step_number = step.weights("moved"), step_number + 1
    finally:
        entries.unpersist()
