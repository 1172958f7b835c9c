"""Ridge and logistic regression on categorical features, one with unbounded cardinality.

Samples are partitioned into blocks by that feature, called the group. Given the shared effects (the
coefficients of all other features), a group's optimal effect depends only on its own samples and is
solved locally in the task that holds them. The solver therefore optimizes only the shared effects
and still reaches the optimum of the full model. Executors write group effects directly to storage.

Shared effects are broadcast on each iteration if they fit in one shard. Otherwise they also stay on
the executors, and the same optimization runs over their shards.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from triplake.models.lbfgs import (
    MAX_STEPS,
    LocalOptimizer,
    Objective,
    run_to_convergence,
)
from triplake.models.slices import ShardedOptimizer, tree_sum

# Reserved bucket IDs. A null feature maps to `ABSENT`, whose effect is fixed at zero.
_INTERCEPT, ABSENT = -2, -1
_CELLS_PER_BLOCK = 250_000
_EFFECTS_PER_SLICE = 100_000


@dataclass(frozen=True)
class _Block:
    """All samples for a set of groups. `shared` has a row of indices into `buckets` per feature."""

    groups: np.ndarray
    group_no: np.ndarray
    buckets: np.ndarray
    shared: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    penalty: float
    binary: bool

    def solve_groups(self, effects: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal group effects and per-sample margins, given the shared `effects`."""
        offset = effects[self.shared].sum(axis=0)
        group_effects = np.zeros(len(self.groups))
        for _ in range(MAX_STEPS):
            grad, hess = self._derivatives(offset + group_effects[self.group_no])
            step = (
                np.bincount(self.group_no, grad) + self.penalty * group_effects
            ) * self._give(hess)
            # One Newton step is exact for squared loss. Logistic loss can overshoot, so damp it.
            group_effects -= (
                np.sign(step) * np.log1p(abs(step)) if self.binary else step
            )
            if not self.binary or abs(step).max() < 1e-5:
                break
        return group_effects, offset + group_effects[self.group_no]

    def group_effects(self, effects: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return groups and their optimal effects, except `ABSENT`, which repeats across blocks."""
        is_present = self.groups != ABSENT
        return self.groups[is_present], self.solve_groups(effects)[0][is_present]

    def loss_and_gradient(self, effects: np.ndarray) -> np.ndarray:
        """Return the loss at the optimal group effects, followed by the shared-effect gradient."""
        group_effects, margin = self.solve_groups(effects)
        if self.binary:
            losses = np.logaddexp(0, margin) - self.label * margin
        else:
            losses = (margin - self.label) ** 2 / 2
        loss = (self.weight * losses).sum() + self.penalty * (
            group_effects**2
        ).sum() / 2
        grad, _ = self._derivatives(margin)
        return np.append(
            loss, sum(np.bincount(row, grad, len(effects)) for row in self.shared)
        )

    def curvature(self, effects: np.ndarray) -> np.ndarray:
        """Return the Hessian diagonal for the shared effects, with group effects profiled out."""
        _, hess = self._derivatives(self.solve_groups(effects)[1])
        size = len(effects)
        inv_hess = self._give(hess)
        diagonal = np.zeros(len(effects))
        for row in self.shared:
            pairs, pair_indices = np.unique(
                self.group_no * size + row, return_inverse=True
            )
            pair_hess = np.bincount(pair_indices, hess)
            diagonal += np.bincount(
                pairs % size, pair_hess - pair_hess**2 * inv_hess[pairs // size], size
            )
        return diagonal

    def _derivatives(self, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not self.binary:
            return self.weight * (margin - self.label), self.weight
        prob = (1 + np.tanh(margin / 2)) / 2
        return self.weight * (prob - self.label), self.weight * prob * (1 - prob)

    def _give(self, hess: np.ndarray) -> np.ndarray:
        """Return the inverse regularized curvature of each group effect, or zero for `ABSENT`."""
        return (self.groups != ABSENT) / (
            np.bincount(self.group_no, hess) + self.penalty
        )


def fit_effects(
    samples: DataFrame, penalty: float, binary: bool, output_dir: str
) -> float:
    """Minimize weighted loss plus `penalty / 2` times each squared effect; return the intercept.

    Each sample has a `label`, a `weight`, a `group` bucket and an array of `shared` buckets.
    Writes each `bucket` and its `effect` to new `shared` and `groups` tables in `output_dir`.
    """
    distinct_buckets = samples.select(explode("shared")).distinct()
    num_shards = math.ceil(distinct_buckets.count() / _EFFECTS_PER_SLICE)
    if num_shards > 1:
        return _fit_sharded(samples, num_shards, penalty, binary, output_dir)
    buckets = np.union1d([_INTERCEPT, ABSENT], distinct_buckets.toArrow()[0].to_numpy())
    return _fit_broadcast(samples, buckets, penalty, binary, output_dir)


def _fit_broadcast(
    samples: DataFrame,
    buckets: np.ndarray,
    penalty: float,
    binary: bool,
    output_dir: str,
) -> float:
    spark = samples.sparkSession
    blocks = _blocks(samples, buckets, penalty, binary).persist(
        StorageLevel.MEMORY_AND_DISK
    )

    def objective(effects: np.ndarray) -> tuple[float, np.ndarray]:
        totals = _sum_over_blocks(blocks, _Block.loss_and_gradient, effects)
        return (
            totals[0] + (penalties * effects**2).sum() / 2,
            totals[1:] + penalties * effects,
        )

    try:
        initial_effects = np.zeros(len(buckets))
        penalties, scale = _compute_penalty_and_scale(
            penalty,
            buckets,
            _sum_over_blocks(blocks, _Block.curvature, initial_effects),
        )
        fitted_effects = _minimise(objective, initial_effects, scale)
        shared_effects = spark.createDataFrame(
            pa.table({"bucket": buckets, "effect": fitted_effects})
        )
        shared_effects.coalesce(1).write.parquet(f"{output_dir}/shared")
        _save_effects(
            spark,
            blocks.map(lambda block: block.group_effects(fitted_effects)),
            f"{output_dir}/groups",
        )
    finally:
        blocks.unpersist()
    return float(fitted_effects[0])


def _fit_sharded(
    samples: DataFrame, num_shards: int, penalty: float, binary: bool, output_dir: str
) -> float:
    spark = samples.sparkSession
    blocks = _blocks(samples, np.array([_INTERCEPT, ABSENT]), penalty, binary)
    # Each shard receives messages from every block, so more blocks require smaller shards.
    num_shards = max(num_shards, blocks.getNumPartitions())
    with ShardedOptimizer(
        spark, blocks, num_shards, partial(_compute_penalty_and_scale, penalty)
    ) as optimizer:
        run_to_convergence(optimizer)
        _save_effects(spark, optimizer.effects(), f"{output_dir}/shared")
        group_effects = optimizer.blocks().map(lambda pair: _Block.group_effects(*pair))
        _save_effects(spark, group_effects, f"{output_dir}/groups")
    return (
        spark.read.parquet(f"{output_dir}/shared")
        .filter(f"bucket = {_INTERCEPT}")
        .first()
        .effect
    )


def _compute_penalty_and_scale(
    penalty: float, buckets: np.ndarray, curvature: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2 penalty and inverse regularized curvature of each shared effect."""
    penalties = penalty * (buckets != _INTERCEPT)
    return penalties, (buckets != ABSENT) / (curvature + penalties)


def _save_effects(spark: SparkSession, solved: RDD, location: str) -> None:
    """Write (buckets, effects) array pairs to Parquet, one row per bucket."""
    rows = solved.map(lambda arrays: [array.tolist() for array in arrays])
    effects = spark.createDataFrame(rows, "bucket array<long>, effect array<double>")
    effects.selectExpr("inline(arrays_zip(bucket, effect))").write.parquet(location)


def _blocks(
    samples: DataFrame, buckets: np.ndarray, penalty: float, binary: bool
) -> RDD:
    """Pack samples into blocks of arrays, sorted to be independent of the storage order.

    Each block indexes the given `buckets` plus any other shared buckets that its samples use.
    """

    def serialize_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            table = pa.Table.from_batches(batch_list)
            features = (
                table["shared"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(table), -1)
            )
            features = np.insert(features, 0, _INTERCEPT, axis=1)
            block_buckets = np.union1d(buckets, features)
            positions = np.searchsorted(block_buckets, features.T).astype(np.int32)
            groups, group_indices = np.unique(
                table["group"].to_numpy(), return_inverse=True
            )
            label = table["label"].to_numpy()
            weight = table["weight"].to_numpy()
            block = _Block(
                groups,
                group_indices,
                block_buckets,
                positions,
                label,
                weight,
                penalty,
                binary,
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    # Samples without a group need not be co-located, so spread them across partitions.
    partition_key = expr(f"if(group = {ABSENT}, xxhash64(shared), group)")
    return (
        samples.repartition(
            math.ceil(samples.count() / _CELLS_PER_BLOCK), partition_key
        )
        .sortWithinPartitions("group", "shared", "label", "weight")
        .mapInArrow(serialize_block, "block binary")
        .rdd.map(lambda row: pickle.loads(row.block))
    )


def _sum_over_blocks(
    blocks: RDD,
    block_fn: Callable[[_Block, np.ndarray], np.ndarray],
    effects: np.ndarray,
) -> np.ndarray:
    broadcast_effects = blocks.context.broadcast(effects)
    try:
        return tree_sum(
            blocks.map(lambda block: block_fn(block, broadcast_effects.value))
        )
    finally:
        broadcast_effects.destroy()


def _minimise(objective: Objective, point: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Run L-BFGS on a convex objective, with `scale` as the initial inverse Hessian diagonal."""
    optimizer = LocalOptimizer(objective, point, scale)
    run_to_convergence(optimizer)
    return optimizer.point
