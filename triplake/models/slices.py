"""Distributed L-BFGS for shared effects that do not fit on one machine.

Effects are sharded by bucket, and each shard stays on an executor with its part of the gradient and
step history. One shuffle sends each block of samples the effects it uses, and another returns their
gradients. The driver collects only the loss and the dot products of those few dozen vectors, which
is enough to compute the next step as a linear combination of them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from operator import add
from pickle import dumps, loads
from typing import Any, Self

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from triplake.models.lbfgs import HISTORY_SIZE, compute_descent_direction
from triplake.sources.scratch import ScratchFolder

_REDUCE_FAN_IN = 64
_STEPS_PER_SAVE = 20


def tree_sum(arrays: RDD) -> np.ndarray:
    """Sum arrays of the same shape with a tree reduction that bounds the fan-in per machine."""
    depth = math.ceil(math.log(arrays.getNumPartitions() + 1, _REDUCE_FAN_IN))
    return arrays.treeReduce(add, depth)


@dataclass(frozen=True)
class _ParameterShard:
    """A shard of the shared effects. `places` maps each block ID to the positions it uses.

    The rows of `vectors` are the gradient, followed by each previous step and its gradient delta.
    They are preconditioned by `unit`, a per-effect scale that brings the curvature close to 1.
    """

    buckets: np.ndarray
    places: dict[int, np.ndarray]
    penalties: np.ndarray
    unit: np.ndarray
    effects: np.ndarray
    vectors: np.ndarray
    loss: float = 0.0

    @classmethod
    def at_zero(cls, curvatures: dict, penalty_and_scale_fn: Callable) -> Self:
        """Create a zero-initialized shard from the buckets and curvatures reported by blocks."""
        buckets = np.unique(
            np.concatenate([block_buckets for block_buckets, _ in curvatures.values()])
        )
        positions, curvature = {}, np.zeros(len(buckets))
        for block_id, (block_buckets, block_curvature) in curvatures.items():
            positions[block_id] = np.searchsorted(buckets, block_buckets).astype(
                np.int32
            )
            curvature[positions[block_id]] += block_curvature
        penalties, scale = penalty_and_scale_fn(buckets, curvature)
        zeros = np.zeros((1, len(buckets)))
        return cls(buckets, positions, penalties, np.sqrt(scale), zeros[0], zeros)

    def effects_by_block(self, weights: np.ndarray) -> dict[int, np.ndarray]:
        """Return the effects each block uses after the trial step defined by `weights`."""
        effects = self.effects + self.unit * (weights @ self.vectors)
        return {
            block_id: effects[positions] for block_id, positions in self.places.items()
        }

    def moved(
        self, weights: np.ndarray, history_rows: list[int], block_results: dict
    ) -> Self:
        """Return the shard after the step in `weights`, given partial losses and gradients."""
        step = weights @ self.vectors
        effects = self.effects + self.unit * step
        gradient = self.penalties * effects
        loss = gradient @ effects / 2
        for block_id, (partial_loss, partial_gradient) in block_results.items():
            gradient[self.places[block_id]] += partial_gradient
            loss += partial_loss
        gradient *= self.unit
        vectors = np.vstack(
            [gradient, self.vectors[history_rows], step, gradient - self.vectors[0]]
        )
        return replace(self, effects=effects, vectors=vectors, loss=loss)

    def loss_and_products(self) -> np.ndarray:
        return np.append(self.loss, self.vectors @ self.vectors.T)


class ShardedOptimizer:
    """Context manager that optimizes the shared effects of `blocks`, starting from zero.

    `penalty_and_scale_fn` maps buckets and their curvatures to penalties and inverse curvatures.
    """

    def __init__(
        self,
        spark: SparkSession,
        blocks: RDD,
        num_shards: int,
        penalty_and_scale_fn: Callable,
    ) -> None:
        keyed_blocks = blocks.mapPartitionsWithIndex(
            lambda index, partition: ((index, block) for block in partition)
        )
        self._blocks = keyed_blocks.partitionBy(blocks.getNumPartitions()).mapValues(
            lambda block: block
        )
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._spark = spark
        self._count = num_shards
        self._steps = 0
        self._saved = ScratchFolder(spark)

        def compute_curvatures(block: Any) -> dict:
            curvature = block.curvature(np.zeros(len(block.buckets)))
            return {
                shard_id: (block.buckets[pos], curvature[pos])
                for shard_id, pos in _group_positions_by_shard(
                    block, num_shards
                ).items()
            }

        self._slices = (
            _key_by_receiver(self._blocks.mapValues(compute_curvatures))
            .groupByKey(num_shards)
            .mapValues(
                lambda messages: _ParameterShard.at_zero(
                    dict(sorted(messages)), penalty_and_scale_fn
                )
            )
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self.loss = math.inf
        self._products = np.zeros((1, 1))
        self._remembered = []

    def __enter__(self) -> Self:
        self.advance(np.zeros(1), math.inf)
        return self

    def __exit__(self, *_: object) -> None:
        self._slices.unpersist()
        self._blocks.unpersist()
        self._saved.remove()

    def propose(self) -> tuple[np.ndarray, float]:
        basis = np.eye(len(self._products))
        history_rows = self._remembered
        history = list(zip(basis[history_rows[::2]], basis[history_rows[1::2]]))
        weights = compute_descent_direction(
            basis[0], history, dot=lambda u, v: u @ self._products @ v
        )
        return weights, self._products[0] @ weights

    def advance(self, step: np.ndarray, loss_limit: float) -> bool:
        num_shards = self._count
        history_rows = self._remembered

        def evaluate_block(block: Any, effects: np.ndarray) -> dict:
            result = block.loss_and_gradient(effects)
            positions = _group_positions_by_shard(block, num_shards)
            return {
                shard_id: (result[0] / len(positions), result[1:][pos])
                for shard_id, pos in positions.items()
            }

        block_results = self._blocks_after(step).mapValues(
            lambda pair: evaluate_block(*pair)
        )
        trial_shards = (
            _join_messages(self._slices, block_results)
            .mapValues(lambda pair: pair[0].moved(step, history_rows, pair[1]))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        totals = tree_sum(trial_shards.values().map(_ParameterShard.loss_and_products))
        if accepted := totals[0] <= loss_limit:
            self._replace_slices(trial_shards)
            size = math.isqrt(len(totals) - 1)
            self.loss, self._products = totals[0], totals[1:].reshape(size, size)
            step_rows = [
                row for row in range(1, size, 2) if self._products[row, row + 1] > 0
            ]
            self._remembered = [
                row + offset for row in step_rows[-HISTORY_SIZE:] for offset in (0, 1)
            ]
        else:
            trial_shards.unpersist()
        return accepted

    def effects(self) -> RDD:
        """Return a (buckets, effects) pair for each shard."""
        return self._slices.values().map(lambda shard: (shard.buckets, shard.effects))

    def blocks(self) -> RDD:
        """Return each block paired with the current effects of its buckets."""
        return self._blocks_after(np.zeros(len(self._products))).values()

    def _blocks_after(self, step: np.ndarray) -> RDD:
        num_shards = self._count

        def assemble_effects(
            block: Any, effects_by_shard: dict
        ) -> tuple[Any, np.ndarray]:
            effects = np.empty(len(block.buckets))
            for shard_id, positions in _group_positions_by_shard(
                block, num_shards
            ).items():
                effects[positions] = effects_by_shard[shard_id]
            return block, effects

        trial_effects = self._slices.mapValues(
            lambda shard: shard.effects_by_block(step)
        )
        return _join_messages(self._blocks, trial_effects).mapValues(
            lambda pair: assemble_effects(*pair)
        )

    def _replace_slices(self, shards: RDD) -> None:
        """Replace the current shards, checkpointing periodically to truncate their lineage."""
        self._slices.unpersist()
        self._slices, self._steps = shards, self._steps + 1
        if self._steps % _STEPS_PER_SAVE == 0:
            serialized = self._spark.createDataFrame(
                shards.mapValues(dumps), "no int, slice binary"
            )
            with self._saved:
                self._saved = ScratchFolder(self._spark)
                checkpointed = self._saved.keep(serialized).rdd.partitionBy(self._count)
            self._slices = checkpointed.mapValues(loads).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            shards.unpersist()


def _group_positions_by_shard(block: Any, num_shards: int) -> dict[int, np.ndarray]:
    """Map each shard ID to the ascending positions of the block's buckets that it owns."""
    shard_ids = block.buckets % num_shards
    order = np.argsort(shard_ids, kind="stable")
    unique_ids, starts = np.unique(shard_ids[order], return_index=True)
    return dict(zip(unique_ids.tolist(), np.split(order, starts[1:])))


def _key_by_receiver(by_sender: RDD) -> RDD:
    """Flatten each (sender, values by receiver) pair into (receiver, (sender, value)) pairs."""
    return by_sender.flatMap(
        lambda pair: (
            (receiver_id, (pair[0], value)) for receiver_id, value in pair[1].items()
        )
    )


def _join_messages(receivers: RDD, by_sender: RDD) -> RDD:
    """Join each receiver with its messages, sorted by sender. Only the messages are shuffled."""

    def join_partition(
        rows: Iterator[tuple[int, Any]],
    ) -> Iterator[tuple[int, tuple[Any, dict]]]:
        receivers_by_key, messages_by_key = {}, {}
        for key, row in rows:
            if isinstance(row, tuple):
                messages_by_key.setdefault(key, []).append(row)
            else:
                receivers_by_key[key] = row
        return (
            (key, (receiver, dict(sorted(messages_by_key[key]))))
            for key, receiver in receivers_by_key.items()
        )

    # A union of co-partitioned RDDs preserves partitioning. A join would pickle them again.
    messages = _key_by_receiver(by_sender).partitionBy(receivers.getNumPartitions())
    return receivers.union(messages).mapPartitions(
        join_partition, preservesPartitioning=True
    )
