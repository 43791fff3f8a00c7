"""Random forests for regression, grown like boosted trees on sums per node and bin.

A forest needs ten levels a tree whatever the number of rows. Tasks keep their rows
as small integers, one per column, and do not store which trees draw a row: its key
tells how often each tree does. So memory and time grow with the rows alone, and a
forest does not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrispark.operators.boosting import Adder, Block, BlockInTree, Layout, Tree, TreeModel, fit_trees, grow

#: Trees that grow side by side and share each exchange between tasks.
TREES_AT_ONCE = 4


@dataclass(frozen=True)
class ForestPreset:
    """Forest settings: trees, their depth, and the seed of their bootstrap samples."""
    trees: int
    depth: int
    seed: int


def _draws() -> np.ndarray:
    """How often a row is drawn, for each value of 16 random bits: Poisson with mean 1."""
    upto = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
    return np.searchsorted(upto, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(float)


def bootstrap_weights(keys: np.ndarray, tree: int, draws: np.ndarray) -> np.ndarray:
    """How often a tree draws each row, from hashed row keys."""
    mixed = keys.view(np.uint64) + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return draws.take((mixed >> np.uint64(48)).astype(np.int64))


def fit_forest(rows: DataFrame, key: str, target: str, numeric: Sequence[str], levels: dict[str, list[str]],
               preset: ForestPreset, n_rows: int) -> TreeModel:
    """The average of regression trees, each on a bootstrap sample of the ``n_rows`` rows.

    Every split considers all columns, and a leaf predicts the mean of its rows.
    Numeric columns and the target must not be null; rows of equal ``key`` are drawn together.
    """
    def train(layout: Layout, blocks: list, add: Adder) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        draws = _draws()

        def drawn(block: Block, values: np.ndarray, keys: np.ndarray, tree: int) -> BlockInTree:
            return BlockInTree(block, values, bootstrap_weights(keys, tree, draws))

        for first in range(0, preset.trees, TREES_AT_ONCE):
            trees = [Tree(layout, preset.depth, 0.0, [drawn(*block, number) for block in blocks])
                     for number in range(first, min(first + TREES_AT_ONCE, preset.trees))]
            grow(trees, add)
            for tree in trees:
                yield 0, np.concatenate(tree.cuts), tree.leaf_sum / np.maximum(tree.leaf_count, 1) / preset.trees

    keyed = rows.withColumn("_draw", F.xxhash64(F.lit(preset.seed), F.col(key)))
    return fit_trees(keyed, target, numeric, levels, ["random_forest"], train, n_rows, "_draw")[0]
