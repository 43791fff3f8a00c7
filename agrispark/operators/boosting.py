"""Gradient-boosted regression trees, grown by one barrier stage.

A thousand rounds of six levels would be six thousand Spark jobs if each level
were one. Here all tasks run at once and keep their rows, as small integers, for
the whole training. Level by level they sum the residuals of every node and bin,
exchange these sums, and arrive at the same splits. What they exchange depends
on the columns and the depth, not on the number of rows. If an executor is lost,
Spark starts the stage again.

Sums are exchanged as small files in the shared checkpoint folder, which takes
milliseconds. Where Python cannot open that folder, they go through Spark's
barrier messages, which take a second each.

Several settings are trained side by side on the same rows, and share each exchange.
"""

from __future__ import annotations

import base64
import os
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrispark.session import work_dir

#: Bins of a numeric column; its splits lie between them.
NUMERIC_BINS = 64
#: Rows of one task. Adding up fewer rows than these takes less time than an exchange.
TASK_ROWS = 50_000
#: The same where sums go through barrier messages.
MESSAGE_TASK_ROWS = 4_000_000
#: Rows that are added up at a time, so that what they need stays in the processor's cache.
BLOCK_ROWS = 1 << 17
#: Rows that go down the trees at a time in prediction.
PREDICTED_ROWS = 1 << 16
#: Columns are counted together as long as their bins have no more combinations than these.
JOINT_BINS = 1_500
#: Nodes of a level up to which each has a bit for every row.
BIT_NODES = 32
#: Tests whose outcomes a block keeps, one bit for every row.
KEPT_TESTS = 1_024
#: Added to a node's row count in its prediction and in the gain of a split.
PENALTY = 1.0

#: Adds up arrays over all tasks.
Adder = Callable[[list[np.ndarray]], list[np.ndarray]]


@dataclass(frozen=True)
class BoostPreset:
    """Gradient boosting settings: rounds, tree depth and learning rate."""
    rounds: int
    depth: int
    rate: float

    @property
    def name(self) -> str:
        return f"rounds{self.rounds}_depth{self.depth}_rate{self.rate}"


@dataclass(frozen=True)
class Binning:
    """How column values become bins.

    A numeric column has ``edges``; a value above k of them is in bin k. A
    category has ``levels``; level k is bin k + 1, and bin 0 holds null and
    values not listed. A tree can set any level apart from all others but the
    first, which has no column of its own among drop-first indicators.
    """
    edges: dict[str, np.ndarray]
    levels: dict[str, list[str]]

    @property
    def sizes(self) -> np.ndarray:
        return np.array([*(len(e) + 1 for e in self.edges.values()), *(len(v) + 1 for v in self.levels.values())])

    @property
    def columns(self) -> list[str]:
        return [*self.edges, *self.levels]

    def apply(self, batch: pa.RecordBatch) -> np.ndarray:
        """The bin of each row in each column."""
        made = []
        for name, edges in self.edges.items():
            values = batch.column(name).cast(pa.float64()).to_numpy(zero_copy_only=False)
            made.append(np.searchsorted(edges, values))
        for name, levels in self.levels.items():
            found = pc.fill_null(pc.index_in(batch.column(name), pa.array(levels, pa.string())), -1)
            made.append(1 + found.to_numpy(zero_copy_only=False))
        return np.stack(made, axis=1).astype(np.min_scalar_type(self.sizes.max()))


def fit_binning(rows: DataFrame, numeric: Sequence[str], levels: dict[str, list[str]],
                bins: int = NUMERIC_BINS) -> Binning:
    """Bins of about equal numbers of rows for each numeric column."""
    shares = [i / bins for i in range(1, bins)]
    found = rows.select(*(F.percentile_approx(c, shares, 100 * bins).alias(c) for c in numeric)).first()
    return Binning({c: np.unique(np.array(found[c] or [], dtype=float)) for c in numeric}, dict(levels))


class Layout:
    """The bins of all columns in one row, which of them can be a cut, and what columns are counted together."""

    def __init__(self, binning: Binning) -> None:
        self.sizes, numeric = binning.sizes, len(binning.edges)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.column = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.opens = self.first[self.column]
        self.is_category = self.column >= numeric
        allowed = np.ones(len(self.column), bool)
        allowed[self.first[:numeric] + self.sizes[:numeric] - 1] = False
        baseline = self.first[numeric:]
        allowed[baseline] = False
        allowed[np.minimum(baseline + 1, len(allowed) - 1)] &= self.sizes[numeric:] < 2
        self.allowed = allowed
        self.groups: list[list[int]] = []
        for column in np.argsort(-self.sizes, kind="stable"):
            for group in self.groups:
                if self.sizes[[*group, column]].prod() <= JOINT_BINS:
                    group.append(column)
                    break
            else:
                self.groups.append([column])

    @cached_property
    def room(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Arrays to add up a block in; getting new ones each time would take longer than filling them."""
        return np.empty(BLOCK_ROWS, np.int64), np.empty(BLOCK_ROWS, np.int64), np.empty(BLOCK_ROWS)

    def tests(self, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The column that each node looks at, and for each node and bin of it whether rows go right.

        They do if above a numeric cut, or of the cut's category; without a cut, all go left.
        """
        column, bins = self.column[cuts], np.arange(self.sizes.max())
        cut = (cuts - self.first[column])[:, None]
        right = np.where(self.is_category[cuts][:, None], bins == cut, bins > cut) & (cuts >= 0)[:, None]
        return column, right.ravel()


class Tests:
    """Which rows pass each of some cuts, as bits. ``bins`` has a line per column."""

    def __init__(self, layout: Layout, bins: np.ndarray, cuts: np.ndarray) -> None:
        cuts = np.unique(cuts[cuts >= 0])
        self.line = np.zeros(len(layout.column) + 1, np.int64)
        self.line[cuts] = np.arange(1, len(cuts) + 1)
        self.bits = np.zeros((len(cuts) + 1, -(-bins.shape[1] // 8)), np.uint8)
        for line, cut in enumerate(cuts, 1):
            column = layout.column[cut]
            values, bin_ = bins[column], bins.dtype.type(cut - layout.first[column])
            self.bits[line] = np.packbits(values == bin_ if layout.is_category[cut] else values > bin_)

    def passed(self, cuts: np.ndarray) -> np.ndarray:
        """A line of bits per cut; no row passes where there is no cut."""
        return self.bits[self.line[cuts]]


class Block:
    """Some rows of a task: their bins by column, and by group of columns."""

    def __init__(self, layout: Layout, bins: np.ndarray) -> None:
        self.layout, self.bins = layout, np.ascontiguousarray(bins.T)
        cuts = np.flatnonzero(layout.allowed)
        self.tests = Tests(layout, self.bins, cuts) if len(cuts) <= KEPT_TESTS else None
        self.joint = []
        for group in layout.groups:
            joint = np.ravel_multi_index(tuple(self.bins[group].astype(np.int64)), layout.sizes[group])
            self.joint.append(joint.astype(np.min_scalar_type(layout.sizes[group].prod())))


class Descent:
    """Rows on their way down a tree, and the ``node`` that each drawn one has reached.

    While a level has few nodes, each of them has a bit for every row, and one
    operation moves many rows. Further down, every row looks up the test of its node.
    """

    def __init__(self, layout: Layout, bins: np.ndarray, tests: Tests | None, drawn: np.ndarray | None = None) -> None:
        self.layout, self.bins, self.tests, self.drawn = layout, bins, tests, drawn
        self.node = np.zeros(bins.shape[1], np.uint8)
        self.at = np.packbits(np.ones(len(self.node), bool) if drawn is None else drawn)[None]

    def step(self, cuts: np.ndarray, last: bool = False) -> None:
        """Move all rows below the cuts of their level. After the ``last`` step only ``node`` is needed."""
        if len(cuts) > BIT_NODES:
            self.at = None
            column, right = self.layout.tests(cuts)
            node = self.node.astype(np.int64)
            place = (column * len(node)).take(node)
            place += np.arange(len(node))
            test = node * (len(right) // len(column))
            test += self.bins.ravel().take(place)
            self.node = 2 * node + right.take(test)
            return
        right = (self.tests or Tests(self.layout, self.bins, cuts)).passed(cuts)
        right &= self.at
        self.node = self.node << 1
        self.node |= np.unpackbits(np.bitwise_or.reduce(right, axis=0), count=len(self.node))
        if not last:
            both = np.empty((len(cuts), 2, right.shape[1]), np.uint8)
            both[:, 1] = right
            np.bitwise_xor(self.at, right, out=both[:, 0])
            self.at = both.reshape(2 * len(cuts), -1)

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        """The drawn rows at the marked nodes."""
        if self.at is None:
            marked = nodes.take(self.node)
            return np.flatnonzero(marked if self.drawn is None else marked & self.drawn)
        found = np.bitwise_or.reduce(self.at[nodes[:len(self.at)]], axis=0)
        return np.flatnonzero(np.unpackbits(found, count=len(self.node)).view(bool))


class BlockInTree:
    """The rows of a block while a tree grows: the node and the weighted value of each.

    A row's weight and value are whole multiples of two powers of two, packed into one
    number, so that one sum gives both, exactly and in any order. Cuts that part the rows
    in the same way thus gain exactly the same, and the first of them is taken.
    """

    def __init__(self, block: Block, values: np.ndarray, weights: np.ndarray | None = None) -> None:
        self.block = block
        self.descent = Descent(block.layout, block.bins, block.tests, None if weights is None else weights > 0)
        total, size = (len(values), np.abs(values).sum()) if weights is None else (weights.sum(), weights @ np.abs(values))
        bits = 52 - int(total).bit_length()
        self.one = 2.0 ** bits
        self.unit = 2.0 ** (np.frexp(size)[1] - bits + 2)
        self.packed = values / self.unit
        np.rint(self.packed, out=self.packed)
        self.packed += self.one
        if weights is not None:
            self.packed *= weights

    def sums(self, small: np.ndarray) -> np.ndarray:
        """Weights and values by node and bin, for the smaller one of each two siblings."""
        layout, nodes = self.block.layout, len(small) // 2
        rows = self.descent.rows(small)
        every = len(rows) == len(self.packed)
        start, key, packed = (room[:len(rows)] for room in layout.room)
        packed = self.packed if every else self.packed.take(rows, mode="clip", out=packed)
        start[:] = self.descent.node if every else self.descent.node.take(rows, mode="clip")
        start >>= 1
        stride = max(layout.sizes[group].prod() for group in layout.groups)
        start *= stride
        found = np.empty((nodes, len(layout.column)))
        for group, joint in zip(layout.groups, self.block.joint):
            shape = layout.sizes[group]
            np.add(start, joint if every else joint.take(rows, mode="clip"), out=key)
            cells = np.bincount(key, packed, nodes * stride).reshape(nodes, stride)[:, :shape.prod()].reshape(nodes, *shape)
            for axis, column in enumerate(group, 1):
                others = tuple(a for a in range(1, len(group) + 1) if a != axis)
                first = layout.first[column]
                found[:, first:first + layout.sizes[column]] = cells.sum(axis=others)
        count = np.rint(found / self.one)
        return np.stack([count, (found - count * self.one) * self.unit])


class Tree:
    """One tree in growth over the blocks of a task. ``penalty`` is added to row counts."""

    def __init__(self, layout: Layout, depth: int, penalty: float, blocks: list[BlockInTree]) -> None:
        self.layout, self.depth, self.penalty, self.blocks = layout, depth, penalty, blocks
        self.cuts, self.whole, self.small = [], None, np.array([True, False])

    def leaves(self) -> Iterator[np.ndarray]:
        """Move all rows below the last cuts; the leaf of each row, by block."""
        for block in self.blocks:
            block.descent.step(self.cuts[-1], last=True)
            yield block.descent.node

    def sums(self) -> np.ndarray:
        """Rows and values of this task, by node and bin, for the smaller one of each two siblings."""
        total = np.zeros((2, len(self.small) // 2, len(self.layout.column)))
        for block in self.blocks:
            if self.cuts:
                block.descent.step(self.cuts[-1])
            total += block.sums(self.small)
        return total

    def _all_sums(self, sums: np.ndarray) -> np.ndarray:
        """The sums of every node; what the smaller sibling leaves of the parent is the other's."""
        if self.whole is not None:
            both = np.empty((2, 2 * sums.shape[1], sums.shape[2]))
            both[:, self.small], both[:, ~self.small] = sums, self.whole - sums
            sums = both
        self.whole = sums
        return sums

    def split(self, sums: np.ndarray) -> None:
        """Split every node where it gains most; where nothing gains, all rows go left."""
        count, value = self._all_sums(sums)
        layout, own, nodes = self.layout, slice(0, self.layout.sizes[0]), len(count)
        n, g = count[:, own].sum(axis=1)[:, None], value[:, own].sum(axis=1)[:, None]
        right = []
        for values, total in ((count, n), (value, g)):
            upto = np.cumsum(values, axis=1)
            before = np.where(layout.opens, upto[:, layout.opens - 1], 0)
            right.append(np.where(layout.is_category, values, total - (upto - before)))
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = (right[1] ** 2 / (right[0] + self.penalty) + (g - right[1]) ** 2 / (n - right[0] + self.penalty)
                    - g ** 2 / (n + self.penalty))
        gain[:, ~layout.allowed] = 0
        gain[(right[0] < 0.5) | (n - right[0] < 0.5)] = 0
        cut = gain.argmax(axis=1)
        picked = np.arange(nodes), cut
        some = gain[picked] > 1e-12 * np.maximum(1, g[:, 0] ** 2)
        self.cuts.append(np.where(some, cut, -1))
        n_right, g_right = np.where(some, right[0][picked], 0), np.where(some, right[1][picked], 0)
        self.leaf_count = np.stack([n[:, 0] - n_right, n_right], axis=1).ravel()
        self.leaf_sum = np.stack([g[:, 0] - g_right, g_right], axis=1).ravel()
        self.small = np.repeat(n[:, 0] > 2 * n_right, 2) ^ np.tile([True, False], nodes)


def grow(trees: Sequence[Tree], add: Adder) -> None:
    """Grow trees side by side to their depths."""
    for level in range(max(tree.depth for tree in trees)):
        growing = [tree for tree in trees if level < tree.depth]
        for tree, sums in zip(growing, add([tree.sums() for tree in growing])):
            tree.split(sums)


@dataclass
class TreeModel:
    """A fitted model: for each tree, its cuts level by level, and what its leaves add to the mean."""
    name: str
    binning: Binning
    mean: float
    cuts: list[np.ndarray] = field(default_factory=list)
    values: list[np.ndarray] = field(default_factory=list)

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        """What turns the bins of rows into predictions."""
        layout = Layout(self.binning)
        used = np.unique(np.concatenate([np.empty(0, np.int64), *self.cuts]))
        trees = [([cuts[(1 << level) - 1:(2 << level) - 1] for level in range(len(values).bit_length() - 1)], values)
                 for cuts, values in zip(self.cuts, self.values)]

        def predict(bins: np.ndarray) -> np.ndarray:
            total, bins = np.full(len(bins), self.mean), np.ascontiguousarray(bins.T)
            tests = Tests(layout, bins, used)
            for levels, values in trees:
                descent = Descent(layout, bins, tests)
                for level, cuts in enumerate(levels, 1):
                    descent.step(cuts, last=level == len(levels))
                total += values.take(descent.node, mode="clip")
            return total

        return predict


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PREDICTED_ROWS``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= PREDICTED_ROWS:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held.clear()
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def predict_trees(rows: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Append ``predictions``: one number per model, in their order.

    Categories that are null or were not there in training belong to no level.
    Numeric columns must not be null.
    """
    # Part of the function, as tasks could not read a broadcast of them without this package.
    models = list(models)
    schema = T.StructType([*rows.schema.fields, T.StructField("predictions", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictors = [(model.binning, model.predictor()) for model in models]
        for batch in _joined(batches):
            found = np.stack([predict(binning.apply(batch)) for binning, predict in predictors], axis=1)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(predictors))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, lists.cast(pa.list_(pa.float64()))], names=schema.names)

    return rows.mapInArrow(run, schema)


#: Grows trees from the blocks of a task, each with its values less their mean and its row keys.
#: Yields the number of the model, cuts and leaf values of each tree.
Trainer = Callable[[Layout, "list[tuple[Block, np.ndarray, np.ndarray]]", Adder],
                   "Iterator[tuple[int, np.ndarray, np.ndarray]]"]


def fit_trees(rows: DataFrame, target: str, numeric: Sequence[str], levels: dict[str, list[str]],
              names: Sequence[str], train: Trainer, n_rows: int, key: str | None = None) -> list[TreeModel]:
    """Models of these names from the trees that ``train`` grows, in one stage over all rows.

    The number of tasks grows with the rows up to what can run at once, since all of
    them have to. ``key`` is a long column that ``train`` may draw rows by.
    """
    binning = fit_binning(rows, numeric, levels)
    mean = rows.agg(F.avg(target)).first()[0] or 0.0
    folder = work_dir(rows.sparkSession, "tree-sums").removeprefix("file:")
    folder = folder if folder.startswith("/") else None
    tasks = max(1, min(-(-n_rows // (TASK_ROWS if folder else MESSAGE_TASK_ROWS)),
                       rows.sparkSession.sparkContext.defaultParallelism))
    keys = F.lit(0).cast("long") if key is None else F.col(key)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = Layout(binning)
        held = [(binning.apply(batch), batch.column(target).to_numpy(zero_copy_only=False).astype(float) - mean,
                 batch.column("row_key").to_numpy(zero_copy_only=False)) for batch in batches]
        blocks = []
        if held:
            bins, values, ids = map(np.concatenate, zip(*held))
            held.clear()
            for start in range(0, len(values), BLOCK_ROWS):
                part = slice(start, start + BLOCK_ROWS)
                blocks.append((Block(layout, bins[part]), values[part], ids[part]))
        context = BarrierTaskContext.get() if tasks > 1 else None
        add = (lambda sums: sums) if context is None else _SharedSums(context, folder) if folder else _by_message(context)
        for model, cuts, leaves in train(layout, blocks, add):
            if context is None or context.partitionId() == 0:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([model], pa.int32()), pa.array([cuts.astype(np.int32)], pa.list_(pa.int32())),
                     pa.array([leaves], pa.list_(pa.float64()))], names=["model", "cuts", "leaves"])

    # One task yields all trees, in the order in which they grew.
    trees = rows.select(*binning.columns, target, keys.alias("row_key")).repartition(tasks).mapInArrow(
        run, "model int, cuts array<int>, leaves array<double>", barrier=tasks > 1).collect()
    models = [TreeModel(name, binning, mean) for name in names]
    for tree in trees:
        models[tree.model].cuts.append(np.array(tree.cuts))
        models[tree.model].values.append(np.array(tree.leaves))
    return models


def fit_boosted_trees(rows: DataFrame, target: str, numeric: Sequence[str], levels: dict[str, list[str]],
                      presets: Sequence[BoostPreset], n_rows: int) -> list[TreeModel]:
    """Fit one model of squared error per preset to the ``n_rows`` rows.

    Every round splits each node where the squared error falls most, down to the
    preset's depth. Numeric columns and the target must not be null. Without rows,
    all models predict 0.
    """
    def train(layout: Layout, blocks: list, add: Adder) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        residuals = [[values.copy() for _, values, _ in blocks] for _ in presets]
        for number in range(max(preset.rounds for preset in presets)):
            active = [i for i, preset in enumerate(presets) if number < preset.rounds]
            trees = [Tree(layout, presets[i].depth, PENALTY,
                          [BlockInTree(block, rest) for (block, _, _), rest in zip(blocks, residuals[i])]) for i in active]
            grow(trees, add)
            for i, tree in zip(active, trees):
                leaves = presets[i].rate * tree.leaf_sum / (tree.leaf_count + PENALTY)
                for leaf, rest in zip(tree.leaves(), residuals[i]):
                    rest -= leaves.take(leaf, mode="clip")
                yield i, np.concatenate(tree.cuts), leaves

    return fit_trees(rows, target, numeric, levels, [preset.name for preset in presets], train, n_rows)


class _SharedSums:
    """Adds up arrays over all tasks, in the same order everywhere, through files in a shared folder."""

    def __init__(self, context: BarrierTaskContext, folder: str) -> None:
        self.task, self.tasks, self.number = context.partitionId(), len(context.getTaskInfos()), 0
        # A name of its own for each start of the stage.
        self.start = f"{folder}/{context.allGather(uuid.uuid4().hex)[0]}"

    def _path(self, number: int, task: int) -> str:
        return f"{self.start}-{number}-{task}"

    def _read(self, task: int) -> np.ndarray:
        while True:
            try:
                with open(self._path(self.number, task), "rb") as file:
                    return np.frombuffer(file.read())
            except FileNotFoundError:
                time.sleep(0.0005)

    def __call__(self, sums: list[np.ndarray]) -> list[np.ndarray]:
        own, path = np.concatenate([s.ravel() for s in sums]), self._path(self.number, self.task)
        with open(f"{path}.new", "wb") as file:
            file.write(own.tobytes())
        os.rename(f"{path}.new", path)
        total = np.zeros(len(own))
        for task in range(self.tasks):
            total += own if task == self.task else self._read(task)
        if self.number:  # Who has written these sums has read the ones before.
            os.remove(self._path(self.number - 1, self.task))
        self.number += 1
        return _parts(total, sums)


def _by_message(context: BarrierTaskContext) -> Adder:
    """Adds up arrays over all tasks, in the same order everywhere, through Spark's barrier messages."""
    def add(sums: list[np.ndarray]) -> list[np.ndarray]:
        own = np.concatenate([s.ravel() for s in sums]).astype(np.float32)
        total = np.zeros(len(own))
        for text in context.allGather(base64.b64encode(own.tobytes()).decode()):
            total += np.frombuffer(base64.b64decode(text), np.float32)
        return _parts(total, sums)

    return add


def _parts(total: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    return [part.reshape(s.shape) for part, s in zip(np.split(total, np.cumsum([s.size for s in like])[:-1]), like)]
