"""Random forests of regression trees, grown from histograms.

Rows are coded once: a number by its place among cuts, a category by its level.
A forest then grows all trees by one level at a time. Each task counts its rows by
node and code, the counts are added up per group of nodes, and every node takes the
split that lowers the squared error most. Only the chosen splits reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

BLOCK = 1 << 16  # coded rows kept together
CHUNK = 15_000  # rows that go through a tree together, few enough for a processor's cache
ROWS_A_TASK = 4_000_000
NODES_A_GROUP = 64  # nodes whose counts are added up together
TOP = 6  # upper levels of a tree that a row passes in one step
STEP = 4  # the same for the levels below
JOINT = 640  # columns are read together while they have no more codes than this between them

# How often a row is drawn, for each random number of 16 bits (Poisson, mean 1).
CHANCES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)])
TIMES = np.searchsorted(np.round(CHANCES * (1 << 16)), np.arange(1 << 16), side="right").astype(np.uint8)

CODED = "block long, codes binary, labels binary"
COUNTED = "tree int, part int, counts binary"
SPLIT = "tree int, node int, split int, gain double, left double, right double"


@dataclass
class Splits:
    """Every split that a node can make; a row goes right if its code in ``column``
    is one of the ``width`` codes from ``low`` on.

    There is one entry per code of every column. Those that part nothing (after the last
    cut, or the code of unlisted levels) have feature -1. So has the last entry, by
    which no row goes right: it stands for leaves.
    """

    column: np.ndarray
    low: np.ndarray
    width: np.ndarray
    feature: np.ndarray
    sizes: list[int]  # codes per column
    numbers: int  # how many columns, the first ones, are numbers

    @classmethod
    def of(cls, cuts: Sequence[int], levels: Sequence[int]) -> Splits:
        """For numbers with so many cuts each, then categories with so many listed levels."""
        entries, feature = [], len(cuts)
        for column, n in enumerate(cuts):
            entries += [(column, t + 1, n - t, column if t < n else -1) for t in range(n + 1)]
        for column, n in enumerate(levels, len(cuts)):
            entries += [(column, code, 1, feature + code - 1 if code else -1) for code in range(n + 1)]
            feature += n
        column, low, width, of = zip(*entries, (0, 0, 0, -1), strict=True)
        sizes = [n + 1 for n in (*cuts, *levels)]
        small = np.min_scalar_type(max(sizes))
        return cls(np.array(column), np.array(low, small), np.array(width, small), np.array(of), sizes, len(cuts))

    def codes(self, columns: Sequence[np.ndarray], cuts: Sequence[np.ndarray]) -> np.ndarray:
        """A row of codes per column: numbers by the cuts below them, then categories as they are."""
        coded = [np.searchsorted(at, x) for x, at in zip(columns, cuts, strict=False)]
        return np.stack([*coded, *columns[len(cuts) :]]).astype(self.low.dtype)


@dataclass
class Trees:
    """Trees as arrays with a row per tree; the children of node i are 2i + 1 and 2i + 2.

    ``split`` is an entry of ``Splits``, -1 at leaves. Nodes below a leaf have its value.
    """

    split: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    def cut(self, depth: int) -> Trees:
        """The trees as they were when they had grown to ``depth``."""
        inner, every = 2**depth - 1, 2 ** (depth + 1) - 1
        return Trees(self.split[:, :inner], self.gain[:, :inner], self.value[:, :every])

    def paths(self, splits: Splits) -> list[Paths]:
        """How rows go through each tree, for ``predict``."""
        return [Paths.of(split, splits, _groups(splits.sizes), (self.split.shape[1] + 1).bit_length() - 1) for split in self.split]

    def predict(self, codes: np.ndarray, splits: Splits, paths: list[Paths] | None = None) -> np.ndarray:
        """Mean of the trees' values for each column of ``codes``, which stands for a row.

        Who predicts often can work out ``paths`` once.
        """
        paths, joint = paths or self.paths(splits), _joint(codes, splits.sizes, _groups(splits.sizes))
        total = np.zeros(codes.shape[1])
        for start in range(0, len(total), CHUNK):
            here = slice(start, start + CHUNK)
            own = [column.astype(np.intp) for column in joint[here].T]
            for path, value in zip(paths, self.value, strict=True):
                total[here] += value[value.size // 2 :].take(path.nodes(own), mode="wrap")
        return total / len(self.split)

    def importances(self, splits: Splits, features: int) -> np.ndarray:
        """Share of each feature in the error that splits removed, every tree counting the same."""
        shares = np.zeros(features)
        for split, gain in zip(self.split, self.gain, strict=True):
            found = np.bincount(splits.feature[split[split >= 0]], gain[split >= 0], features)
            shares += found / (found.sum() or 1.0)
        return shares / (shares.sum() or 1.0)


def _groups(sizes: Sequence[int], most: int = JOINT) -> list[slice]:
    """Neighbouring columns to read together, which have at most so many codes between them."""
    groups, first = [], 0
    for column in range(1, len(sizes) + 1):
        if column == len(sizes) or math.prod(sizes[first : column + 1]) > most:
            groups.append(slice(first, column))
            first = column
    return groups


def _joint(codes: np.ndarray, sizes: Sequence[int], groups: Sequence[slice]) -> np.ndarray:
    """For each row a code per group of columns. Every group has codes of its own."""
    first = np.cumsum([0, *(math.prod(sizes[group]) for group in groups)])
    joint = np.empty((codes.shape[1], len(groups)), np.min_scalar_type(first[-1]))
    for k, group in enumerate(groups):
        code = codes[group.start].astype(joint.dtype)
        for column in range(group.start + 1, group.stop):
            code *= joint.dtype.type(sizes[column])
            code += codes[column]
        joint[:, k] = code + joint.dtype.type(first[k])
    return joint


@dataclass
class Paths:
    """Which way rows take through a tree, several levels in one step.

    A step has a table with a row per node where it begins and a column per joint code. The
    bits tell which nodes at the step's end this code allows. A node that sends a row right
    rules out all that lies to its left, so the row reaches the first node that all its
    codes allow.
    """

    steps: list[tuple[int, np.ndarray]]  # how many levels, and the table

    @classmethod
    def of(cls, split: np.ndarray, splits: Splits, groups: Sequence[slice], depth: int) -> Paths:
        first = np.cumsum([0, *splits.sizes])
        low = first[splits.column] + splits.low
        low, high = low[split].tolist(), (low + splits.width)[split].tolist()
        steps, level = [], 0
        while level < depth:
            levels = min(depth - level, STEP if level else TOP)
            ends = 2**levels
            every = 2**ends - 1
            allowed = np.full((2**level, first[-1]), every, f"u{max(1, ends // 8)}")
            for below in range(levels):
                left = ends >> below + 1  # how many ends lie to the left of a node
                masks = [allowed.dtype.type(every ^ (2**left - 1 << 2 * left * place)) for place in range(2**below)]
                for node in range(2 ** (level + below)):
                    at = 2 ** (level + below) - 1 + node
                    if low[at] < high[at]:
                        allowed[node >> below, low[at] : high[at]] &= masks[node % 2**below]
            tables = []
            for group in groups:
                table = allowed[:, first[group.start] : first[group.start + 1]]
                for column in range(group.start + 1, group.stop):
                    table = table[:, :, None] & allowed[:, None, first[column] : first[column + 1]]
                    table = table.reshape(2**level, -1)
                tables.append(table)
            steps.append((levels, np.concatenate(tables, axis=1)))
            level += levels
        return cls(steps)

    def nodes(self, own: Sequence[np.ndarray]) -> np.ndarray:
        """The node that each row reaches, counted from the left; ``own`` has its joint codes."""
        node = np.zeros(len(own[0]), np.intp)
        for step, (levels, table) in enumerate(self.steps):
            start, allowed = node * table.shape[1], None
            for code in own:
                found = table.take(start + code if step else code, mode="wrap")  # nothing wraps; not to check is faster
                allowed = found if allowed is None else np.bitwise_and(allowed, found, out=found)
            node *= 2**levels
            node += np.bitwise_count(~allowed & (allowed - allowed.dtype.type(1)))  # place of the lowest bit
        return node


def _blocks(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray], splits: Splits) -> Iterator[pa.RecordBatch]:
    """Rows of label, numbers and category codes, as blocks of coded rows."""
    waiting, n, block = [], 0, TaskContext.get().partitionId() << 32

    def coded() -> pa.RecordBatch:
        label, *columns = (np.concatenate(x) for x in zip(*waiting, strict=True))
        row = {"block": block, "codes": splits.codes(columns, cuts).tobytes(), "labels": label.tobytes()}
        return pa.RecordBatch.from_pylist([row], pa.schema({"block": pa.int64(), "codes": pa.binary(), "labels": pa.binary()}))

    for batch in batches:
        waiting.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        n += batch.num_rows
        if n >= BLOCK:
            yield coded()
            waiting, n, block = [], 0, block + 1
    if n:
        yield coded()


def _considered(splits: Splits, tried: int, seed: int, tree: int, split: np.ndarray, level: int) -> np.ndarray:
    """Which splits each node of a level considers: those of ``tried`` random features.

    The last entry, under which all rows of a node are counted, is true for every node
    whose parent was split.
    """
    order = np.random.default_rng([seed, tree, level]).random((2**level, splits.feature.max() + 1))
    drawn = order <= np.partition(order, tried - 1, axis=1)[:, tried - 1 : tried]
    wanted = drawn[:, splits.feature]
    wanted[:, -1] = True
    # A number's codes after its last cut are not needed either: they are the rest.
    wanted[:, :-1] &= splits.feature[:-1] >= 0
    return wanted & np.repeat(split[2**level // 2 - 1 : 2**level - 1] >= 0, 2)[:, None] if level else wanted


def _times_drawn(rows: int, seed: Sequence[int]) -> np.ndarray:
    """How often each row is drawn into a sample as large as the whole (Poisson, mean 1)."""
    number = np.random.default_rng(seed).integers(0, 1 << 64, rows // 4 + 1, np.uint64).view(np.uint16)[:rows]
    return TIMES.take(number.astype(np.intp), mode="wrap")


def _counts(batches: Iterator[pa.RecordBatch], grown: np.ndarray, level: int, splits: Splits, tried: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Sampled rows and their labels' sums by tree, node of the level and code.

    Both are kept as one complex number, so that they are added in one go. Only what
    the nodes consider is returned.
    """
    found = [row for batch in batches for row in batch.to_pylist()]
    if not found:
        return
    nodes, sizes, first = 2**level, splits.sizes, np.cumsum([0, *splits.sizes])
    # Joint codes spare work on many rows, but there must be more rows than sums.
    groups = _groups(sizes, min(JOINT, sum(len(row["labels"]) for row in found) // 8 // nodes))
    ends = np.cumsum([math.prod(sizes[group]) for group in groups])
    blocks = []
    for row in found:
        codes = np.frombuffer(row["codes"], splits.low.dtype).reshape(len(sizes), -1)
        blocks.append((row["block"], _joint(codes, sizes, groups), np.frombuffer(row["labels"])))
    weights = np.empty(CHUNK, complex)
    for tree, split in enumerate(grown):
        wanted = _considered(splits, tried, seed, tree, split, level)
        asked = [k for k, group in enumerate(groups) if wanted[:, first[group.start] : first[group.stop]].any()]
        path, sums = Paths.of(split, splits, groups, level), np.zeros(nodes * ends[-1], complex)
        for block, joint, labels in blocks if asked else ():
            times = _times_drawn(len(labels), [seed, tree, block])
            every = np.flatnonzero(times > 0)
            for drawn in np.split(every, range(CHUNK, len(every), CHUNK)):
                weight, often = weights[: len(drawn)], times.take(drawn, mode="wrap")
                weight.real = often
                np.multiply(often, labels.take(drawn, mode="wrap"), out=weight.imag)
                own = [column.astype(np.intp) for column in joint.take(drawn, axis=0, mode="wrap").T]
                start = path.nodes(own) * ends[-1]
                for k in asked:
                    np.add.at(sums, start + own[k], weight)
        counts, sums = np.zeros((nodes, len(splits.column)), complex), sums.reshape(nodes, -1)
        for k in asked:
            shape = sizes[groups[k]]
            joined = sums[:, ends[k] - math.prod(shape) : ends[k]].reshape(nodes, *shape)
            for axis, column in enumerate(range(groups[k].start, groups[k].stop), 1):
                others = tuple(other for other in range(1, joined.ndim) if other != axis)
                counts[:, first[column] : first[column + 1]] = joined.sum(axis=others)
        if asked:
            column = groups[asked[0]].start
            counts[:, -1] = counts[:, first[column] : first[column + 1]].sum(axis=1)
        parts = [slice(k, k + NODES_A_GROUP) for k in range(0, nodes, NODES_A_GROUP)]
        yield pa.RecordBatch.from_pydict(
            {
                "tree": pa.array([tree] * len(parts), pa.int32()),
                "part": pa.array([part.start for part in parts], pa.int32()),
                "counts": pa.array([counts[part][wanted[part]].tobytes() for part in parts], pa.binary()),
            }
        )


def _best(table: pa.Table, grown: np.ndarray, level: int, splits: Splits, tried: int, seed: int) -> pa.Table:
    """The best split of each node in a group, if any lowers the error."""
    tree, part = table["tree"][0].as_py(), table["part"][0].as_py()
    wanted = _considered(splits, tried, seed, tree, grown[tree], level)[part : part + NODES_A_GROUP]
    counts = np.zeros((2, *wanted.shape))
    found = sum(np.frombuffer(x.as_buffer(), complex) for x in table["counts"])
    counts[:, wanted] = found.real, found.imag
    total, right, first = counts[:, :, -1:], counts.copy(), 0
    for size in splits.sizes[: splits.numbers]:
        right[:, :, first : first + size] = total - np.cumsum(counts[:, :, first : first + size], axis=2)
        first += size
    left = total - right
    possible = (right[0] > 0.5) & (left[0] > 0.5) & (splits.feature >= 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        means = left[1] / left[0], right[1] / right[0]
        gain = np.where(possible, left[1] * means[0] + right[1] * means[1] - total[1] ** 2 / total[0], 0.0)
    best = gain.argmax(axis=1)
    every = np.arange(len(best))
    node = np.flatnonzero(gain[every, best] > 1e-12 * total[0, :, 0])
    best = best[node]
    return pa.table(
        {
            "tree": pa.array(np.full(len(node), tree), pa.int32()),
            "node": pa.array(node + part, pa.int32()),
            "split": pa.array(best, pa.int32()),
            "gain": gain[node, best],
            "left": means[0][node, best],
            "right": means[1][node, best],
        }
    )


def grow(rows: DataFrame, count: int, cuts: Sequence[np.ndarray], levels: Sequence[int], trees: int, depth: int, tried: int, seed: int) -> Trees:
    """Grow ``trees`` trees on ``rows``: label, numbers and category codes, in this order.

    Labels should have mean 0 and spread 1. Each tree sees a sample drawn with
    replacement, and each node tries ``tried`` random features. What a level looks like does
    not depend on ``depth``, so a deep forest holds the shallower ones.
    """
    splits = Splits.of([len(at) for at in cuts], levels)
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(count / ROWS_A_TASK))
    # Samples are drawn by block, so blocks must stay as they are while trees grow.
    blocks = rows.repartition(tasks).mapInArrow(partial(_blocks, cuts=list(cuts), splits=splits), CODED).checkpoint()
    inner = 2**depth - 1
    grown = Trees(np.full((trees, inner), -1, np.int32), np.zeros((trees, inner)), np.zeros((trees, 2 * inner + 1)))
    for level in range(depth):
        above, here = 2**level - 1, slice(2**level - 1, 2 ** (level + 1) - 1)
        # A leaf stands for itself at the first level, where nothing is split yet.
        known = grown.split[:, : max(above, 1)]
        state = {"grown": known, "level": level, "splits": splits, "tried": tried, "seed": seed}
        counted = blocks.mapInArrow(partial(_counts, **state), COUNTED).groupBy("tree", "part")
        best = counted.applyInArrow(lambda counts: _best(counts, **state), SPLIT)
        found = best.toPandas()
        tree, node = found["tree"].to_numpy(), found["node"].to_numpy() + above
        grown.split[tree, node], grown.gain[tree, node] = found["split"], found["gain"]
        for side in (1, 2):  # without a split, both children have the node's value
            grown.value[:, 2 * above + side : 4 * above + side + 2 : 2] = grown.value[:, here]
        grown.value[tree, 2 * node + 1], grown.value[tree, 2 * node + 2] = found["left"], found["right"]
    return grown
