"""Connected groups of similar sets, without a list of similar pairs.

A family of near copies has as many pairs as the square of its size. Here sets
are compared inside tasks, and a task returns only the links that join what was
not joined before: fewer than the sets it holds.

:func:`connect` takes groups of sets that have something in common. First every
set is held against one member of each of its groups, which joins most of a
family. Then, in groups whose members are still apart, those outside the largest
part are compared with all others. Large groups are dealt over blocks, and every
two blocks that must meet form a cell of their own, so no task holds more than
two blocks, whatever the size of a group.

:func:`similar_groups` does this twice: on short sketches, for all groups, and
then on the whole sets of those that the sketches have brought together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.graph import connected_components
from reelstats.operators.joins import split_hot_key_join
from reelstats.sources.workspace import stored

# Sets, and numbers in them, that a block may hold; a larger set has a block of its own.
BLOCK_SETS = 2_000
BLOCK_VALUES = 1 << 20

# Given the values of all sets of a cell and where each begins (and the last ends), returns a
# function that tells which of some sets are similar to a given one.
Comparison = Callable[[np.ndarray, np.ndarray], Callable[[int, np.ndarray], np.ndarray]]


def whole_sets(similarity: int) -> Comparison:
    """Compares whole sets: the common part must be ``similarity`` hundredths of the union."""

    def prepare(values: np.ndarray, starts: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = np.diff(starts)
        if len(sizes) == 2:  # by far the most frequent case
            common = len(np.intersect1d(values[: starts[1]], values[starts[1] :], assume_unique=True))
            same = np.array([100 * common >= similarity * (len(values) - common)])
            return lambda i, others: same
        distinct, codes = np.unique(values, return_inverse=True)
        marked = np.zeros(len(distinct), dtype=bool)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            mine = codes[starts[i] : starts[i + 1]]
            marked[mine] = True
            if len(others) > 8:
                common = np.add.reduceat(marked[codes], starts[:-1], dtype=np.int64)[others]
            else:
                common = np.array([marked[codes[starts[j] : starts[j + 1]]].sum() for j in others])
            marked[mine] = False
            return 100 * common >= similarity * (sizes[i] + sizes[others] - common)

        return similar

    return prepare


def joining_links(component: np.ndarray, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links between similar sets of a cell that join its components, fewer than there are components.

    Small components are searched first, so that the largest is never held against itself.
    """
    _, part, sizes = np.unique(component, return_inverse=True, return_counts=True)
    left = np.lexsort((part, sizes[part]))
    while len(left):
        inside = part[left] == part[left[0]]
        queue, left = list(left[inside]), left[~inside]
        while queue and len(left):
            i = queue.pop()
            found = left[similar(i, left)]
            if len(found):
                parts, first = np.unique(part[found], return_index=True)
                for j in found[first]:
                    yield i, j
                joined = np.isin(part[left], parts)
                queue += list(left[joined])
                left = left[~joined]


def _links(cells: DataFrame, compare: Comparison) -> DataFrame:
    """The joining links of every cell: a, b. ``cells`` has group, low, high (which name the cell), node, component and values."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if batch.num_rows:
                rows = pa.concat_batches([rest, batch]) if rest else batch
                keys = [rows[c].to_numpy() for c in ("group", "low", "high")]
                new = np.any([k[1:] != k[:-1] for k in keys], axis=0)
                starts = np.concatenate([[0], np.flatnonzero(new) + 1])
                yield found(rows, starts)  # the last cell may go on in the next batch
                rest = rows.slice(starts[-1])
        if rest:
            yield found(rest, np.array([0, rest.num_rows]))

    def found(rows: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
        node, component = rows["node"].to_numpy(), rows["component"].to_numpy()
        begins = rows["values"].offsets.to_numpy()
        values = rows["values"].values.to_numpy()
        a, b = [], []
        for start, end in zip(starts[:-1], starts[1:]):
            if end - start > 1 and (component[start:end] != component[start]).any():
                at = begins[start : end + 1]
                similar = compare(values[at[0] : at[-1]], at - at[0])
                for i, j in joining_links(component[start:end], similar):
                    a.append(node[start + i])
                    b.append(node[start + j])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    keys = ["group", "low", "high"]
    dealt = cells.select(*keys, "node", "component", "values").repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(search, "a bigint, b bigint")


def _blocks(sets: str | Column, values: str | Column) -> Column:
    """Number of blocks for so many sets with so many values in all."""
    sets, values = (F.col(c) if isinstance(c, str) else c for c in (sets, values))
    return F.greatest(F.ceil(sets / BLOCK_SETS), F.ceil(values / BLOCK_VALUES), F.lit(1)).cast("bigint")


def _around_hubs(stars: DataFrame, sizes: DataFrame) -> DataFrame:
    """Cells of the sets that share a hub, each with the hub itself."""
    totals = stars.join(sizes, "node").groupBy("hub").agg(_blocks(F.count("*"), F.sum("size")).alias("_blocks"))
    dealt = split_hot_key_join(stars, totals, "hub").select(
        F.col("hub").alias("group"), F.pmod(F.xxhash64("node"), "_blocks").alias("low"), "node"
    )
    hubs = totals.select(F.col("hub").alias("group"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)).alias("low"), F.col("hub").alias("node"))
    return dealt.unionByName(hubs).withColumns({"high": F.col("low"), "component": F.col("node")})


def _apart(members: DataFrame, sizes: DataFrame, components: DataFrame, compared: Column) -> DataFrame:
    """Cells that bring together all members of a group that lie in different components.

    The largest component of a group is not held against itself. Groups that
    fulfil ``compared`` (on n, the number of sets, and v, that of their values)
    have been looked through already.
    """
    known = (
        members.join(sizes, "node")
        .join(components, "node", "left")
        .select("group", "node", "size", F.coalesce("component", "node").alias("component"))
    )
    parts = known.groupBy("group", "component").agg(F.count("*").alias("n"), F.sum("size").alias("v"))
    mixed = (
        parts.groupBy("group")
        .agg(F.sum("n").alias("n"), F.sum("v").alias("v"), F.max("n").alias("_n"), F.max_by("v", F.struct("n", "component")).alias("_v"), F.max_by("component", F.struct("n", "component")).alias("_main"))
        .where((F.col("n") > F.col("_n")) & ~compared)
        .withColumn("_few", _blocks("n", "v") == 1)
        # Blocks of the other components come first, those of the largest one after them.
        .withColumn("_others", F.when(F.col("_few"), 1).otherwise(_blocks(F.col("n") - F.col("_n"), F.col("v") - F.col("_v"))))
        .withColumn("_mains", F.when(F.col("_few"), 0).otherwise(_blocks("_n", "_v")))
        .select("group", "_few", "_main", "_others", "_mains")
    )
    salt = F.xxhash64("node")
    return (
        split_hot_key_join(known.select("group", "node", "component"), mixed, "group")
        .withColumn("_is_main", ~F.col("_few") & (F.col("component") == F.col("_main")))
        .withColumn("_own", F.when(F.col("_is_main"), F.col("_others") + F.pmod(salt, "_mains")).otherwise(F.pmod(salt, "_others")))
        .withColumn("_with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_others") - 1 + F.when(F.col("_is_main"), 0).otherwise(F.col("_mains")))))
        .select("group", F.least("_own", "_with").alias("low"), F.greatest("_own", "_with").alias("high"), "node", "component")
    )


def connect(
    members: DataFrame, stars: DataFrame, sizes: DataFrame, described: Callable[[DataFrame], DataFrame], compare: Comparison, compared: Column
) -> DataFrame:
    """Components of similar sets that share a group: node, component (its smallest node). Sets alone may be missing.

    ``members``: group, node; ``stars``: hub, node, every set with one other set
    of each of its groups; ``sizes``: node, size, the number of values that
    ``described`` adds to the node's rows as ``values``; ``compared``: see
    :func:`_apart`. The tables must be stored.
    """
    links = stored(_links(described(_around_hubs(stars, sizes)), compare), "links")
    components = _components(links)
    more = stored(_links(described(_apart(members, sizes, components, compared)), compare), "links")
    return components if more.isEmpty() else _components(links.unionByName(more))


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("a").alias("node")).union(links.select("b")), links)


def similar_groups(
    members: DataFrame, sketches: DataFrame, compare_sketches: Comparison, sizes: DataFrame, whole: Callable[[DataFrame], DataFrame], similarity: int
) -> DataFrame:
    """Components of sets that links of at least ``similarity`` hundredths join: node, component.

    ``members`` (group, node, hub) has the sets that share a group, with one of
    them as the hub; ``sketches`` (node, values) a short description of every
    set, which must not tell similar sets apart. ``whole`` adds to rows with a
    ``node`` that set as ``values``, and ``sizes`` (node, size) tells its size.
    """
    stars = stored(members.where("node <> hub").select("hub", "node").distinct(), "stars")
    near = connect(
        members.select("group", "node"), stars, sketches.select("node", F.size("values").alias("size")),
        lambda cells: cells.join(sketches, "node"), compare_sketches, compared=F.col("n") <= 2,
    )
    near = stored(near, "candidates")
    return connect(
        near.select(F.col("component").alias("group"), "node"),
        near.where("node <> component").select(F.col("component").alias("hub"), "node"),
        sizes, whole, whole_sets(similarity), compared=_blocks("n", "v") == 1,
    )
