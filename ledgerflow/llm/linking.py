"""Similarity joins without all pairs: groups that share a key, verified in bounded cells, then connected components.

A join runs in three steps. The caller emits keys such that similar items share at least one. ``star_groups`` maps
every item to the smallest item of each of its keys, so two items that share a key meet in one group however often
they share keys. ``verified_links`` compares the members of a group inside cells of bounded size, first with the group's
smallest item, and keeps a spanning forest of the links it finds, never all pairs. ``components`` labels what the links connect.

Where many items share a key by chance, ``likely_groups`` first tells them apart by small features, so that only items which
may be similar have their content fetched and compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.text_hash import release_memory
from ledgerflow.workspace import store

CELL_ITEMS = 2_000
CELL_WEIGHT = 3_000_000
FILTER_BITS = 1 << 24


def star_groups(keys: DataFrame) -> DataFrame:
    """``(key, node)`` rows to distinct ``(hub, node)`` rows: each node with the smallest node of each shared key.

    The hub is a member of its own group. Keys held by one node only give nothing.
    """
    same_key = Window.partitionBy("key")
    return (keys.select("node", F.min("node").over(same_key).alias("hub"), F.max("node").over(same_key).alias("top"))
            .where("hub != top").select("hub", "node").distinct())


def _parts(of: Column | None = None) -> Column:
    """How many cells' worth of members a group has, counting only those where ``of`` holds."""
    count, weight = (F.count("*"), F.sum("weight")) if of is None else (F.count_if(of), F.coalesce(F.sum(F.when(of, F.col("weight"))), F.lit(0)))
    return F.ceil(F.greatest(count / CELL_ITEMS, weight / CELL_WEIGHT)).cast("int")


def _dealt(parts: Column) -> Column:
    return F.pmod(F.xxhash64("node"), parts).cast("int")


def own_cells(members: DataFrame) -> DataFrame:
    """``(hub, node, weight)`` rows dealt into cells of up to about ``CELL_ITEMS`` nodes and ``CELL_WEIGHT`` total weight.

    In a group of several cells (``split``), each also gets the group's smallest node, without a weight where it is a guest.
    """
    sizes = members.groupBy("hub").agg(_parts().alias("parts"), F.min("node").alias("first"))
    own = members.join(sizes, "hub").select("hub", "node", "weight", _dealt(F.col("parts")).alias("part"), (F.col("parts") > 1).alias("split"))
    guests = sizes.where("parts > 1").select("hub", F.col("first").alias("node"), "parts").select(
        "hub", "node", F.lit(None).cast(members.schema["weight"].dataType).alias("weight"),
        F.explode(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: part != _dealt(F.col("parts")))).alias("part"),
        F.lit(True).alias("split"))
    return own.unionByName(guests).select("*", F.col("part").alias("low"), F.col("part").alias("high"))


def shared_cells(members: DataFrame) -> DataFrame:
    """``(hub, node, weight, apart)`` rows dealt into cells in which each node that is ``apart`` meets every member of its group.

    Groups without such nodes give no rows. Members that are not ``apart`` do not meet each other.
    """
    apart = F.col("apart")
    sizes = members.groupBy("hub").agg(_parts(apart).alias("left"), _parts(~apart).alias("settled")).where("left > 0")
    part = F.when(apart, _dealt(F.col("left"))).otherwise(F.col("left") + _dealt(F.greatest("settled", F.lit(1))))
    last = F.col("left") - 1 + F.when(apart, F.col("settled")).otherwise(0)
    return members.join(sizes, "hub").select("hub", "node", "weight", part.alias("part"), F.explode(F.sequence(F.lit(0), last)).alias("other")).select(
        "hub", "node", "weight", "part", F.lit(False).alias("split"), F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows sorted by ``keys`` (integers) as one table for each distinct key, also across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        new[0] = last is not None and last != tuple(c[0] for c in columns)
        cuts = np.flatnonzero(new)
        start = 0
        for cut in cuts:
            if cut > start:
                held.append(batch.slice(start, cut - start))
            if held:
                yield pa.Table.from_batches(held)
            held, start = [], cut
        held.append(batch.slice(start))
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held)
    held.clear()
    release_memory()


class Forest:
    """Union-find over 0..n-1 whose roots are the smallest members."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i

    def join(self, i: int, j: int) -> None:
        a, b = sorted((self.find(i), self.find(j)))
        self.root[b] = a

    def join_all(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join each of ``a`` with its counterpart in ``b``."""
        while len(a):
            roots = self.roots()
            a, b = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
            apart = a != b
            a, b = a[apart], b[apart]
            self.root = roots.copy()
            np.minimum.at(self.root, b, a)

    def roots(self) -> np.ndarray:
        while True:
            above = self.root[self.root]
            if (above == self.root).all():
                return above
            self.root = above


def _compared(dealt: DataFrame, compare: Callable[[pa.Table, np.ndarray, Forest], None]) -> DataFrame:
    """``(low_node, high_node)`` links within each cell, as stars around the smallest node.

    Cells of split groups return all their own members, with ``hub``, ``weight`` and whether they are ``apart`` from the smallest.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["hub", "low", "high"]):
            split = rows["split"][0].as_py()
            if rows.num_rows < 2 and not split:
                continue
            part = rows.column("part").to_numpy()
            if rows["low"][0] != rows["high"][0] and (part == part[0]).all():
                continue
            forest = Forest(rows.num_rows)
            nodes = rows.column("node").to_numpy()
            for i in np.flatnonzero(nodes[1:] == nodes[:-1]):
                forest.join(i, i + 1)
            compare(rows, part, forest)
            roots = nodes[forest.roots()]
            found = np.flatnonzero(rows["weight"].is_valid() if split else roots != nodes)
            if len(found):
                own = rows.select(["hub", "weight"]).take(found).combine_chunks()
                apart = pa.array(roots[found] != nodes[0]) if split else pa.nulls(len(found), pa.bool_())
                yield pa.record_batch([pa.array(roots[found]), pa.array(nodes[found]), own["hub"].chunk(0), own["weight"].chunk(0).cast(pa.int64()), apart],
                                      ["low_node", "high_node", "hub", "weight", "apart"])

    keys = ["hub", "low", "high"]
    return (dealt.repartition(*keys).sortWithinPartitions(*keys, "node")
            .mapInArrow(link, "low_node bigint, high_node bigint, hub bigint, weight bigint, apart boolean"))


def verified_links(members: DataFrame, content: DataFrame, compare: Callable[[pa.Table, np.ndarray, Forest], None], job: str) -> DataFrame:
    """Links ``(low_node, high_node)`` that connect what ``compare`` finds similar within each group of ``(hub, node, weight)``.

    ``compare(rows, two_sided, forest)`` joins similar rows in the forest. Rows have the columns of ``content`` and are sorted
    by node. Where ``two_sided`` has more than one value, only rows with different values need comparing.

    A large group is compared in cells, each with the group's smallest node. What reaches that node is connected already, so
    only the members left apart meet the whole group: a group of near copies costs work in proportion to its size.
    """
    return _first_by_smallest(members, lambda cells: _compared(cells.join(content, "node"), compare), job)


def _first_by_smallest(members: DataFrame, linked: Callable[[DataFrame], DataFrame], job: str) -> DataFrame:
    first = store(linked(own_cells(members)), f"{job}-cells")
    links = first.where("low_node != high_node").select("low_node", "high_node")
    if first.where("apart").isEmpty():
        return links
    rest = first.where("apart IS NOT NULL").select("hub", F.col("high_node").alias("node"), "weight", "apart").distinct()
    return links.unionByName(linked(shared_cells(rest)).select("low_node", "high_node"))


def whole_cells(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``keys`` as tables of whole cells, with the number of rows that follow each row in its cell."""
    held: list[pa.RecordBatch] = []
    for batch in chain((b for b in batches if b.num_rows), [None]):
        held += [batch] if batch else []
        if not held:
            return
        rows = pa.Table.from_batches(held)
        new = np.ones(rows.num_rows + 1, bool)
        new[1:-1] = np.any([np.diff(rows[k].to_numpy()) != 0 for k in keys], axis=0)
        start = np.flatnonzero(new)
        if batch:  # the last cell may go on in the next batch
            start = start[:-1]
        held = rows.slice(start[-1]).to_batches()
        if start[-1]:
            yield rows.slice(0, start[-1]), np.repeat(start[1:], np.diff(start)) - np.arange(start[-1]) - 1


def _screened(cells: DataFrame, near: Callable[[dict[str, np.ndarray], np.ndarray, np.ndarray], np.ndarray], features: list[str]) -> DataFrame:
    """What ``_compared`` returns, for a test of many pairs at once that needs no more than ``features``."""
    keys = ["hub", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, following in whole_cells(batches, keys):
            of = {c: rows[c].to_numpy() for c in [*features, "node", "part", "low", "high", "split"]}
            forest, left, step = Forest(len(following)), np.flatnonzero(following), 1
            while len(left):
                other = left + step
                met = near(of, left, other) & ((of["low"][left] == of["high"][left]) | (of["part"][left] != of["part"][other]))
                if met.any():
                    forest.join_all(left[met], other[met])
                step += 1
                left = left[following[left] >= step]
            roots = forest.roots()
            last = np.arange(len(following)) + following
            first = np.searchsorted(last, last)  # row of each cell
            found = np.flatnonzero(np.where(of["split"], rows["weight"].is_valid().to_numpy(), roots != np.arange(len(roots))))
            own = rows.select(["hub", "weight"]).take(found).combine_chunks()
            yield pa.record_batch([pa.array(of["node"][roots[found]]), pa.array(of["node"][found]), *(own[c].cast(pa.int64()).combine_chunks() for c in ("hub", "weight")),
                                   pa.array(roots[found] != first[found], mask=~of["split"][found])], ["low_node", "high_node", "hub", "weight", "apart"])

    return (cells.repartition(*keys).sortWithinPartitions(*keys, "node")
            .mapInArrow(link, "low_node bigint, high_node bigint, hub bigint, weight bigint, apart boolean"))


def likely_groups(groups: DataFrame, features: DataFrame, near: Callable[[dict[str, np.ndarray], np.ndarray, np.ndarray], np.ndarray],
                  job: str) -> DataFrame:
    """``(hub, node)`` groups split by ``near``, which must hold for all similar pairs: these still meet in some group.

    ``near(columns, i, j)`` tells for many pairs of rows at once, by the columns of ``features``, whether they may be similar.
    Each new group is named after its smallest node; nodes that are near no other are left out.
    """
    names = [c for c in features.columns if c != "node"]
    members = groups.withColumn("weight", F.lit(1).cast("bigint"))
    links = store(_first_by_smallest(members, lambda cells: _screened(cells.join(features, "node"), near, names), f"{job}-likely"), f"{job}-likely")
    return links.select(F.col("low_node").alias("hub"), F.explode(F.array("low_node", "high_node")).alias("node")).distinct()


def components(links: DataFrame, job: str) -> DataFrame:
    """``(low_node, high_node)`` links to ``(node, component)``, the smallest node that links reach.

    Alternating stars: each node hands its smallest neighbour to its larger neighbours, then to its smaller ones.
    The number of steps grows with the logarithm of the longest path. Nodes without links are not in the result.
    """
    def stars(edges: DataFrame, node: str) -> DataFrame:
        around = Window.partitionBy("node")
        return edges.withColumn("least", F.least(F.col(node), F.min("next").over(around)))

    edges = store(links.where("low_node != high_node").select(
        F.greatest("low_node", "high_node").alias("node"), F.least("low_node", "high_node").alias("next")).distinct(), f"{job}-links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("next").alias("node"), F.col("node").alias("next")))
        large = stars(both, "node").where("next > node").select(F.col("next").alias("node"), F.col("least").alias("next"))
        small = stars(large, "node")  # next <= node in every row here
        edges = store(small.select("node", F.col("least").alias("next"))
                      .union(small.select(F.col("next").alias("node"), F.col("least").alias("next")))
                      .where("node != next").distinct(), f"{job}-components")
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "next")), F.sum(F.hash("node", "next"))).first())
        if now == before:
            return edges.select("node", F.col("next").alias("component"))
        before = now


class IdFilter:
    """A fixed-size set of ids for dropping rows before a shuffle: it may keep a row too many, never one too few.

    It takes 2 MB whatever the number of ids, so it can be sent to every executor. It gets less selective, not
    larger, as ids fill it; the join that follows decides.
    """

    def __init__(self, ids: DataFrame, column: str):
        words = ids.select(F.pmod(column, F.lit(FILTER_BITS)).alias("slot")).selectExpr(
            "int(shiftright(slot, 6)) AS word", "shiftleft(1L, int(slot & 63)) AS bit")
        rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).where("word IS NOT NULL").toArrow()
        bits = np.zeros(FILTER_BITS // 64, np.int64)
        bits[rows["word"].to_numpy()] = rows["bits"].to_numpy()
        self._bits = ids.sparkSession.sparkContext.broadcast(bits)

    def hold(self, ids: np.ndarray) -> np.ndarray:
        """True for every id of the set, and by chance for few others."""
        slot = ids & (FILTER_BITS - 1)
        return (self._bits.value[slot >> 6] >> (slot & 63)) & 1 == 1

    def may_hold(self, column: str) -> Column:
        """``hold`` for a column of 64-bit ids; false for NULL."""
        hold = self.hold

        @F.pandas_udf("boolean")
        def held(ids: pd.Series) -> pd.Series:
            return pd.Series(hold(ids.to_numpy()))

        return F.col(column).isNotNull() & held(F.coalesce(column, F.lit(0)))


def left_join_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined with ``few`` on a 64-bit id, shuffling only rows whose id ``few`` may hold."""
    held = IdFilter(few, key).may_hold(key)
    return rows.where(held).join(few, key, "left").unionByName(rows.where(~held), allowMissingColumns=True)
