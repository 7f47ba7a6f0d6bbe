"""Shards of near-equal bytes by k-d tree partitioning.

The tree splits the documents along their widest metadata dimension at the
weighted median, again and again, until every leaf holds one shard's bytes. A
node that still has ``k`` shards gives ``k // 2`` of them to its left side.
Documents close in the chosen dimensions therefore share a shard.

The medians of all nodes of a level are found together: each pass counts bytes
per node and bin on the executors and sends at most ``shards * BINS`` sums to
the driver, then looks again inside the bin that holds the median. A cut passes beside rows
that are equal in the dimension as long as that moves it by no more than a given
part of a shard. Otherwise the next tie-breaking column divides them, so even a value
that a third of all rows share is split to size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 4096


@dataclass
class Cut:
    """Rows go left when their (dimension, tie-breakers) come before ``bounds``, compared left to right."""

    columns: list[str]
    bounds: list[int]
    inclusive: bool

    def left(self) -> Column:
        test = F.lit(self.inclusive)
        for name, bound in reversed(list(zip(self.columns, self.bounds, strict=True))):
            test = (F.col(name) < bound) | ((F.col(name) == bound) & test)
        return test


@dataclass
class Node:
    shards: int
    first: int
    cut: Cut | None = None
    left: Node | None = None
    right: Node | None = None


def _shard_of(node: Node) -> Column:
    if node.cut is None:
        return F.lit(node.first)
    return F.when(node.cut.left(), _shard_of(node.left)).otherwise(_shard_of(node.right))


@dataclass
class _Search:
    """The weighted median of one node: between ``low`` and ``high`` of the last of ``columns``."""

    goal: float
    columns: list[str]
    low: int
    high: int
    bounds: list[int]
    below: float = 0.0
    cut: Cut | None = None

    def inside(self) -> Column:
        test = F.col(self.columns[-1]).between(self.low, self.high)
        for name, bound in zip(self.columns, self.bounds, strict=False):
            test &= F.col(name) == bound
        return test

    def width(self) -> int:
        return (self.high - self.low) // BINS + 1


def _medians(rows: DataFrame, node: Column, searches: dict[int, _Search], weight: str, breakers: dict, most_off: float) -> None:
    """Narrow every search until its cut is known."""
    while open_ := {k: s for k, s in searches.items() if s.cut is None}:
        bin_ = F.lit(None).cast("long")
        for first, s in open_.items():
            at = F.floor((F.col(s.columns[-1]) - s.low) / s.width()).cast("long")
            bin_ = F.when((F.col("_node") == first) & s.inside(), at).otherwise(bin_)
        sums = (
            rows.withColumn("_node", node)
            .select("_node", bin_.alias("_bin"), weight)
            .where("_bin is not null")
            .groupBy("_node", "_bin")
            .agg(F.sum(weight).alias("w"))
            .collect()
        )
        for first, s in open_.items():
            for _, bin_at, w in sorted((r for r in sums if r[0] == first), key=lambda r: r[1]):
                if s.below + w < s.goal:
                    s.below += w
                    continue
                width = s.width()
                low = s.low + bin_at * width
                whole_left = s.goal - s.below > w / 2
                if min(s.goal - s.below, s.below + w - s.goal) <= most_off:
                    edge = low + width - 1 if whole_left else low
                    s.cut = Cut(s.columns, [*s.bounds, edge], inclusive=whole_left)
                elif width > 1:
                    s.low, s.high = low, min(s.high, low + width - 1)
                elif len(s.columns) <= len(breakers):
                    name = list(breakers)[len(s.columns) - 1]
                    s.bounds.append(low)
                    s.columns.append(name)
                    s.low, s.high = breakers[name]
                else:
                    s.cut = Cut(s.columns, [*s.bounds, low], inclusive=whole_left)
                break


def shard_expression(
    rows: DataFrame,
    shards: int,
    dimensions: Sequence[str],
    weight: str,
    tie_breakers: Sequence[str],
    tolerance: float = 0.02,
) -> Column:
    """The shard (from 0) of a row, as an expression over ``dimensions`` and ``tie_breakers``, all of them integers.

    ``tolerance`` is how far a cut may lie from the exact median to keep equal rows
    together, as a part of a shard's weight. ``rows`` is read several times: pass a narrow table that is stored. An
    empty table puts everything into shard 0. Nulls are not allowed.
    """
    names = list(dict.fromkeys([*dimensions, *tie_breakers]))
    edges = lambda: [f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]
    whole = rows.agg(F.sum(weight).alias("w"), *edges()).first()
    root = Node(shards, 0)
    if whole["w"] is None:
        return F.lit(0)
    breakers = {n: (whole[f"min_{n}"], whole[f"max_{n}"]) for n in tie_breakers}
    level = [root]
    while level := [n for n in level if n.shards > 1]:
        at = _shard_of(root)
        found = {r["_node"]: r for r in rows.groupBy(at.alias("_node")).agg(F.sum(weight).alias("w"), *edges()).collect()}
        searches = {}
        for n in level:
            if (r := found.get(n.first)) is None:
                n.shards = 1
                continue
            spread = lambda d, r=r: (r[f"max_{d}"] - r[f"min_{d}"]) / max(whole[f"max_{d}"] - whole[f"min_{d}"], 1)
            widest = max(dimensions, key=spread)
            goal = r["w"] * (n.shards // 2) / n.shards
            searches[n.first] = _Search(goal, [widest], r[f"min_{widest}"], r[f"max_{widest}"], [])
        _medians(rows, at, searches, weight, breakers, tolerance * whole["w"] / shards)
        level = [n for n in level if n.first in searches]
        for n in level:
            half = n.shards // 2
            n.cut = searches[n.first].cut
            n.left, n.right = Node(half, n.first), Node(n.shards - half, n.first + half)
        level = [side for n in level for side in (n.left, n.right)]
    return _shard_of(root)
