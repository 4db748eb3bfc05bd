"""Near-duplicate embeddings: all pairs above a cosine threshold, by dual traversal of cover trees.

On unit vectors a cosine is a distance, and near duplicates are close points.  A cover tree holds the
points in nested levels whose radii halve.  Two trees are walked together: if two nodes are too far
apart for any of their points to be close, the pair of nodes is dropped; if they are so close that
all of their points must be, all are linked at once; otherwise their children are compared.

Equal vectors are one point.  The points of each label are dealt to cells of bounded size, and every pair
of cells is a task of its own, so a large label spreads over the cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.groups import LocalGroups, smallest_linked_id
from linkgraph.session import stored

#: Points in a cell, about; and rows of a distance table computed at a time.
CELL_POINTS, ROWS = 4096, 512
#: Far above the rounding error of a distance; pairs of nodes closer to a bound are looked into.
_MARGIN = 1e-6


class CoverTree:
    """A node: a point, and the nodes that cover all points below it at half the radius."""

    def __init__(self, points: np.ndarray, members: np.ndarray, radius: float):
        self.members = members
        self.children: list[CoverTree | None] = []
        centres, reach, rest = [], [], members
        while len(rest):
            some = points[rest[:256]]
            near = _distance(some @ some.T) <= radius / 2
            chosen, covered = [], np.zeros(len(some), bool)
            for i in range(len(some)):
                if not covered[i]:
                    chosen.append(i)
                    covered |= near[i]
            apart = _distance(points[rest] @ some[chosen].T)
            nearest = apart.argmin(axis=1)
            nearest[chosen] = np.arange(len(chosen))
            apart = apart[np.arange(len(rest)), nearest]
            apart[chosen] = 0
            taken = apart <= radius / 2
            order = np.flatnonzero(taken)[np.argsort(nearest[taken], kind="stable")]
            for i, own in enumerate(np.split(order, np.cumsum(np.bincount(nearest[order], minlength=len(chosen)))[:-1])):
                below = np.concatenate([[rest[chosen[i]]], rest[own[own != chosen[i]]]])
                centres.append(below[0])
                reach.append(apart[own].max())
                self.children.append(CoverTree(points, below, radius / 2) if reach[-1] > _MARGIN else _Same(below) if len(below) > 1 else None)
            rest = rest[~taken]
        self.centres, self.reach = np.array(centres, int), np.array(reach)


class _Same:
    """Points in one direction; they are compared one by one."""

    def __init__(self, members: np.ndarray):
        self.members = self.centres = members
        self.reach, self.children = np.zeros(len(members)), [None] * len(members)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def close_pairs(points: np.ndarray, weight: np.ndarray, cells: list[np.ndarray], threshold: float) -> tuple[np.ndarray, LocalGroups]:
    """Link the unit vectors of two cells, or those within the only cell.

    Returns the weight of the points that each point is linked with, and the linked groups.
    """
    trees = [CoverTree(points, c, 2.0) for c in cells]
    linked, groups, most = np.zeros(len(points), np.int64), LocalGroups(len(points)), float(_distance(np.array(threshold)))
    waiting = [(trees[0], trees[-1])]
    while waiting:
        a, b = waiting.pop()
        single = [np.array([c is None for c in x.children]) for x in (a, b)]
        for at in range(0, len(a.centres), ROWS):
            rows = slice(at, at + ROWS)
            cosine = points[a.centres[rows]] @ points[b.centres].T
            apart, reach = _distance(cosine), a.reach[rows][:, None] + b.reach
            pair = single[0][rows][:, None] & single[1]
            i, j = np.nonzero(pair & (cosine >= threshold))
            x, y = a.centres[rows][i], b.centres[j]
            np.add.at(linked, x, weight[y])
            if len(trees) > 1:
                np.add.at(linked, y, weight[x])
            groups.link(x, y)
            for i, j in zip(*np.nonzero(~pair & (apart - reach <= most + _MARGIN)), strict=True):
                p, q = a.children[at + i] or _Same(a.centres[at + i : at + i + 1]), b.children[j] or _Same(b.centres[j : j + 1])
                if apart[i, j] + reach[i, j] > most - _MARGIN:
                    waiting.append((p, q))
                    continue
                linked[p.members] += weight[q.members].sum()
                if len(trees) > 1:
                    linked[q.members] += weight[p.members].sum()
                groups.link(p.members, np.full(len(p.members), q.members[0]))
                groups.link(q.members, np.full(len(q.members), p.members[0]))
    return (linked - weight if len(trees) == 1 else linked), groups


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: neither null, zero nor with null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_embeddings(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(``vec_id``, ``n_links``, ``component_id``, ``kept``) of ``vectors (vec_id, embedding, label)``.

    Two vectors are linked if their labels are equal and not null, they have as many components, and their cosine is
    ``threshold`` or more.  Vectors without a direction have no links.  ``component_id`` is the smallest id
    that links lead to, and ``kept`` is true for the vector with that id.  An empty table gives no rows;
    other columns are ignored.
    """
    rows = vectors.select(
        "vec_id", "label", F.size("embedding").alias("dim"), F.xxhash64("embedding").alias("h"), F.xxhash64(F.lit(1), "embedding").alias("g"),
        F.when(F.col("label").isNotNull() & _usable("embedding"), F.col("embedding").cast("array<double>")).alias("vector"),
    )
    key = ["label", "dim", "h", "g"]
    points = rows.where("vector is not null").groupBy(*key).agg(F.min("vec_id").alias("node"), F.count("vec_id").alias("copies"), F.first("vector").alias("vector"))
    points = stored(points, "points")
    cells = points.groupBy("label", "dim").agg(F.ceil(F.count("node") / CELL_POINTS).cast("int").alias("cells"))
    dealt = points.join(cells, ["label", "dim"]).withColumn("cell", F.pmod(F.xxhash64("node"), F.col("cells")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1))).select(
        "label", "dim", F.least("cell", "other").alias("i"), F.greatest("cell", "other").alias("j"), "cell", "node", "copies", "vector"
    )

    def of_cells(table: pa.Table) -> pa.Table:
        node, copies, cell = (table[c].to_numpy() for c in ("node", "copies", "cell"))
        data = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        data = data / np.abs(data).max(axis=1, keepdims=True)  # squares of huge or tiny numbers would not fit
        data = data / np.linalg.norm(data, axis=1, keepdims=True)
        both = [np.flatnonzero(cell == c) for c in np.unique([table["i"][0].as_py(), table["j"][0].as_py()])]
        if any(not len(c) for c in both):
            return pa.table({"node": node[:0], "linked": copies[:0], "to": node[:0]})
        linked, groups = close_pairs(data, copies, both, threshold)
        return pa.table({"node": node, "linked": linked, "to": node[groups.label]})

    found = stored(dealt.groupBy("label", "dim", "i", "j").applyInArrow(of_cells, "node long, linked long, to long"), "links")
    edges = found.where("node != to").select(F.col("node").alias("a"), F.col("to").alias("b"))
    groups = smallest_linked_id(points.select("node", F.col("node").alias("id")), edges)
    linked = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    known = points.select(*key, "node", "copies").join(groups.select("node", "component_id"), "node").join(linked, "node", "left")
    usable = F.col("vector").isNotNull()
    placed = rows.where(usable).drop("vector").join(known, key).select("vec_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return placed.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
