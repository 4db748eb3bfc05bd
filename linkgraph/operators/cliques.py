"""Groups of vertices that are all linked to each other, as large as they get.

Every such group has a lowest vertex in the order of (degree, id), and its others are linked to that
vertex from above.  No vertex has more than about sqrt(2m) neighbours above it in a graph of m edges, so
the search runs for each lowest vertex on its own, over the links among those neighbours.  What it
finds can only be extended by a vertex further down; Spark joins find and remove such groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.graph import triangles
from linkgraph.session import stored

#: Groups in one batch of results.
_BATCH = 10_000


def _groups_among(links: list[dict]) -> Iterator[list[int]]:
    """The largest groups of two or more in a graph of ``links (y, z)``, by Bron-Kerbosch with pivots.

    Sets of vertices are the bits of an integer.
    """
    ids = sorted({v for link in links for v in link.values()})
    bit = {v: i for i, v in enumerate(ids)}
    near = [0] * len(ids)
    for link in links:
        y, z = bit[link["y"]], bit[link["z"]]
        near[y] |= 1 << z
        near[z] |= 1 << y
    branches = [((), (1 << len(ids)) - 1, 0)]
    while branches:
        group, can_join, done = branches.pop()
        if not can_join | done:
            yield [ids[i] for i in group]
            continue
        pivot = max(_bits(can_join | done), key=lambda i: (near[i] & can_join).bit_count())
        for i in _bits(can_join & ~near[pivot]):
            branches.append(((*group, i), can_join & near[i], done & near[i]))
            can_join ^= 1 << i
            done |= 1 << i


def _bits(of: int) -> Iterator[int]:
    while of:
        low = of & -of
        yield low.bit_length() - 1
        of ^= low


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lowest, others = [], []

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(lowest, pa.int64()), pa.array(others, pa.list_(pa.int64()))], ["x", "others"])

    for batch in batches:
        for x, links in zip(batch.column("x"), batch.column("links")):
            for group in _groups_among(links.as_py()):
                lowest.append(x.as_py())
                others.append(group)
                if len(lowest) == _BATCH:
                    yield found()
                    lowest, others = [], []
    yield found()


def maximal_cliques(edges: DataFrame, a: str = "page_a", b: str = "page_b") -> DataFrame:
    """(``page_ids``, ``n_pages``) for each group of three or more linked vertices that no other vertex is linked to as a whole.

    ``page_ids`` is ascending.  Direction, repeats, self-links and links with a NULL end don't count.
    """
    corners = stored(triangles(edges, a, b), "triangles")
    links = corners.groupBy("x").agg(F.collect_list(F.struct("y", "z")).alias("links"))
    groups = links.mapInArrow(_search, "x long, others array<long>")
    groups = stored(groups.withColumn("group", F.monotonically_increasing_id()), "groups")

    # A vertex w below x extends a group if w, x and each of the others form a triangle.  Candidates come from
    # the one of the others that has the fewest triangles with x; where that is none, nothing extends the group.
    below = corners.select(F.col("x").alias("w"), F.col("y").alias("x"), F.col("z").alias("other"))
    members = groups.select("group", "x", F.explode("others").alias("other"))
    counted = members.join(below.groupBy("x", "other").agg(F.count("w").alias("n")), ["x", "other"], "left")
    fewest = counted.groupBy("group", "x").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "other")).alias("least"))
    fewest = fewest.where("least.n > 0").select("group", "x", F.col("least.other").alias("other"))
    candidates = fewest.join(below, ["x", "other"]).select("group", "w")
    joined = candidates.join(members, "group").join(below, ["w", "x", "other"]).groupBy("group", "w").agg(F.count("other").alias("n"))
    larger = joined.join(groups.select("group", F.size("others").alias("n")), ["group", "n"], "left_semi")
    whole = groups.join(larger, "group", "left_anti")
    page_ids = F.array_sort(F.array_append("others", F.col("x")))
    return whole.select(page_ids.alias("page_ids"), (F.size("others") + 1).alias("n_pages"))
