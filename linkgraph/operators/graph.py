"""Iterative graph algorithms on edge DataFrames.

Every algorithm is a loop of joins and aggregates.  After each round the
working set is written as Parquet under the session's shared checkpoint folder
(see :func:`linkgraph.session.checkpoint_dir`) and read back, which cuts the
lineage so plans stay small and a lost executor costs one round, not the whole
computation.  Static inputs read by every round are checkpointed once.  Loops
stop on a convergence test computed by Spark
(one small aggregate per round); no vertex or edge list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.session import checkpointed, scratch_path


def _cut(df: DataFrame) -> DataFrame:
    """Materialise loop state as Parquet in a fresh folder under the checkpoint folder.

    Reading it back starts a new lineage whose size estimate is the file
    size.  (A checkpoint would keep the estimate of the plan that produced
    it, and state rebuilt from itself every round would compound that
    estimate round after round.)
    """
    path = scratch_path(df.sparkSession, "state")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _keep(df: DataFrame) -> DataFrame:
    """Checkpoint a static input that every round reads."""
    return checkpointed(df)


def _fingerprint(df: DataFrame, *cols: str) -> tuple:
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*cols).cast("decimal(38,0)"))).collect()[0]
    return tuple(row)


def _undirected(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct undirected edges as (u, v) with u > v; self-loops and NULLs dropped."""
    x, y = F.col(a), F.col(b)
    return (
        edges.where(x.isNotNull() & y.isNotNull() & (x != y))
        .select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v"))
        .distinct()
    )


# --- connected components -----------------------------------------------------

def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.min("v").alias("mn")).select("u", F.least("u", "mn").alias("m"))
    out = both.join(m, "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("u"), F.col("m").alias("v")
    )
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    leaves = e.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    out = leaves.unionByName(centre)
    return _undirected(out, "a", "b")


def connected_components(edges: DataFrame, a: str = "page_a", b: str = "page_b") -> DataFrame:
    """(``page_id``, ``component_id`` = smallest id in the component) for every vertex on an edge.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) shrink
    every component to a star around its smallest vertex in O(log^2 n) rounds;
    the loop stops when a round leaves the edge set unchanged.
    """
    e = _cut(_undirected(edges, a, b))
    prev = _fingerprint(e, "u", "v")
    while True:
        e = _cut(_small_star(_large_star(e)))
        fp = _fingerprint(e, "u", "v")
        if fp == prev:
            break
        prev = fp
    ends = e.select(F.col("u").alias("page_id"), F.col("v").alias("c")).unionByName(
        e.select(F.col("v").alias("page_id"), F.col("v").alias("c"))
    )
    return ends.groupBy("page_id").agg(F.min("c").alias("component_id"))


def component_sizes(labels: DataFrame, comp: str, size: str) -> DataFrame:
    """Attach the size of each vertex's component with an aggregate and a join (no window)."""
    sizes = labels.groupBy(comp).agg(F.count(F.lit(1)).alias(size))
    return labels.join(sizes, comp)


# --- reachability ---------------------------------------------------------------

def bfs_distances(edges: DataFrame, seed: DataFrame, src: str = "source_id", dst: str = "target_id") -> DataFrame:
    """Shortest directed distance from the seed (a one-row ``page_id`` frame) to every reachable page.

    The edge list is partitioned by source once; each level joins only the
    current frontier against it.  No depth limit: the loop ends when a level
    adds no new page.
    """
    e = _keep(
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .select(F.col(src).alias("s"), F.col(dst).alias("t"))
        .distinct()
        .repartition("s")
    )
    dist = _cut(seed.select("page_id", F.lit(0).alias("distance")))
    frontier = dist
    level = 0
    while True:
        level += 1
        nxt = (
            e.join(frontier.select(F.col("page_id").alias("s")), "s")
            .select(F.col("t").alias("page_id"))
            .distinct()
            .join(dist.select("page_id"), "page_id", "left_anti")
            .select("page_id", F.lit(level).alias("distance"))
        )
        frontier = _cut(nxt)
        if frontier.isEmpty():
            break
        dist = _cut(dist.unionByName(frontier))
    return dist


def strongly_connected(edges: DataFrame, src: str = "source_id", dst: str = "target_id") -> DataFrame:
    """(``page_id``, ``scc_id`` = smallest id in its strongly connected component).

    Colouring method: propagate the smallest id forward along edges until
    stable; a vertex whose colour is its own id is a root, and the vertices
    of the same colour that reach it backwards form its component.  Found
    components are removed and the rest is coloured again.  Before each pass,
    vertices without an in- or out-edge among the remaining ones are peeled
    off as single-vertex components.
    """
    e = _cut(
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        .select(F.col(src).alias("s"), F.col(dst).alias("t"))
        .distinct()
    )
    verts = _cut(
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .select(F.explode(F.array(F.col(src), F.col(dst))).alias("id"))
        .distinct()
    )
    found = None
    while not verts.isEmpty():
        # peel vertices with no in-edge or no out-edge among the remaining ones
        for _ in range(3):
            has_out = e.select(F.col("s").alias("id")).distinct()
            has_in = e.select(F.col("t").alias("id")).distinct()
            core = verts.join(has_out, "id", "left_semi").join(has_in, "id", "left_semi")
            peeled = verts.join(core, "id", "left_anti").select("id", F.col("id").alias("scc_id"))
            peeled = _cut(peeled)
            if peeled.isEmpty():
                break
            found = peeled if found is None else _cut(found.unionByName(peeled))
            verts = _cut(core)
            e = _cut(e.join(verts.select(F.col("id").alias("s")), "s", "left_semi")
                     .join(verts.select(F.col("id").alias("t")), "t", "left_semi"))
        if verts.isEmpty():
            break
        # forward colouring: colour(v) = smallest id that reaches v
        colour = verts.select("id", F.col("id").alias("c"))
        changed = colour
        while True:
            msgs = e.join(changed.select(F.col("id").alias("s"), "c"), "s").groupBy(
                F.col("t").alias("id")
            ).agg(F.min("c").alias("m"))
            better = msgs.join(colour, "id").where(F.col("m") < F.col("c")).select(
                "id", F.col("m").alias("c")
            )
            better = _cut(better)
            if better.isEmpty():
                break
            colour = _cut(
                colour.join(better.withColumnRenamed("c", "nc"), "id", "left").select(
                    "id", F.coalesce("nc", "c").alias("c")
                )
            )
            changed = better
        # backward search from each root within its colour
        reached = _cut(colour.where(F.col("id") == F.col("c")))
        frontier = reached
        while True:
            back = e.join(frontier.select(F.col("id").alias("t"), F.col("c").alias("fc")), "t").select(
                F.col("s").alias("id"), "fc"
            )
            nxt = (
                back.join(colour, "id")
                .where(F.col("c") == F.col("fc"))
                .select("id", "c")
                .distinct()
                .join(reached.select("id"), "id", "left_anti")
            )
            frontier = _cut(nxt)
            if frontier.isEmpty():
                break
            reached = _cut(reached.unionByName(frontier))
        comp = reached.select("id", F.col("c").alias("scc_id"))
        found = comp if found is None else _cut(found.unionByName(comp))
        verts = _cut(verts.join(comp, "id", "left_anti"))
        e = _cut(e.join(comp.select(F.col("id").alias("s")), "s", "left_anti")
                 .join(comp.select(F.col("id").alias("t")), "t", "left_anti"))
    if found is None:
        found = verts.select("id", F.col("id").alias("scc_id"))
    return found.select(F.col("id").alias("page_id"), "scc_id")


# --- scores ---------------------------------------------------------------------

#: Linked vertices in one row of :func:`_link_lists`.
LIST_LENGTH = 10_000


def _link_lists(vertices: DataFrame, edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(``id``, ``to``, ``deg``): for every vertex the vertices it links to, with itself at the end, and their number.

    Rounds over these lists join a row per vertex instead of one per edge.  Longer lists than ``LIST_LENGTH`` are
    dealt to several rows, each of them with the vertex itself.
    """
    e = edges.select(F.col(src).alias("id"), F.col(dst).alias("t"))
    deg = e.groupBy("id").agg(F.count("t").alias("deg"))
    part = F.pmod(F.xxhash64("t"), F.ceil(F.col("deg") / LIST_LENGTH))
    lists = e.join(deg, "id").groupBy("id", "deg", part.alias("part")).agg(F.collect_list("t").alias("to"))
    every = vertices.select(F.col("page_id").alias("id")).join(lists, "id", "left")
    none = F.array().cast("array<bigint>")
    return _cut(every.select("id", F.array_append(F.coalesce("to", none), F.col("id")).alias("to"), "deg"))


def _received(lists: DataFrame, values: DataFrame, sent: Column, keep: Column | None = None) -> DataFrame:
    """(``id``, ``got``): for every vertex the sum of what ``sent`` gives for the vertices that link to it.

    ``values`` has a row per ``id``.  What ``keep`` gives for a vertex itself is passed on as ``kept``.
    """
    # Hashed, the values need no order, so the lists needn't be sorted in every round.
    each = lists.join(values.hint("shuffle_hash"), "id").select(
        "id", F.explode("to").alias("t"), sent.alias("sent"), *([] if keep is None else [keep.alias("keep")])
    )
    own = F.col("t") == F.col("id")
    kept = [] if keep is None else [F.max(F.when(own, F.col("keep"))).alias("kept")]
    return each.groupBy(F.col("t").alias("id")).agg(F.sum(F.when(own, 0.0).otherwise(F.col("sent"))).alias("got"), *kept)


def page_rank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-6,
    block: int = 8,
    src: str = "source_id",
    dst: str = "target_id",
) -> DataFrame:
    """PageRank with uniform teleport; pages without out-links spread their score evenly.

    ``vertices`` has ``page_id``; ``edges`` must be distinct, without
    self-edges or NULLs.  Redistributing the dangling pages' score adds the
    same amount to every page, so the scores are proportional to the solution
    of x = (1-d)/N + d * A^T x, which needs no global sum per round; one sum at
    the end scales x to total 1.  Rounds run in blocks of ``block`` between
    checkpoints, until no score moves by more than ``tol`` relative to itself
    between consecutive rounds (the remaining error is then below about
    ``tol`` * d / (1 - d)).
    """
    v = _cut(vertices.select("page_id").distinct())
    n = v.count()
    lists = _link_lists(v, edges, src, dst)
    x = v.select(F.col("page_id").alias("id"), F.lit(1.0 / n).alias("x"))
    base = (1.0 - damping) / n
    while True:
        for r in range(block):
            # the last round keeps the value before it, to see how far it moved
            got = _received(lists, x, F.col("x") / F.col("deg"), F.col("x") if r == block - 1 else None)
            x = got.select("id", (F.lit(base) + damping * F.col("got")).alias("x"), *[F.col("kept").alias("p")] * (r == block - 1))
        moved = _cut(x)
        delta = moved.agg(F.max(F.abs(F.col("x") - F.col("p")) / F.col("x"))).collect()[0][0]
        x = moved.select("id", "x")
        if delta is None or delta < tol:
            break
    total = x.agg(F.sum("x")).collect()[0][0]
    return x.select(F.col("id").alias("page_id"), (F.col("x") / F.lit(total)).alias("rank"))


def hits(
    edges: DataFrame, tol: float = 1e-13, block: int = 8, max_rounds: int = 20_000,
    src: str = "source_id", dst: str = "target_id",
) -> DataFrame:
    """Hub and authority scores by alternating updates from all-ones hubs, each scaled to sum 1.

    Vertices are the ids on ``edges`` (distinct, no self-edges or NULLs).
    Scaling does not change the direction of the iterates, so the vectors are
    rescaled once per block of ``block`` rounds; the loop stops when neither
    moves by more than ``tol`` between blocks.  Scores that still move after
    ``max_rounds`` raise an error rather than being returned.
    """
    e = _cut(edges.select(F.col(src).alias("s"), F.col(dst).alias("t")))
    verts = _cut(e.select(F.explode(F.array("s", "t")).alias("page_id")).distinct())
    onward, back = _link_lists(verts, e, "s", "t"), _link_lists(verts, e, "t", "s")
    hub = _cut(verts.select("page_id", F.lit(1.0).alias("h")))
    auth = verts.select("page_id", F.lit(0.0).alias("a"))
    rounds = 0
    while True:
        h = hub.withColumnRenamed("page_id", "id")
        for r in range(block):
            a = _received(onward, h, F.col("h")).withColumnRenamed("got", "a")
            # the last round keeps the authorities that its hubs come from
            h = _received(back, a, F.col("a"), F.col("a") if r == block - 1 else None).withColumnRenamed("got", "h")
        both = _cut(h.select(F.col("id").alias("page_id"), "h", F.col("kept").alias("a")))
        totals = both.agg(F.sum("h"), F.sum("a")).collect()[0]
        scaled = _cut(both.select(
            "page_id", (F.col("h") / F.lit(totals[0])).alias("h"), (F.col("a") / F.lit(totals[1])).alias("a")
        ))
        rounds += block
        delta = scaled.join(hub.withColumnRenamed("h", "ph"), "page_id").join(
            auth.withColumnRenamed("a", "pa"), "page_id"
        ).agg(F.max(F.greatest(F.abs(F.col("h") - F.col("ph")), F.abs(F.col("a") - F.col("pa"))))).collect()[0][0]
        hub = scaled.select("page_id", "h")
        auth = scaled.select("page_id", "a")
        if delta is None or delta < tol:
            break
        if rounds >= max_rounds:
            raise RuntimeError(f"hub and authority scores still move by {delta} after {rounds} rounds")
    return scaled.select("page_id", F.col("h").alias("hub"), F.col("a").alias("authority"))


# --- cores and triangles ----------------------------------------------------------

def core_numbers(edges: DataFrame, a: str = "page_a", b: str = "page_b") -> DataFrame:
    """Core number of every vertex of an undirected graph.

    Each vertex starts from its degree and repeatedly lowers its estimate to
    the h-index of its neighbours' estimates (Montresor et al., 2013) until no
    estimate changes.  The h-index is computed from counts per distinct
    neighbour estimate, never from a gathered neighbour list.  The adjacency
    is partitioned by neighbour once, so each round shuffles only estimates
    and their counts.
    """
    u = _undirected(edges, a, b)
    adj = _keep(u.unionByName(u.select(F.col("v").alias("u"), F.col("u").alias("v"))).repartition("v"))
    est = _cut(adj.groupBy(F.col("u").alias("id")).agg(F.count(F.lit(1)).alias("k")))
    while True:
        nb = adj.join(est.select(F.col("id").alias("v"), F.col("k").alias("kv")), "v")
        counts = nb.groupBy("u", "kv").agg(F.count(F.lit(1)).alias("n"))
        w = Window.partitionBy("u").orderBy(F.desc("kv")).rowsBetween(Window.unboundedPreceding, 0)
        h = counts.select("u", F.least("kv", F.sum("n").over(w)).alias("h")).groupBy(
            F.col("u").alias("id")
        ).agg(F.max("h").alias("h"))
        new = _cut(est.join(h, "id").select("id", F.least("k", "h").alias("k"), F.col("k").alias("old")))
        est = new.select("id", "k")
        if new.where(F.col("k") != F.col("old")).isEmpty():
            break
    return est.select(F.col("id").alias("page_id"), F.col("k").cast("int").alias("core_number"))


def triangles(edges: DataFrame, a: str = "page_a", b: str = "page_b") -> DataFrame:
    """(``x``, ``y``, ``z``) for each triangle of an undirected graph, in ascending order of (degree, id).

    Edges are oriented from the endpoint of lower (degree, id) to the higher
    one; every triangle is then found once, as a wedge at its lowest vertex
    closed by the third edge.  With this orientation no vertex has more than
    about sqrt(2m) out-edges, so the wedge join stays near O(m^1.5) even
    around hub pages.
    """
    u = _cut(_undirected(edges, a, b))
    ends = u.select(F.explode(F.array("u", "v")).alias("id"))
    deg = ends.groupBy("id").agg(F.count(F.lit(1)).alias("d"))
    du = deg.select(F.col("id").alias("u"), F.col("d").alias("du"))
    dv = deg.select(F.col("id").alias("v"), F.col("d").alias("dv"))
    ranked = u.join(du, "u").join(dv, "v")
    u_low = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    oriented = _cut(ranked.select(
        F.when(u_low, F.col("u")).otherwise(F.col("v")).alias("x"),
        F.when(u_low, F.col("v")).otherwise(F.col("u")).alias("y"),
    ))
    wedges = oriented.select("x", F.col("y").alias("p")).join(oriented.select("x", F.col("y").alias("q")), "x").where("p < q")
    closing = oriented.select(
        F.least("x", "y").alias("p"), F.greatest("x", "y").alias("q"), F.col("x").alias("y"), F.col("y").alias("z")
    )
    return wedges.join(closing, ["p", "q"]).select("x", "y", "z")


def triangle_counts(edges: DataFrame, a: str = "page_a", b: str = "page_b") -> DataFrame:
    """Triangles through each vertex of an undirected graph (vertices in none are omitted)."""
    corners = triangles(edges, a, b).select(F.explode(F.array("x", "y", "z")).alias("page_id"))
    return corners.groupBy("page_id").agg(F.count(F.lit(1)).alias("n_triangles"))


# --- redirect chains ------------------------------------------------------------------

def simple_cycles(edges: DataFrame, src: str = "s", dst: str = "t") -> DataFrame:
    """Every directed simple cycle (self-loops included), one row per member.

    Columns ``page_id``, ``cycle_id`` (smallest member) and ``cycle_length``.
    Paths are grown from each vertex through larger vertices only, so every
    cycle is found once, from its smallest member.  Meant for sparse graphs of
    small out-degree such as redirects, where paths die out within a few steps.
    """
    e = _cut(
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .select(F.col(src).alias("s"), F.col(dst).alias("t"))
        .distinct()
    )
    paths = e.where(F.col("t") >= F.col("s")).select(
        F.col("s").alias("start"), F.col("t").alias("cur"), F.array("s").alias("path")
    )
    paths = _cut(paths)
    cycles = None
    while not paths.isEmpty():
        closed = paths.where(F.col("cur") == F.col("start")).select("start", "path")
        cycles = closed if cycles is None else cycles.unionByName(closed)
        open_ = paths.where(F.col("cur") != F.col("start"))
        paths = _cut(
            open_.join(e.withColumnRenamed("s", "cur"), "cur")
            .where((F.col("t") >= F.col("start")) & ~F.array_contains("path", F.col("cur")))
            .select("start", F.col("t").alias("cur"), F.array_append("path", F.col("cur")).alias("path"))
        )
    if cycles is None:
        return e.sparkSession.createDataFrame([], "page_id long, cycle_id long, cycle_length int")
    members = cycles.select(
        F.col("start").alias("cycle_id"),
        F.size("path").cast("int").alias("cycle_length"),
        F.explode("path").alias("page_id"),
    )
    return members.select("page_id", "cycle_id", "cycle_length").distinct()


def redirect_closure(rmap: DataFrame) -> DataFrame:
    """Follow each redirect to its final page: status ``ok``, ``ambiguous`` or ``loop``.

    ``rmap`` is the one-hop map ``R``.  A source with several destinations is
    ambiguous; among the others each page has one successor, so a walk that
    revisits a page has entered a cycle, and the number of distinct pages on
    it is the steps taken to reach the cycle plus the cycle's length.  All
    walks advance together, one hop per round, until every one has stopped.
    """
    r = rmap.where(F.col("resolved_source_id").isNotNull()).select(
        F.col("resolved_source_id").alias("s"), F.col("resolved_target_id").alias("t")
    )
    outd = r.groupBy("s").agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("t"))
    nxt = _cut(outd.select("s", F.when(F.col("n") == 1, F.col("t")).alias("next"),
                           (F.col("n") > 1).alias("ambiguous")))
    cyc = simple_cycles(nxt.where(~F.col("ambiguous")).select(F.col("s"), F.col("next").alias("t")))
    on_cycle = _cut(cyc.groupBy("page_id").agg(F.min("cycle_length").alias("clen")))
    walks = nxt.select(F.col("s").alias("redirect_id"), F.col("s").alias("cur"), F.lit(0).alias("steps"))
    done = None
    while True:
        state = walks.join(nxt.withColumnRenamed("s", "cur"), "cur", "left").join(
            on_cycle.withColumnRenamed("page_id", "cur"), "cur", "left"
        )
        stop = (
            F.when(F.col("ambiguous").isNull(), F.lit("ok"))
            .when(F.col("ambiguous"), F.lit("ambiguous"))
            .when(F.col("clen").isNotNull(), F.lit("loop"))
        )
        state = _cut(state.withColumn("status", stop))
        finished = state.where(F.col("status").isNotNull()).select(
            "redirect_id",
            F.when(F.col("status") == "ok", F.col("cur")).alias("final_id"),
            F.when(F.col("status") == "ok", F.col("steps"))
            .when(F.col("status") == "loop", F.col("steps") + F.col("clen"))
            .cast("int")
            .alias("hops"),
            "status",
        )
        done = finished if done is None else done.unionByName(finished)
        walks = state.where(F.col("status").isNull()).select(
            "redirect_id", F.col("next").alias("cur"), (F.col("steps") + 1).alias("steps")
        )
        if walks.isEmpty():
            break
    return done


# --- two-hop reach ----------------------------------------------------------------------

def two_hop_reach(edges: DataFrame, heavy_in_degree: int = 1000, src: str = "source_id",
                  dst: str = "target_id") -> DataFrame:
    """Per source page: distinct pages at one click, and other pages within two clicks.

    Exact, without expanding every path through heavily linked pages.  A
    middle page with in-degree below ``heavy_in_degree`` is expanded as usual
    (its in-links times its out-links, at most ``heavy_in_degree`` rows per
    out-link).  A heavy middle is never expanded per source: sources are
    grouped by the set of heavy pages they link to, each distinct set's
    union of out-links is built once, and a source's count is

        |union minus itself| + |pages reached otherwise, not in the union, not itself|

    where the second term is one anti-join against the union.  ``edges`` must
    be free of NULLs and self-edges.
    """
    e = _cut(edges.select(F.col(src).alias("s"), F.col(dst).alias("t")).distinct())
    indeg = e.groupBy(F.col("t").alias("m")).agg(F.count(F.lit(1)).alias("indeg"))
    heavy = _cut(indeg.where(F.col("indeg") >= heavy_in_degree).select("m"))
    reach1 = e.groupBy("s").agg(F.count(F.lit(1)).alias("reach_1"))
    # pages reached through light middles, and directly
    light_first = e.join(heavy.select(F.col("m").alias("t")), "t", "left_anti").select("s", F.col("t").alias("m"))
    second = light_first.join(e.select(F.col("s").alias("m"), F.col("t")), "m").select("s", "t")
    reached = e.unionByName(second).where(F.col("s") != F.col("t")).distinct()
    # heavy-link signatures and their unions
    sig = e.join(heavy.select(F.col("m").alias("t")), "t", "left_semi").groupBy("s").agg(
        F.array_sort(F.collect_list("t")).alias("sig")
    ).select("s", F.xxhash64("sig").alias("sig_id"), "sig")
    sigs = _cut(sig.select("sig_id", "sig").distinct())
    union = _cut(
        sigs.select("sig_id", F.explode("sig").alias("h"))
        .join(e.select(F.col("s").alias("h"), "t"), "h")
        .select("sig_id", "t")
        .distinct()
    )
    union_size = union.groupBy("sig_id").agg(F.count(F.lit(1)).alias("u"))
    src_sig = sig.select("s", "sig_id")
    self_in_union = src_sig.join(union.select("sig_id", F.col("t").alias("s")), ["sig_id", "s"], "left_semi").select(
        "s", F.lit(1).alias("self_in")
    )
    outside = (
        reached.join(src_sig, "s", "left")
        .join(union, ["sig_id", "t"], "left_anti")
        .groupBy("s")
        .agg(F.count(F.lit(1)).alias("rest"))
    )
    out = (
        reach1.join(src_sig, "s", "left")
        .join(union_size, "sig_id", "left")
        .join(self_in_union, "s", "left")
        .join(outside, "s", "left")
    )
    reach2 = (
        F.coalesce("u", F.lit(0)) - F.coalesce("self_in", F.lit(0)) + F.coalesce("rest", F.lit(0))
    ).cast("long")
    return out.select(F.col("s").alias("page_id"), F.col("reach_1").cast("long").alias("reach_1"),
                      reach2.alias("reach_2"))


# --- co-citation ----------------------------------------------------------------------

def cocited_pairs(edges: DataFrame, min_count: int = 50, heavy_out_degree: int = 1000,
                  src: str = "source_id", dst: str = "target_id") -> DataFrame:
    """Pairs ``page_a < page_b`` linked together by at least ``min_count`` distinct pages.

    Exact.  Targets with fewer than ``min_count`` in-links cannot qualify and
    are dropped first.  A linking page with fewer than ``heavy_out_degree``
    remaining out-links ("light") contributes its pairs directly, at most
    ``heavy_out_degree`` rows per link.  The few heavy linking pages are never
    expanded into pairs: each target gets the sorted list of heavy pages
    linking it, and

    * pairs seen among light pages add the size of the intersection of the
      two lists;
    * pairs never seen among light pages qualify only if their lists share at
      least ``min_count`` heavy pages; such pairs are found between distinct
      lists (grouped targets share a list), and every pair produced this way
      is part of the result.
    """
    e = edges.select(F.col(src).alias("s"), F.col(dst).alias("t")).where(
        F.col("s").isNotNull() & F.col("t").isNotNull() & (F.col("s") != F.col("t"))
    ).distinct()
    popular = e.groupBy("t").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count).select("t")
    e = _keep(e.join(popular, "t", "left_semi"))
    outdeg = e.groupBy("s").agg(F.count(F.lit(1)).alias("d"))
    heavy_src = outdeg.where(F.col("d") >= heavy_out_degree).select("s")
    light_e = e.join(heavy_src, "s", "left_anti")
    heavy_e = e.join(heavy_src, "s", "left_semi")
    light = (
        light_e.select("s", F.col("t").alias("page_a"))
        .join(light_e.select("s", F.col("t").alias("page_b")), "s")
        .where(F.col("page_a") < F.col("page_b"))
        .groupBy("page_a", "page_b")
        .agg(F.count(F.lit(1)).alias("n_light"))
    )
    sig = _cut(heavy_e.groupBy("t").agg(F.array_sort(F.collect_list("s")).alias("sig")))
    sa = sig.select(F.col("t").alias("page_a"), F.col("sig").alias("sa"))
    sb = sig.select(F.col("t").alias("page_b"), F.col("sig").alias("sb"))
    empty = F.array().cast("array<bigint>")
    seen = light.join(sa, "page_a", "left").join(sb, "page_b", "left").select(
        "page_a", "page_b",
        (F.col("n_light") + F.size(F.array_intersect(F.coalesce("sa", empty), F.coalesce("sb", empty))))
        .alias("cocitations"),
    ).where(F.col("cocitations") >= min_count)
    big = sig.where(F.size("sig") >= min_count).select("t", "sig", F.xxhash64("sig").alias("sig_id"))
    lists = _cut(big.select("sig_id", "sig").distinct())
    members = big.select("sig_id", "t")
    by_source = lists.select("sig_id", F.explode("sig").alias("h"))
    list_pairs = (
        by_source.select(F.col("sig_id").alias("id1"), "h")
        .join(by_source.select(F.col("sig_id").alias("id2"), "h"), "h")
        .where(F.col("id1") <= F.col("id2"))
        .groupBy("id1", "id2")
        .agg(F.count(F.lit(1)).alias("overlap"))
        .where(F.col("overlap") >= min_count)
    )
    heavy_only = (
        list_pairs.join(members.select(F.col("sig_id").alias("id1"), F.col("t").alias("x")), "id1")
        .join(members.select(F.col("sig_id").alias("id2"), F.col("t").alias("y")), "id2")
        .where(F.col("x") != F.col("y"))
        .select(F.least("x", "y").alias("page_a"), F.greatest("x", "y").alias("page_b"),
                F.col("overlap").alias("cocitations"))
        .distinct()
        .join(light.select("page_a", "page_b"), ["page_a", "page_b"], "left_anti")
    )
    return seen.unionByName(heavy_only).select(
        "page_a", "page_b", F.col("cocitations").cast("long").alias("cocitations")
    )
