"""Graph algorithms on DataFrames.

A graph is a vertex table ``vertices(id)`` (plus attributes) and an edge table
``edges(src, dst)`` (plus attributes); edges may repeat (a multigraph) and may
be self links.  Iterative algorithms are loops of joins and aggregates over
these tables: each round sends messages along edges (a join on the sending
vertex), merges them per receiving vertex (an aggregate), and updates the
vertex table.  Parallel edges are merged into one weighted edge first, so a
round's cost follows the number of distinct links.  Lineage is cut with
reliable checkpoints every few rounds, and loops that stop at their round cap
without converging raise instead of returning a wrong answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qoscube.session import checkpoint_root

CHECKPOINT_EVERY = 4
#: Rounds of PageRank in one job.
ROUNDS_AT_ONCE = 8


class NotConverged(RuntimeError):
    """An iterative algorithm reached its round cap before converging."""


def _cut(df: DataFrame, round_no: int, every: int = CHECKPOINT_EVERY) -> DataFrame:
    """Checkpoint every few rounds so plans and lineage stay small."""
    if round_no % every == 0:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def vertex_ids(vertices: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Ids of the vertex table plus every id used by an edge."""
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id")))
    ids = ends if vertices is None else vertices.select("id").union(ends)
    return ids.distinct()


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Parallel edges merged: (src, dst, mult) with the number of copies."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))


def undirected_simple(edges: DataFrame) -> DataFrame:
    """Canonical undirected edges (a < b): direction ignored, self links and repeats dropped."""
    return (edges.filter(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())


def degrees(edges: DataFrame) -> DataFrame:
    """In-, out- and total degree of every vertex with at least one edge (multigraph)."""
    ends = edges.select(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")).unionByName(
        edges.select(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")))
    d = ends.groupBy("id").agg(F.sum("i").cast("bigint").alias("in_degree"),
                               F.sum("o").cast("bigint").alias("out_degree"))
    return d.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


# --------------------------------------------------------------------------- PageRank

def _rank_inputs(vertices: DataFrame | None, edges: DataFrame, reset: Column) -> tuple[DataFrame, DataFrame]:
    """Each vertex's first rank, and the links by which ranks travel: ``dst`` gets the share ``w`` of the rank of ``src``.

    Every vertex also has a link to itself without a share, so that none is lost between rounds.
    """
    ids = vertex_ids(vertices, edges)
    w = weighted_edges(edges)
    outdeg = w.groupBy("src").agg(F.sum("mult").alias("od"))
    shares = w.join(outdeg, "src").select("src", "dst", (F.col("mult") / F.col("od")).alias("w"))
    # As many parts as a shuffle makes, so that the links stay in place when ranks meet them.
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = shares.union(ids.select("id", "id", F.lit(0.0))).repartition(parts, "src").persist()
    return ids.select("id", reset.alias("rank"), reset.alias("change")), links


def _rank_rounds(ranks: DataFrame, links: DataFrame, reset: Column, damping: float, rounds: int) -> DataFrame:
    """``rank`` after ``rounds`` more rounds, and by how much the last one changed it (``change``).

    All rounds are one job, and each shuffles only the shares sent. A round is linear, so changes travel as ranks do.
    """
    for _ in range(rounds):
        sent = (links.join(ranks.withColumnRenamed("id", "src").hint("shuffle_hash"), "src")
                .groupBy(F.col("dst").alias("id")).agg(*[F.sum(F.col(c) * F.col("w")).alias(c) for c in ("rank", "change")]))
        ranks = sent.select("id", (reset + F.lit(damping) * F.col("rank")).alias("rank"), (F.lit(damping) * F.col("change")).alias("change"))
    return _cut(ranks, 0)


def pagerank_static(vertices: DataFrame | None, edges: DataFrame, rounds: int = 10,
                    reset: float = 0.15, source=None) -> DataFrame:
    """Unnormalised PageRank after a fixed number of synchronous rounds.

    r(v) = reset_v + (1 - reset) x sum over edges u->v of r(u) / outdeg(u); rank
    of vertices without out-links is lost.  Every vertex starts at its reset
    value: ``reset`` for all, or only for ``source`` when personalised.
    """
    first = F.lit(reset) if source is None else F.when(F.col("id") == F.lit(source), F.lit(reset)).otherwise(F.lit(0.0))
    ranks, links = _rank_inputs(vertices, edges, first)
    for done in range(0, rounds, ROUNDS_AT_ONCE):
        ranks = _rank_rounds(ranks, links, first, 1.0 - reset, min(ROUNDS_AT_ONCE, rounds - done))
    return ranks.select("id", "rank")


def pagerank_converged(vertices: DataFrame | None, edges: DataFrame, tol: float = 1e-4,
                       reset: float = 0.15, max_rounds: int = 500) -> DataFrame:
    """PageRank iterated until no rank changes by more than ``tol``.

    Several rounds are made at once; those in which the ranks settle are made again in smaller steps, to end with the right one.
    Raises :class:`NotConverged` when ``max_rounds`` is reached first.
    """
    ranks, links = _rank_inputs(vertices, edges, F.lit(reset))
    done, step = 0, ROUNDS_AT_ONCE
    while done < max_rounds:
        step = min(step, max_rounds - done)
        new = _rank_rounds(ranks, links, F.lit(reset), 1.0 - reset, step)
        change = new.agg(F.max(F.abs("change"))).first()[0]
        if change is not None and change > tol:
            ranks, done = new, done + step
        elif step == 1:
            return new.select("id", "rank")
        else:
            step //= 2
    raise NotConverged(f"PageRank did not converge within {max_rounds} rounds (tol {tol})")


def link_rank(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """Rank from distinct links, starting at 1.0 for pages with out-links.

    Each round every ranked page with out-links sends rank / (distinct
    targets) to each target; the new ranking holds exactly the pages that
    received something, with 0.15 + 0.85 x the received sum.
    """
    links = edges.select("src", "dst").distinct()
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("od"))
    wl = links.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("od")).alias("w")) \
              .repartition("src").persist()
    ranks = outdeg.select(F.col("src").alias("id"), F.lit(1.0).alias("rank"))
    for i in range(1, rounds + 1):
        contrib = (wl.join(ranks, wl["src"] == ranks["id"])
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("w")).alias("s")))
        ranks = _cut(contrib.select("id", (F.lit(0.15) + F.lit(0.85) * F.col("s")).alias("rank")), i)
    return ranks


# --------------------------------------------------------------------------- components

def connected_components(vertices: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Weakly connected components labelled by their smallest vertex id.

    Each round links every vertex's neighbours to the smallest of them, first the larger
    neighbours and then the smaller ones, until every component is a star around its smallest
    vertex.  Rounds grow with the logarithm of a component's size, so long chains end too, and
    a vertex with very many links is only ever reduced to a minimum, never gathered.
    """
    checkpoint_root(edges.sparkSession)
    links = undirected_simple(edges).select(F.col("b").alias("hi"), F.col("a").alias("lo")).checkpoint()
    before = None
    while (now := links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))")).first()) != before and now[0]:
        before = now
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        links = larger.join(least, "hi").select(F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"),
                                                F.col("m").alias("lo")).union(least).distinct().checkpoint()
    ids = vertex_ids(vertices, edges)
    return ids.join(links.withColumnRenamed("hi", "id"), "id", "left") \
        .select("id", F.coalesce("lo", "id").alias("component"))


def _propagate_min(active: DataFrame, edges: DataFrame, max_rounds: int) -> DataFrame:
    """Forward minimum-label propagation restricted to ``active`` vertices (id, label)."""
    labels = _cut(active, 0)
    frontier = labels
    for i in range(1, max_rounds + 1):
        msgs = (edges.join(frontier, edges["src"] == frontier["id"])
                .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("m")))
        improved = msgs.join(labels, "id").filter(F.col("m") < F.col("label")).select("id", F.col("m").alias("label"))
        improved = _cut(improved, 1, every=1)
        if improved.isEmpty():
            return labels
        labels = labels.join(improved.withColumnRenamed("label", "new"), "id", "left") \
                       .select("id", F.coalesce("new", "label").alias("label"))
        labels = _cut(labels, i, every=2)
        frontier = improved
    raise NotConverged("label propagation did not converge")


def strongly_connected_components(vertices: DataFrame | None, edges: DataFrame,
                                  max_phases: int = 1000, max_rounds: int = 1000) -> DataFrame:
    """Strongly connected components labelled by their smallest vertex id.

    Forward-backward colouring: each remaining vertex takes the smallest id
    that reaches it (forward propagation); a vertex whose colour is its own id
    is a root, and the vertices of that colour that reach the root (backward
    propagation inside the colour) form its component, whose smallest id is
    the root.  Finished vertices are removed and the phases repeat.
    """
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct().persist()
    remaining = _cut(vertex_ids(vertices, edges), 0)
    done = None
    for _ in range(max_phases):
        if remaining.isEmpty():
            break
        ids = remaining.select("id")
        sub = (e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
               .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
        colour = _propagate_min(ids.select("id", F.col("id").alias("label")), sub, max_rounds)
        colour = _cut(colour, 0)
        # Backward reachability to the root inside each colour: reached(v) = colour(v) for roots.
        c_src = colour.select(F.col("id").alias("src"), F.col("label").alias("cs"))
        c_dst = colour.select(F.col("id").alias("dst"), F.col("label").alias("cd"))
        same = sub.join(c_src, "src").join(c_dst, "dst").filter(F.col("cs") == F.col("cd")) \
                  .select(F.col("dst").alias("src"), F.col("src").alias("dst"))  # reversed
        reached = colour.filter(F.col("id") == F.col("label")).select("id", F.lit(True).alias("r"))
        reached = _cut(reached, 0)
        frontier = reached.select("id")
        for i in range(1, max_rounds + 1):
            nxt = (same.join(frontier, same["src"] == frontier["id"]).select(F.col("dst").alias("id")).distinct()
                   .join(reached, "id", "left_anti"))
            nxt = _cut(nxt, 1, every=1)
            if nxt.isEmpty():
                break
            reached = _cut(reached.unionByName(nxt.select("id", F.lit(True).alias("r"))), i, every=2)
            frontier = nxt
        else:
            raise NotConverged("backward reachability did not converge")
        finished = colour.join(reached.select("id"), "id", "left_semi").select("id", F.col("label").alias("component"))
        finished = _cut(finished, 0)
        done = finished if done is None else _cut(done.unionByName(finished), 0)
        remaining = _cut(remaining.join(finished.select("id"), "id", "left_anti"), 0)
    else:
        raise NotConverged(f"strong components did not finish within {max_phases} phases")
    return done


# --------------------------------------------------------------------------- triangles, paths, labels

def triangle_counts(vertices: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the undirected simple graph (0 when none).

    Edges are oriented from lower to higher (degree, id) so each triangle is
    found once, from its lowest vertex, and no vertex expands more than about
    sqrt(2m) out-neighbours into wedges.
    """
    und = undirected_simple(edges).persist()
    deg = (und.select(F.col("a").alias("id")).union(und.select(F.col("b").alias("id")))
           .groupBy("id").agg(F.count(F.lit(1)).alias("d")))
    da = deg.select(F.col("id").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("id").alias("b"), F.col("d").alias("db"))
    o = und.join(da, "a").join(db, "b")
    lower_a = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = o.select(F.when(lower_a, F.col("a")).otherwise(F.col("b")).alias("u"),
                        F.when(lower_a, F.col("b")).otherwise(F.col("a")).alias("v")).persist()
    x = oriented.select(F.col("u"), F.col("v").alias("x"))
    y = oriented.select(F.col("u"), F.col("v").alias("y"))
    wedges = x.join(y, "u").filter(F.col("x") < F.col("y"))
    tri = wedges.join(und.select(F.col("a").alias("x"), F.col("b").alias("y")), ["x", "y"])
    per_vertex = (tri.select(F.explode(F.array("u", "x", "y")).alias("id"))
                  .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    ids = vertex_ids(vertices, edges)
    return ids.join(per_vertex, "id", "left").select(
        "id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))


def bfs_hops(edges: DataFrame, sources: list[int], reverse: bool = False, max_rounds: int = 10000) -> DataFrame:
    """Fewest hops (source, id, hops) from each source, following edges (or reversed edges).

    A frontier search: each round joins only the newly reached vertices with
    the edges and keeps vertices not reached before for that source.
    """
    e = edges.select("src", "dst").distinct()
    if reverse:
        e = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    e = e.repartition("src").persist()
    spark = edges.sparkSession
    seen = spark.createDataFrame([(int(s), int(s), 0) for s in sources], "source long, id long, hops int")
    seen = _cut(seen, 0)
    frontier = seen
    for i in range(1, max_rounds + 1):
        nxt = (frontier.join(e, frontier["id"] == e["src"]).select("source", F.col("dst").alias("id"))
               .distinct().join(seen.select("source", "id"), ["source", "id"], "left_anti")
               .select("source", "id", F.lit(i).alias("hops")))
        nxt = _cut(nxt, 1, every=1)
        if nxt.isEmpty():
            return seen
        seen = _cut(seen.unionByName(nxt), i, every=2)
        frontier = nxt
    raise NotConverged("breadth-first search did not finish")


def label_propagation(vertices: DataFrame | None, edges: DataFrame, steps: int = 5) -> DataFrame:
    """Synchronous label propagation over edges in both directions.

    Every vertex starts with its own id; each step it takes the label most
    frequent among its neighbours' labels (each edge copy counts once per
    direction), ties to the smallest label.  Isolated vertices keep theirs.
    """
    e = edges.filter(F.col("src") != F.col("dst"))
    both = e.select("src", "dst").union(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult")).repartition("src").persist()
    labels = _cut(vertex_ids(vertices, edges).select("id", F.col("id").alias("label")), 0)
    for i in range(1, steps + 1):
        counts = (both.join(labels, both["src"] == labels["id"])
                  .groupBy(F.col("dst").alias("id"), "label").agg(F.sum("mult").alias("n")))
        best = counts.groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("nn"), F.col("label").alias("l")))
                                        .alias("b"))
        labels = labels.join(best, "id", "left").select("id", F.coalesce(F.col("b.l"), F.col("label")).alias("label"))
        labels = _cut(labels, i, every=2)
    return labels
