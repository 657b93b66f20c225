"""Jobs over the programme-guide navigation graph.

Vertices are guide pages (``guide_pages``) plus any page id used by a link;
edges are ``guide_links`` rows, directed, possibly repeated or self links.
"""

from __future__ import annotations

from pyspark.ml.clustering import PowerIterationClustering
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qoscube.functions.numbers import parse_integer
from qoscube.functions.times import parse_log_time
from qoscube.operators import graph as G
from qoscube.operators.ranking import with_next
from qoscube.session import scratch_path
from qoscube.sources.files import read_edge_list, write_edge_list
from qoscube.sources.logs import read_messages, valid_records
from qoscube.sources.tables import read_table

HOME_PAGES = [1001, 1002, 1003, 1004, 1005]


def pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "guide_pages")


def links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guide links as edges (src, dst, slot, link_kind)."""
    return read_table(spark, base_dir, "guide_links").select(
        F.col("from_page_id").alias("src"), F.col("to_page_id").alias("dst"), "slot", "link_kind")


def _vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages(spark, base_dir).select(F.col("page_id").alias("id"))


def build_graph(page_rows: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices with defaults for unknown pages, and parallel links merged into counted edges."""
    known = page_rows.select(F.col("page_id").alias("id"), "page_type", "platform", F.lit(True).alias("known"))
    ids = G.vertex_ids(known.select("id"), edges)
    vertices = ids.join(known, "id", "left").select(
        "id", F.coalesce("page_type", F.lit("unknown")).alias("page_type"), "platform",
        F.coalesce("known", F.lit(False)).alias("known"))
    merged = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"),
                                             F.array_sort(F.collect_set("link_kind")).alias("kinds"))
    k = known.select("id")
    out = (merged.join(k.select(F.col("id").alias("src"), F.lit(True).alias("from_known")), "src", "left")
           .join(k.select(F.col("id").alias("dst"), F.lit(True).alias("to_known")), "dst", "left"))
    edges_out = out.select(F.col("src").alias("from_page_id"), F.col("dst").alias("to_page_id"), "n", "kinds",
                           F.coalesce("from_known", F.lit(False)).alias("from_known"),
                           F.coalesce("to_known", F.lit(False)).alias("to_known"))
    return vertices, edges_out


# The counted edge list as plain SQL over ``guide_pages`` and ``guide_links``.
GUIDE_GRAPH_BUILD_SQL = """
SELECT l.from_page_id, l.to_page_id, CAST(count(*) AS BIGINT) AS n,
       list_sort(list_distinct(list(l.link_kind))) AS kinds,
       bool_or(f.page_id IS NOT NULL) AS from_known, bool_or(t.page_id IS NOT NULL) AS to_known
FROM guide_links l
LEFT JOIN (SELECT DISTINCT page_id FROM guide_pages) f ON l.from_page_id = f.page_id
LEFT JOIN (SELECT DISTINCT page_id FROM guide_pages) t ON l.to_page_id = t.page_id
GROUP BY l.from_page_id, l.to_page_id
"""


def guide_graph_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted, merged guide links with whether each end is a known page."""
    return build_graph(pages(spark, base_dir), links(spark, base_dir))[1]


# Degrees of the link multigraph as plain SQL over the table ``guide_links``.
GUIDE_DEGREES_SQL = """
WITH ends AS (
    SELECT to_page_id AS page_id, 1 AS i, 0 AS o FROM guide_links
    UNION ALL
    SELECT from_page_id AS page_id, 0 AS i, 1 AS o FROM guide_links)
SELECT page_id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree,
       CAST(count(*) AS BIGINT) AS degree
FROM ends
GROUP BY page_id
"""


def guide_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-, out- and total degree of each linked page."""
    return G.degrees(links(spark, base_dir)).withColumnRenamed("id", "page_id")


def live_neighbours(page_rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Neighbour lists of live pages within the subgraph of live pages."""
    live = page_rows.filter(F.col("status") == "live").select(F.col("page_id").alias("id"), "title")
    ids = live.select("id")
    sub = (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
           .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi").select("src", "dst"))
    outs = sub.groupBy(F.col("src").alias("id")).agg(F.array_sort(F.collect_list("dst")).alias("out_ids"))
    ins = sub.groupBy(F.col("dst").alias("id")).agg(F.array_sort(F.collect_list("src")).alias("in_ids"))
    # Longest neighbour title: per edge end, then the maximum per page.
    tl = live.select(F.col("id").alias("nid"), F.length("title").alias("tl"))
    nb = sub.select(F.col("src").alias("id"), F.col("dst").alias("nid")).union(
        sub.select(F.col("dst").alias("id"), F.col("src").alias("nid")))
    longest = nb.join(tl, "nid").groupBy("id").agg(F.max("tl").alias("max_neighbour_title_len"))
    empty = F.array().cast("array<bigint>")
    return (ids.join(outs, "id", "left").join(ins, "id", "left").join(longest, "id", "left")
            .select(F.col("id").alias("page_id"), F.coalesce("out_ids", empty).alias("out_ids"),
                    F.coalesce("in_ids", empty).alias("in_ids"),
                    F.col("max_neighbour_title_len").cast("int")))


# Live-page neighbour lists as plain SQL over ``guide_pages`` and ``guide_links``.
GUIDE_LIVE_NEIGHBOURS_SQL = """
WITH live AS (SELECT page_id, title FROM guide_pages WHERE status = 'live'),
sub AS (
    SELECT l.from_page_id AS src, l.to_page_id AS dst FROM guide_links l
    WHERE l.from_page_id IN (SELECT page_id FROM live) AND l.to_page_id IN (SELECT page_id FROM live)),
outs AS (SELECT src AS page_id, list_sort(list(dst)) AS out_ids FROM sub GROUP BY src),
ins AS (SELECT dst AS page_id, list_sort(list(src)) AS in_ids FROM sub GROUP BY dst),
near AS (
    SELECT src AS page_id, dst AS other FROM sub
    UNION ALL
    SELECT dst AS page_id, src AS other FROM sub),
longest AS (
    SELECT n.page_id, CAST(max(length(p.title)) AS INTEGER) AS len
    FROM near n JOIN live p ON n.other = p.page_id GROUP BY n.page_id)
SELECT v.page_id, coalesce(o.out_ids, CAST([] AS BIGINT[])) AS out_ids, coalesce(i.in_ids, CAST([] AS BIGINT[])) AS in_ids,
       g.len AS max_neighbour_title_len
FROM live v
LEFT JOIN outs o ON v.page_id = o.page_id
LEFT JOIN ins i ON v.page_id = i.page_id
LEFT JOIN longest g ON v.page_id = g.page_id
"""


def guide_live_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbours of live pages among live pages."""
    return live_neighbours(pages(spark, base_dir), links(spark, base_dir))


def guide_pagerank_static(spark: SparkSession, base_dir: str, rounds: int = 10) -> DataFrame:
    """Unnormalised PageRank after 10 rounds."""
    r = G.pagerank_static(_vertices(spark, base_dir), links(spark, base_dir), rounds)
    return r.select(F.col("id").alias("page_id"), "rank")


def guide_pagerank_converged(spark: SparkSession, base_dir: str, tol: float = 1e-4) -> DataFrame:
    """PageRank run to a tolerance of 0.0001."""
    r = G.pagerank_converged(_vertices(spark, base_dir), links(spark, base_dir), tol)
    return r.select(F.col("id").alias("page_id"), "rank")


def guide_pagerank_personal(spark: SparkSession, base_dir: str, source: int = 1001,
                            rounds: int = 10) -> DataFrame:
    """PageRank personalised to one home page."""
    r = G.pagerank_static(_vertices(spark, base_dir), links(spark, base_dir), rounds, source=source)
    return r.select(F.col("id").alias("page_id"), "rank")


def guide_connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weakly connected components labelled by smallest page id."""
    c = G.connected_components(_vertices(spark, base_dir), links(spark, base_dir))
    return c.select(F.col("id").alias("page_id"), "component")


def guide_strong_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strongly connected components labelled by smallest page id."""
    c = G.strongly_connected_components(_vertices(spark, base_dir), links(spark, base_dir))
    return c.select(F.col("id").alias("page_id"), "component")


def guide_triangle_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangles through each page in the undirected simple link graph."""
    t = G.triangle_counts(_vertices(spark, base_dir), links(spark, base_dir))
    return t.select(F.col("id").alias("page_id"), "triangles")


def guide_hops_to_home(spark: SparkSession, base_dir: str, landmarks: list[int] = HOME_PAGES) -> DataFrame:
    """Fewest clicks from each page to each home page (searching back from the home pages)."""
    h = G.bfs_hops(links(spark, base_dir), landmarks, reverse=True)
    return h.select(F.col("id").alias("page_id"), F.col("source").alias("landmark"), F.col("hops").cast("int"))


def home_reachability(spark: SparkSession, base_dir: str, homes: list[int] = HOME_PAGES) -> DataFrame:
    """Pages reachable from each home page with the fewest clicks."""
    h = G.bfs_hops(links(spark, base_dir), homes, reverse=False)
    return h.select(F.col("source").alias("home_page"), F.col("id").alias("page_id"),
                    F.col("hops").cast("int").alias("clicks"))


def guide_label_propagation(spark: SparkSession, base_dir: str, steps: int = 5) -> DataFrame:
    """Community labels of guide pages by synchronous label propagation."""
    lab = G.label_propagation(_vertices(spark, base_dir), links(spark, base_dir), steps)
    return lab.select(F.col("id").alias("page_id"), "label")


def guide_link_rank(spark: SparkSession, base_dir: str, rounds: int = 10) -> DataFrame:
    """Link rank iterated over distinct links, every page starting at 1.0."""
    return G.link_rank(links(spark, base_dir), rounds).select(F.col("id").alias("page_id"), "rank")


def graph_report(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: vertices, edges, total static PageRank, components and triangles."""
    ids = G.vertex_ids(vertices, edges)
    n_v = ids.agg(F.count(F.lit(1)).alias("vertices"))
    n_e = edges.agg(F.count(F.lit(1)).alias("edges"))
    rank = G.pagerank_static(vertices, edges).agg(F.sum("rank").alias("total_rank"))
    comps = G.connected_components(vertices, edges).agg(F.count_distinct("component").alias("components"))
    tri = G.triangle_counts(vertices, edges).agg((F.sum("triangles") / 3).cast("bigint").alias("triangles"))
    return (n_v.crossJoin(n_e).crossJoin(rank).crossJoin(comps).crossJoin(tri)
            .select(F.col("vertices").cast("bigint"), F.col("edges").cast("bigint"), "total_rank",
                    F.col("components").cast("bigint"), "triangles"))


def guide_graph_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-line summary of the guide graph."""
    return graph_report(_vertices(spark, base_dir), links(spark, base_dir))


def guide_power_iteration_clusters(spark: SparkSession, base_dir: str, k: int = 5,
                                   iterations: int = 20) -> DataFrame:
    """k clusters of linked pages by power iteration clustering on link similarity.

    Similarity of two pages is the number of links between them in either
    direction (self links dropped).
    """
    e = links(spark, base_dir).filter(F.col("src") != F.col("dst"))
    sim = (e.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
           .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    pic = PowerIterationClustering(k=k, maxIter=iterations, initMode="degree", weightCol="weight", srcCol="src",
                                   dstCol="dst")
    return pic.assignClusters(sim).select(F.col("id").alias("page_id"), F.col("cluster").cast("int"))


# Shape of a page's layout template: regions with name/slots/rows and a poster element.
LAYOUT_SCHEMA = ("region array<struct<_name: string, _slots: string, _rows: string>>, "
                 "poster struct<_w: string, _h: string, _lazy: string>")


def layout_facts(page_rows: DataFrame) -> DataFrame:
    """Grid and banner sizes and poster settings read from each page's XML template.

    Unreadable or missing XML yields nulls (permissive parsing), as do missing
    elements and attributes.
    """
    x = page_rows.select("page_id", F.from_xml("layout_xml", LAYOUT_SCHEMA, {"mode": "PERMISSIVE"}).alias("x"))

    def region(name: str) -> F.Column:
        return F.get(F.filter("x.region", lambda r: r["_name"] == name), 0)

    def as_int(c: F.Column) -> F.Column:
        return F.trim(c).try_cast("int")

    lazy = F.lower(F.trim(F.col("x.poster._lazy")))
    return x.select("page_id", as_int(region("grid")["_slots"]).alias("grid_slots"),
                    as_int(region("grid")["_rows"]).alias("grid_rows"),
                    as_int(region("banner")["_slots"]).alias("banner_slots"),
                    as_int(F.col("x.poster._w")).alias("poster_w"), as_int(F.col("x.poster._h")).alias("poster_h"),
                    F.when(lazy == "true", True).when(lazy == "false", False).alias("lazy"))


def guide_layout_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout facts of every guide page from its XML template."""
    return layout_facts(read_table(spark, base_dir, "guide_pages"))


# --------------------------------------------------------------------------- clicks

CLICK_SECONDS = 30 * 60


def page_clicks(messages: DataFrame) -> DataFrame:
    """Page changes of viewers (``src``, ``dst``): two views of a probe that follow each other within half an hour."""
    page = parse_integer(F.col("page_id"))
    views = valid_records(messages, "qos_epg").select(
        "probe_id", parse_log_time(F.col("request_time")).alias("at"), page.alias("page")).distinct()
    views = with_next(views.filter("probe_id != '' and at is not null and page is not null"), ["probe_id", "at", "page"])
    gap = F.col("next.at").cast("long") - F.col("at").cast("long")
    return views.filter((F.col("next.probe_id") == F.col("probe_id")) & (gap <= CLICK_SECONDS)).select(
        F.col("page").alias("src"), F.col("next.page").alias("dst"))


def link_usage(clicks: DataFrame, designed: DataFrame) -> DataFrame:
    """Clicks and designed links of each directed pair of pages that has either."""
    counted = lambda edges, name: edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias(name))
    both = counted(clicks, "clicks").join(counted(designed, "links"), ["src", "dst"], "full").fillna(0, ["clicks", "links"])
    status = F.when(F.col("clicks") == 0, "unused").when(F.col("links") == 0, "unlinked").otherwise("used")
    return both.select(F.col("src").alias("from_page_id"), F.col("dst").alias("to_page_id"), "clicks", "links", status.alias("status"))


def guide_link_usage(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Which guide links viewers follow, from clicks kept as an edge list at ``path`` (by default a new folder)."""
    path = path or scratch_path(spark, "clicks")
    write_edge_list(page_clicks(read_messages(spark, base_dir)), path)
    return link_usage(read_edge_list(spark, path), links(spark, base_dir))
