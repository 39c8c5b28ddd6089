"""The road network: junctions joined by the counted road links.

Each count row with both junction names names an edge of the network.  The
jobs find connected parts, hop distances from the best-connected junction and
PageRank importance of the directed link graph, and each counting site's nearest neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.operators import graph
from roadstar.operators.ranking import top_n_per_group
from roadstar.session import cut_lineage
from roadstar.sources import inputs

START, END = "start_junction_road_name", "end_junction_road_name"


def junction_links(counts: DataFrame) -> DataFrame:
    """Distinct (start, end) junction pairs of the counted links, both named."""
    return counts.select(START, END).where(
        F.col(START).isNotNull() & F.col(END).isNotNull()).distinct()


def components(counts: DataFrame) -> DataFrame:
    labels = graph.connected_components(graph.undirected(junction_links(counts), START, END))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("vertex").alias("junction"), "component", "component_size")


def best_connected(adj: DataFrame) -> str | None:
    """The junction with most distinct neighbours other than itself; smallest name on ties."""
    degree = adj.where(F.col("a") != F.col("b")).groupBy("a").agg(F.count(F.lit(1)).alias("deg"))
    top = degree.agg(F.min(F.struct((-F.col("deg")).alias("neg"), F.col("a")))).first()[0]
    return None if top is None else top["a"]


def hop_distance(counts: DataFrame) -> DataFrame:
    adj = graph.undirected(junction_links(counts), START, END)
    source = best_connected(adj)
    if source is None:
        return adj.sparkSession.createDataFrame([], "junction string, hops int")
    return graph.bfs_hops(adj, source).select(F.col("vertex").alias("junction"), "hops")


def junction_rank(counts: DataFrame) -> DataFrame:
    links = junction_links(counts).where(F.col(START) != F.col(END))
    return graph.pagerank(links, START, END).select(F.col("vertex").alias("junction"), "rank")


def nearest_points(counts: DataFrame, cell: int = 16, growth: int = 8) -> DataFrame:
    """For each count point the nearest other one on the flat grid, ties to the smaller id.

    Positions are compared within square cells and their neighbours.  Whoever finds a point
    no farther away than a cell is wide is done; the rest go on with wider cells.  Those left
    lie at least a cell apart, so a cell holds few of them, and no round forms many pairs.
    A point without a position, and a single one, has no neighbour.
    """
    def finite(c: str) -> F.Column:
        return F.abs(F.col(c)) < float("inf")

    place = F.when(finite("easting") & finite("northing"), F.struct("easting", "northing"))
    points = cut_lineage(counts.where(F.col("count_point_id").isNotNull()).groupBy("count_point_id").agg(
        F.min(place).alias("p")).select("count_point_id", F.col("p.easting").alias("x"), F.col("p.northing").alias("y")))
    placed = points.where(F.col("x").isNotNull())
    # Of the points that share a position only the two smallest ids can be anyone's neighbour.
    sites = cut_lineage(top_n_per_group(placed, ["x", "y"], [F.col("count_point_id")], 2).groupBy("x", "y").agg(
        F.min("count_point_id").alias("first"), F.max("count_point_id").alias("last")))
    left = sites.where(F.col("first") == F.col("last")).select("x", "y")
    found = None
    several = len(sites.take(2)) > 1
    while several and not left.isEmpty():
        def at(c: str) -> F.Column:
            return F.floor(F.col(c) / cell)

        own = left.select(F.col("x").alias("x0"), F.col("y").alias("y0"),
                          F.explode(F.sequence(at("x") - 1, at("x") + 1)).alias("cx"), at("y").alias("_cy")).withColumn(
            "cy", F.explode(F.sequence(F.col("_cy") - 1, F.col("_cy") + 1)))
        square = F.pow(F.col("x") - F.col("x0"), 2) + F.pow(F.col("y") - F.col("y0"), 2)
        best = own.join(sites.withColumns({"cx": at("x"), "cy": at("y")}), ["cx", "cy"]).where(
            (F.col("x") != F.col("x0")) | (F.col("y") != F.col("y0"))).groupBy("x0", "y0").agg(
            F.min(F.struct(square.alias("d"), "first")).alias("b"))
        done = cut_lineage(best.where(F.sqrt("b.d") <= cell).select(
            F.col("x0").alias("x"), F.col("y0").alias("y"), F.col("b.first").alias("near"), F.sqrt("b.d").alias("distance")))
        found = done if found is None else found.unionByName(done)
        left = cut_lineage(left.join(done, ["x", "y"], "left_anti"))
        cell *= growth
    met = points.join(sites, ["x", "y"], "left")
    met = met.join(found, ["x", "y"], "left") if found is not None else met.withColumns(
        {"near": F.lit(None).cast("bigint"), "distance": F.lit(None).cast("double")})
    shared = F.col("first") != F.col("last")
    return met.select(
        "count_point_id",
        F.when(shared, F.when(F.col("count_point_id") == F.col("first"), F.col("last")).otherwise(F.col("first")))
        .otherwise(F.col("near")).alias("neighbour_id"),
        F.when(shared, 0.0).otherwise(F.col("distance")).alias("distance_m"))


# -- jobs over an input location ---------------------------------------------------------

def road_network_components(spark: SparkSession, location: str) -> DataFrame:
    return components(inputs.counts(spark, location))


def junction_hop_distance(spark: SparkSession, location: str) -> DataFrame:
    return hop_distance(inputs.counts(spark, location))


def nearest_other_count_point(spark: SparkSession, location: str) -> DataFrame:
    return nearest_points(inputs.counts(spark, location))


def junction_pagerank(spark: SparkSession, location: str) -> DataFrame:
    return junction_rank(inputs.counts(spark, location))


# -- reference SQL (DuckDB), by recursion over the undirected junction graph ----------

_UNDIRECTED = """
links AS (
  SELECT DISTINCT start_junction_road_name AS a, end_junction_road_name AS b FROM traffic_counts
  WHERE start_junction_road_name IS NOT NULL AND end_junction_road_name IS NOT NULL
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
nodes AS (SELECT DISTINCT a AS node FROM edges)"""

# Every junction reaches the whole of its component (transitive closure).
ROAD_NETWORK_COMPONENTS_SQL = "WITH RECURSIVE " + _UNDIRECTED + """,
reach(src, dst) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.src, e.b FROM reach r JOIN edges e ON r.dst = e.a
)
SELECT src AS junction, min(dst) AS component, count(*)::BIGINT AS component_size
FROM reach GROUP BY src
"""

# Walks from the best-connected junction, kept to at most one step per junction.
JUNCTION_HOP_DISTANCE_SQL = "WITH RECURSIVE " + _UNDIRECTED + """,
degree AS (SELECT a AS node, count(DISTINCT b) AS deg FROM edges WHERE a <> b GROUP BY a),
source AS (SELECT node FROM degree ORDER BY deg DESC, node LIMIT 1),
walk(node, hops) AS (
  SELECT node, 0 FROM source
  UNION
  SELECT e.b, w.hops + 1 FROM walk w JOIN edges e ON w.node = e.a
  WHERE e.a <> e.b AND w.hops < (SELECT count(*) FROM nodes)
)
SELECT node AS junction, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY node
"""

NEAREST_OTHER_COUNT_POINT_SQL = """
WITH p AS (
  SELECT count_point_id AS id, min(struct_pack(x := easting, y := northing)) AS p FROM traffic_counts
  WHERE count_point_id IS NOT NULL GROUP BY 1
),
d AS (
  SELECT a.id, b.id AS other, (a.p.x - b.p.x) ** 2 + (a.p.y - b.p.y) ** 2 AS d2
  FROM p a LEFT JOIN p b ON a.id <> b.id
)
SELECT id AS count_point_id, arg_min(other, (d2, other)) AS neighbour_id, sqrt(min(d2)) AS distance_m
FROM d GROUP BY id
"""
