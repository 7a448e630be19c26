"""Co-occurrence graphs as edge DataFrames: weighted pairs, undirected simple graphs,
degrees, summaries and connected components.

Both endpoint columns share one node namespace, so ``(a, b)`` and ``(b, a)`` are the same
undirected edge and a value equal in both columns is a self-loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkscope.operators.reports import ranked


def pair_counts(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Rows per ``(src, dst)`` pair with both values present."""
    return (df.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
            .groupBy(src, dst).agg(F.count("*").alias("weight")))


def top_pairs(df: DataFrame, src: str, dst: str, limit: int | None) -> DataFrame:
    """The heaviest pairs, ties by ``src`` then ``dst``, with a rank."""
    counts = pair_counts(df, src, dst)
    return ranked(counts, [F.col("weight").desc(), F.col(src).asc(), F.col(dst).asc()], limit)


def collapse_undirected(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """One edge ``{least, greatest}`` per unordered pair, weighted by the smaller weight."""
    return (pairs.groupBy(F.least(src, dst).alias("node_a"), F.greatest(src, dst).alias("node_b"))
            .agg(F.min("weight").alias("weight")))


def undirected_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct undirected edges ``(node_a <= node_b)`` of the whole graph."""
    return (df.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
            .select(F.least(src, dst).alias("node_a"), F.greatest(src, dst).alias("node_b"))
            .distinct())


def node_degrees(edges: DataFrame) -> DataFrame:
    """Degree (a self-loop counts 2) and neighbour count (a self-loop counts 1) per node."""
    loop = F.col("node_a") == F.col("node_b")
    ends = F.when(loop, F.array(F.struct(F.col("node_a").alias("node"), F.lit(2).alias("d")))) \
        .otherwise(F.array(F.struct(F.col("node_a").alias("node"), F.lit(1).alias("d")),
                           F.struct(F.col("node_b").alias("node"), F.lit(1).alias("d"))))
    return (edges.select(F.explode(ends).alias("e"))
            .groupBy(F.col("e.node").alias("node"))
            .agg(F.sum("e.d").cast("long").alias("degree"), F.count("*").alias("neighbours")))


def graph_summary(edges: DataFrame) -> DataFrame:
    """Nodes, edges and density ``2m / (n (n - 1))``, which is 0 when ``n <= 1``."""
    nodes = edges.select(F.explode(F.array("node_a", "node_b")).alias("node")).distinct() \
        .agg(F.count("*").alias("nodes"))
    m = edges.agg(F.count("*").alias("edges"))
    n_val = nodes.first()["nodes"]
    m_val = m.first()["edges"]
    density = 0.0 if n_val <= 1 else 2.0 * m_val / (n_val * (n_val - 1))
    spark = edges.sparkSession
    return spark.createDataFrame([(int(n_val), int(m_val), float(density))],
                                 "nodes long, edges long, density double")


def component_roots(edges: DataFrame) -> DataFrame:
    """Map every node with a neighbour (``node``) to the smallest node it can reach (``component``).

    Links run from a node to a smaller one. Every round first points the upper end of each link at
    the smallest neighbour of its lower end, then gathers the lower ends of each node under the
    smallest of them. This shortens paths to a constant number of steps in a number of rounds that
    grows with the logarithm of the component, and runs until nothing changes. Each round is
    checkpointed, so that a lost executor repeats one round at most.
    """
    links = (edges.where(F.col("node_a") != F.col("node_b"))
             .select(F.greatest("node_a", "node_b").alias("node"), F.least("node_a", "node_b").alias("below"))
             .distinct().checkpoint())
    seen = None
    while (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "below"))).first()) != seen:
        seen = state
        lowest = links.groupBy(F.col("node").alias("below")).agg(F.min("below").alias("lowest"))
        links = (links.join(lowest, "below", "left")
                 .select("node", F.coalesce("lowest", "below").alias("below")).distinct())
        lowest = links.groupBy("node").agg(F.min("below").alias("lowest"))
        links = (links.join(lowest, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("lowest").alias("below")),
                                           F.struct(F.col("below").alias("node"), F.col("lowest").alias("below"))))
                         .alias("link"))
                 .select("link.*").where(F.col("node") != F.col("below")).distinct().checkpoint())
    roots = links.select(F.col("below").alias("node")).distinct()
    return links.withColumnRenamed("below", "component").unionByName(
        roots.withColumn("component", F.col("node")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component, and the component size."""
    alone = edges.select(F.explode(F.array("node_a", "node_b")).alias("node")).withColumn("component", F.col("node"))
    labels = (component_roots(edges).unionByName(alone)
              .groupBy("node").agg(F.min("component").alias("component")))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")
