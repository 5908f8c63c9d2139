"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from contrail.session import fresh_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    # Few edges lead down from a node, so they can meet in one place, once for both uses below.
    edges = edges.repartition("u")
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    below = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return below.union(least).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node that is not a root itself.

    Alternates large-star and small-star steps until every component is a star, which takes
    a number of steps logarithmic in the longest chain. Minima are aggregated before the
    shuffle, so a node with very many links is no burden, and each step is written to the
    shared folder, so a lost executor repeats only the current one.
    """
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    before, step = None, 0
    while True:
        seen = Observation()
        path = f"{folder}/step-{step}"
        edges.observe(seen, F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("digest")).write.parquet(path)
        edges = spark.read.schema("u long, v long").parquet(path)
        if seen.get == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before, step = seen.get, step + 1
        edges = _small_star(_large_star(edges))
