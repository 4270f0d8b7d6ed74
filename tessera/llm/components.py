"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_dir


def _toward_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Re-hangs the neighbours of every node u on the smallest node m of u's neighbourhood:
    those above u (``larger_only``, where links go both ways) or all of them and u itself."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = links.join(least, "u")
    if larger_only:
        out = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(id, component) of every node that has a link; ``component`` is the smallest node
    reachable. Links may repeat and go either way; nulls and links to oneself say nothing.

    Alternating large-star and small-star steps (a logarithmic number of rounds in
    practice). All steps are aggregations with a partial stage and joins, so a node with very
    many links is no single task's work; each round is checkpointed to the shared folder."""
    shared_dir(links.sparkSession)  # makes sure a checkpoint folder is set
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
             .distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_minimum(both, larger_only=True)
        edges = _toward_minimum(large, larger_only=False).checkpoint()
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            break
        state = tuple(found)
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
