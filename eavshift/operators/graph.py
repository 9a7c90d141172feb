"""Connected components, and the clusters of the ID map's graph of legacy ids and profile ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavshift.workspace import cleared, shared_root, written


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star then one small-star step over distinct edges (u, v) with u > v.

    The large star links every larger neighbour of a node to the node's
    smallest neighbour; the small star does the same for the smaller
    neighbours and the node itself. Neither changes the components.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    lowest = large.groupBy("u").agg(F.min("v").alias("m"))
    return (
        large.join(lowest, "u")
        .where("v > m")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .unionByName(lowest.select("u", F.col("m").alias("v")))
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges(a, b)``; label is the smallest node it is connected to.

    Alternates large-star and small-star steps until the edges no longer
    change, which takes a number of rounds that grows with the logarithm of
    the data, whatever the length of the chains. Each round's edges are
    written to the shared folder, and removed at the end. Node ids are
    integers; edges may repeat, point both ways, or link a node to itself.
    """
    mark = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))]
    with cleared(edges.sparkSession):
        edges = written(edges.select("a", "b").distinct(), "edges")
        nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        current = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
        seen = None
        while (state := current.agg(*mark).first()) != seen:
            seen = state
            current = written(_stars(current), "stars")
        return written(
            nodes.join(current, nodes.node == current.u, "left").select("node", F.coalesce("v", "node").alias("label")),
            "components", result=True)


def mapping_clusters(id_map: DataFrame, profiles: DataFrame, key: str = "userid") -> DataFrame:
    """Per legacy id with a non-null target: its cluster and the cluster's sizes."""
    shared_root(id_map.sparkSession)
    edges = (
        id_map.where(F.col("legacy_id").isNotNull() & F.col("profile_id").isNotNull())
        .select(F.col("legacy_id").alias("l"), F.col("profile_id").alias("p"))
        .distinct()
        .checkpoint()
    )
    # legacy ids that share a profile are linked to the smallest of them
    lowest = edges.groupBy("p").agg(F.min("l").alias("b"))
    labels = components(edges.join(lowest, "p").select(F.col("l").alias("a"), "b")).withColumnRenamed("node", "l")
    existing = profiles.select(F.col(key).alias("p"), F.lit(True).alias("_exists"))
    profile_nodes = (
        edges.join(labels, "l")
        .select("p", "label")
        .distinct()
        .join(existing, "p", "left")
    )
    profile_sizes = profile_nodes.groupBy("label").agg(
        F.count(F.lit(1)).alias("profile_ids"),
        F.count(F.col("_exists")).alias("matched_profiles"),
    )
    legacy_sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("legacy_ids"))
    return (
        labels.join(legacy_sizes, "label")
        .join(profile_sizes, "label")
        .select(
            F.col("l").alias("legacy_id"),
            F.col("label").alias("cluster_id"),
            F.col("legacy_ids").cast("bigint"),
            F.col("profile_ids").cast("bigint"),
            F.col("matched_profiles").cast("bigint"),
        )
    )
