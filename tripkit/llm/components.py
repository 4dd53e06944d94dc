"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.staging import staged


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Both star steps of one pass: hang every node's neighbours below the smallest node among them.

    Each step joins links with the smallest neighbour of their end, found by a partial aggregate, so the
    neighbours of a node with very many links are never gathered in one place.
    """
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    down = large.where("u > v").distinct()
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    small = down.join(low, "u").select(
        F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
        .alias("link"))
    return small.select("link.*").where("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v: long) that isn't its component's smallest node.

    Links may repeat, point either way or join a node to itself. The passes alternate between hanging larger
    and smaller neighbours under the smallest one until nothing changes, which takes about log(longest chain)
    passes; every pass is written to the shared folder. No link means an empty result.
    """
    links = staged(links.select("u", "v").where("u <> v").distinct(), "links")
    state = None
    while True:
        links = staged(_toward_minimum(links), "links")
        found = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if tuple(found) == state or not found[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = tuple(found)
