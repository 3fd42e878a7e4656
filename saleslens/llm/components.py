"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (``a, b``), as ``node, component``.

    A component is named after its smallest node. Each round links every node
    to the smallest neighbour it has or is named after, first upwards, then
    downwards, until the graph is a set of stars; the number of rounds grows
    with the logarithm of a component's diameter. Each round's links are
    written to the shared folder, so a lost executor never restarts the whole.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        upwards = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .where("a != b").distinct())
        least = upwards.groupBy("a").agg(F.min("b").alias("least"))
        downwards = (upwards.join(least, "a")
                     .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                                               F.struct("a", F.col("least").alias("b")))).alias("link"))
                     .select("link.*").where("a != b").distinct())
        links = stored(downwards, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
                        F.count_distinct("a")).first()
        if now == state:
            stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
        state = now
