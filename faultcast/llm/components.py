"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.texts import stored


def connected(links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the root is the smallest node of its component.

    Alternating large and small stars: each round hangs all neighbours of a node on their smallest, so
    components collapse in a logarithmic number of rounds, whatever their shape.  Each round is a table in
    ``folder``.  A root itself has no row, nor has a node that only links to itself.
    """
    pair = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    down = stored(links.where("a <> b").select(pair.alias("p")).select("p.*").distinct(), folder, "links-0")
    before = None
    for step in range(1, 100):
        state = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return down.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        # large star: hang the larger neighbours of every node on the smallest of its neighbourhood
        both = down.union(down.select("b", "a"))
        least = both.groupBy(F.col("a").alias("_a")).agg(F.least(F.min("b"), F.first("a")).alias("_least"))
        large = both.join(least, F.col("a") == F.col("_a")).where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        # small star: hang a node and its smaller neighbours on the smallest of them
        least = large.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_least"))
        small = large.join(least, F.col("a") == F.col("_a")).select(F.explode(F.array("a", "b")).alias("a"), F.col("_least").alias("b"))
        down = stored(small.where("a <> b").distinct(), folder, f"links-{step}")
    raise RuntimeError("components did not settle in 100 rounds")
