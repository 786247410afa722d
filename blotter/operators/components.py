"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest member (`root`) of the component of every other member, from links between a node and a smaller one.

    `links` has two columns of one orderable type, the larger node first; the result keeps the first one's name.
    In each round, every node points its larger neighbours and then its smaller ones to the smallest of all,
    until the links form stars. The number of rounds grows with the logarithm of a component's size.
    The links are stored first, as every round reads them twice, and the smallest before each join, as Spark splits a hot key (a node with very many links) only if both
    sides of the join come straight from a shuffle.
    """
    name = links.columns[0]
    links, before = stored(links.toDF("node", "least"), "component-links"), None
    while True:
        both = links.union(links.select("least", "node"))
        smallest = stored(both.groupBy("node").agg(F.min("least").alias("root")), "component-smallest")
        large = stored(both.filter("least > node").join(smallest, "node").select(
            F.col("least").alias("node"), F.least("node", "root").alias("least")).distinct(), "component-larger")
        smallest = stored(large.groupBy("node").agg(F.min("least").alias("root")), "component-smallest")
        small = large.join(smallest, "node").select(F.explode(F.array("node", "least")).alias("node"), "root")
        links = stored(small.filter("node != root").distinct().withColumnRenamed("root", "least"), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "least").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("node").alias(name), F.col("least").alias("root"))
        before = now
