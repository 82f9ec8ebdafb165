"""Connected components of links, within a task and over a table of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewatch.llm.storage import stored


def local_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least node that each of ``count`` nodes reaches over the links a - b."""
    least = np.arange(count)
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
        if (least == before).all():
            return least


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: columns id and component.

    ``links`` has the id columns a and b. Every round ties the neighbours of a
    node to the least of them, first those above the node, then those below,
    until each component is a star around its smallest id. The number of links
    never grows, and a node with many neighbours only adds rows, no group that
    one task would have to hold.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        links = stored(links, "links")
        new = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state:
            break
        state = new
        both = links.union(links.select("b", "a"))
        around = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.join(around, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        below = links.groupBy("a").agg(F.min("b").alias("low"))
        tied = links.join(below, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = tied.where("a != b").distinct()
    return links.toDF("id", "component").union(links.select("b", "b").distinct())
