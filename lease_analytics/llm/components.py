"""Connected components of a table of links, by joins that shrink the graph every round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lease_analytics.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); ``root`` is the smallest node it can reach.

    Each round points every node at the smallest node within one link, and
    then at the target of that node, so long chains shorten quickly.  Each
    round's labels are written to the shared folder.  Links with a null end
    are left out.
    """
    known = links.filter("a is not null and b is not null and a <> b").select("a", "b")
    both = saved(known.union(known.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")), "roots")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        closer = labels.join(near, "node").select("node", "root", F.least("root", "near").alias("best"))
        jump = labels.select(F.col("node").alias("best"), F.col("root").alias("beyond"))
        step = saved(
            closer.join(jump, "best", "left").select("node", F.least("best", "beyond").alias("new"), F.col("root").alias("old")), "roots"
        )
        labels = step.select("node", F.col("new").alias("root"))
        if step.filter("new <> old").isEmpty():
            return labels
