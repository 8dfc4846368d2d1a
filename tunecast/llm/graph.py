"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunecast.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns ``a`` and ``b``).

    Each pass takes the smallest root among a node's neighbours and then the root of
    that root, so a chain of n links needs about log n passes. Every pass is cut off in
    the shared checkpoint folder. Returns columns ``node`` and ``root``; nodes without
    links do not appear.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    roots = roots.select("node", F.least("node", "near").alias("root")).checkpoint()
    while True:
        near = (both.join(roots.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        hooked = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        step = (hooked.join(above, "next", "left")
                .select("node", F.least("next", "above").alias("next"), "root").checkpoint())
        roots = step.select("node", F.col("next").alias("root"))
        if step.where("next <> root").isEmpty():
            return roots
