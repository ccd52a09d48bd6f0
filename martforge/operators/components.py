"""Connected components of ids linked through shared keys.

The graph is kept bipartite, (id, key) pairs, so a key shared by many ids costs one row per id instead
of every pair of ids. Each round moves the smallest label across every key (a combinable min, so a hot
key is pre-aggregated per task before the shuffle) and then jumps each label to its own label's label,
which halves chains. Rounds repeat until no label changes. Each round's labels are staged as Parquet in
the shared folder, so lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.sources.workspace import stage


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """nodes: (id); links: (id, key). Returns (id, component) with component = smallest id reachable."""
    pairs = stage(links.select("id", "key").distinct(), "components")
    labels = stage(nodes.select("id").distinct().withColumn("label", F.col("id")), "components")
    while True:  # labels only fall, so this ends
        key_min = pairs.join(labels, "id").groupBy("key").agg(F.min("label").alias("key_label"))
        via_keys = pairs.join(key_min, "key").groupBy("id").agg(F.min("key_label").alias("cand"))
        stepped = labels.join(via_keys, "id", "left").select(
            "id", F.least("label", F.coalesce("cand", "label")).alias("label")
        )
        parent = stepped.select(F.col("id").alias("pid"), F.col("label").alias("plabel"))
        jumped = (
            stepped.join(parent, stepped["label"] == parent["pid"], "left")
            .select("id", F.least("label", F.coalesce("plabel", "label")).alias("label"))
        )
        jumped = stage(jumped, "components")
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "id").filter(F.col("label") != F.col("old"))
        labels = jumped
        if changed.isEmpty():
            return labels.withColumnRenamed("label", "component")
