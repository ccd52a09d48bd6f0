"""Mixing sources to target weights.

Each source gets a share of the mixture's words by its weight, never more than a fixed multiple of what
it has. Its documents, in a random order fixed by a seed, are cut into blocks; whole passes and then
leading blocks are taken until the share is reached, which meets it within one document.

The taken blocks are dealt to the output shards by a splitting tree: at each node the blocks of every
source are divided between two halves of the shards by a multivariate hypergeometric draw, so quotas
are exact and each shard is a random sample of the mixture. Each shard then draws its own, disjoint run of
every source's permuted blocks and shuffles its rows locally.

Only tables of bounded size pass through the driver: one row per source and about `blocks` rows in all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from martforge.sources.workspace import stage

MAX_REPEATS = 3
BLOCKS = (1024, 65_536)  # of all sources together, fewest and most
SHARDS = 16


def word_count(text: Column) -> Column:
    """Words as runs of anything but white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def targets(sizes: list[float], weights: list[float], most: float = MAX_REPEATS) -> list[float]:
    """Shares of sum(sizes) by weight, none above most * its size; what is cut is shared again by weight."""
    left, shares, open_ = float(sum(sizes)), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in sorted(open_))
        full = {i for i in open_ if left * weights[i] / total > most * sizes[i]}
        if not full:
            for i in open_:
                shares[i] = left * weights[i] / total
            break
        for i in sorted(full):
            shares[i] = float(most * sizes[i])
            left -= shares[i]
        open_ -= full
    return shares


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> Iterator[np.ndarray]:
    """Blocks of each source for every shard in turn, drawn without replacement down a binary tree."""
    if shards == 1:
        yield quotas
        return
    half = shards // 2
    rng = np.random.default_rng([seed, shards, int(quotas.sum())])
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    yield from split_quotas(left, half, seed * 2 + 1)
    yield from split_quotas(quotas - left, shards - half, seed * 2 + 2)


def plan_mixture(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), blocks: int | None = None,
                 shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """docs: (doc_id, text, source). One row per row of docs: doc_id, size (words), source, source_size,
    target (of its source), taken (words the mixture takes, repeats counted) and shards, the output shard
    of each copy taken.

    Weights go to the sources in code point order, null last, and repeat. Rows without words have size 0
    and take nothing; so does a source without words. Reruns give the same mixture; repeated rows are taken alike.
    An empty table gives no rows. Without a number of blocks it grows with the square root of all words.
    """
    spark = docs.sparkSession
    place = F.xxhash64(F.lit(seed), "doc_id", "source") / F.lit(2.0**64) + 0.5
    sized = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("place")), "mixing")

    per_source = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    per_source.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in per_source]
    shares = targets(sizes, [w for w, _ in zip(cycle(weights), sizes)])
    whole = max(1, sum(sizes))
    blocks = blocks or min(max(BLOCKS[0], math.isqrt(whole) // 8), BLOCKS[1])
    cut = [max(1, round(blocks * s / whole)) for s in sizes]
    known = spark.createDataFrame(
        [(i, r["source"], r["size"], shares[i], cut[i]) for i, r in enumerate(per_source)],
        "source_no int, source string, source_size long, target double, cut int")
    placed = (
        sized.join(known, sized["source"].eqNullSafe(known["source"])).drop(known["source"])
        .withColumn("block", F.least(F.floor(F.col("place") * F.col("cut")), F.col("cut") - 1).cast("int"))
    )

    words: dict[int, np.ndarray] = {i: np.zeros(n, np.int64) for i, n in enumerate(cut)}
    for r in placed.groupBy("source_no", "block").agg(F.sum("size").alias("size")).collect():
        words[r["source_no"]][r["block"]] = r["size"]
    drawn, runs = [], []  # (source, block, whole copies, words still wanted from it); copies in drawing order
    for i, own in words.items():
        passes, rest = divmod(shares[i], sizes[i]) if sizes[i] else (0, 0.0)
        before = np.concatenate(([0], np.cumsum(own)[:-1]))
        order = np.random.default_rng([seed, i]).permutation(len(own))
        wanted = np.clip(rest - before, 0, own)
        copies = passes + (wanted >= own) * (own > 0)
        drawn += [(i, b, int(copies[b]), float(wanted[b]) if 0 < wanted[b] < own[b] else 0.0) for b in range(len(own))]
        runs.append([(b, c) for c in range(int(passes) + 1) for b in order.tolist() if c < copies[b] or c == passes and 0 < wanted[b] < own[b]])
    quotas = np.array([len(r) for r in runs], np.int64)
    homes: dict[tuple[int, int], list[int]] = {}
    taken = np.zeros(len(runs), np.int64)
    for shard, quota in enumerate(split_quotas(quotas, shards, seed)) if len(runs) else ():
        for i, n in enumerate(quota):
            for b, _ in runs[i][taken[i]: taken[i] + n]:
                homes.setdefault((i, b), []).append(shard)
        taken += quota
    dealt = spark.createDataFrame(
        [(i, b, c, w, homes.get((i, b), [])) for i, b, c, w in drawn],
        "source_no int, block int, copies int, wanted double, homes array<int>")

    placed = placed.join(dealt, ["source_no", "block"])
    # the one block of each source that is taken in part: its documents up to the nearest reach of the share
    reach = F.sum("size").over(Window.partitionBy("source_no").orderBy("place", "doc_id")) - F.col("size") / 2
    part = placed.filter("wanted > 0").withColumn("extra", (reach <= F.col("wanted")).cast("int"))
    rows = placed.filter("wanted = 0").withColumn("extra", F.lit(0)).unionByName(part)
    copies = F.when(F.col("size") > 0, F.col("copies") + F.col("extra")).otherwise(0)
    return rows.withColumn("copies", copies).select(
        "doc_id", "size", "source", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        F.slice("homes", F.lit(1), F.col("copies")).alias("shards"))


def mixture(docs: DataFrame, seed: int = 17, key: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: docs' own columns for every copy taken, with its shard, shuffled in each shard.

    key names a column that tells rows apart; rows that repeat its value are copied alike. A column named mixture_shard
    is replaced. A partition holds whole shards or, where a shard is large, a random part of one.
    """
    plan = plan_mixture(docs.select(F.col(key).alias("doc_id"), "text", "source"), seed=seed, **options)
    plan = plan.filter("taken > 0").dropDuplicates(["doc_id"])
    copies = plan.select(F.col("doc_id").alias("id"), F.posexplode("shards").alias("copy", "shard"))
    rows = docs.drop("mixture_shard").select(F.col(key).alias("doc_id"), F.struct("*").alias("row"))
    return (
        rows.join(copies, F.col("doc_id").eqNullSafe(F.col("id")))
        .withColumn("place", F.xxhash64(F.lit(seed), "id", "copy"))
        .repartition("shard", F.pmod("place", F.lit(16)))
        .sortWithinPartitions("shard", "place")
        .select("row.*", F.col("shard").alias("mixture_shard"))
    )
