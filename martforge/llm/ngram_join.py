"""Near-duplicate join on word n-grams with exact results.

Two documents link when their sets of five-word shingles have a Jaccard similarity of 0.75 or more. Candidates
come from prefixes: in an order shared by all documents, rare shingles first, linked documents must have
something in common among their first ones. Most shingles are indexed singly. Where a document has too few of
those, its prefix is extended into the frequent shingles, which are dealt into small classes and indexed as
pairs within a class: a longer prefix, but far fewer chance meetings. Which shingles count as frequent only
steers the work; no link is lost either way. Every candidate pair is verified on whole texts.

Large groups of copies stay linear. Equal sets are one node. The nodes that share an index entry are first
compared with one of them, their hub. What is still in different components after that is searched by its
differences from the hub: copies of one text that were changed in different places share most shingles, but few
differences, and two nodes that link, while one of them does not link with the hub, must share about half of
theirs. Frequent entries are spread over partitions by a salt.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.words import mixed, shingle_sets
from martforge.operators.components import connected_components
from martforge.sources.workspace import stage

PERCENT = 75
FREQUENT_SHARE = 2000  # a shingle in more than one of so many documents is frequent
RANKED = 500_000  # at most so many recurring shingles are ranked by count; all others come first, in hash order
COUNTED_AT_ONCE = 4_000_000
PAIRED_FROM = 32  # sets below this size index frequent shingles singly
SALTS = 32
TEXTS_PER_HUB = 500  # spokes compared in one task; a hub with more is sent to several
CROWD = 16  # nodes under one entry; beyond them it is searched by differences from its hub
SMALL_ROWS = 1_000_000  # a list of up to so many identifiers is sent to every task, a longer one is shuffled
_STEP = np.uint64(0x9FB21C651E98DF25)


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    key = (int(mixed(shingles * _STEP).sum()) + len(shingles) * int(_STEP)) % (1 << 64)
    return key - (key >> 63 << 64)


def _read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its set's key and size, and counts of shingles that recur within a stretch."""
    names = ["doc_id", "found_by", "node", "n", "shingle", "documents"]
    held: dict[int, np.ndarray] = {}
    size = 0

    def counts() -> pa.RecordBatch:
        values, times = np.unique(np.concatenate(list(held.values())), return_counts=True)
        values, times = values[times > 1], times[times > 1]
        empty = pa.nulls(len(values), pa.int64())
        return pa.RecordBatch.from_arrays([empty, empty, empty, empty, pa.array(values.view(np.int64)), pa.array(times)], names=names)

    for batch in batches:
        nodes, sizes = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        for i, own in shingle_sets(batch.column("text")):
            nodes[i], sizes[i] = set_key(own) if len(own) else 0, len(own)
            if len(own) and nodes[i] not in held:
                held[nodes[i]] = own
                size += len(own)
            if size > COUNTED_AT_ONCE:
                yield counts()
                held, size = {}, 0
        empty = pa.nulls(len(batch), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("found_by"), pa.array(nodes), pa.array(sizes), empty, empty], names=names)
    if held:
        yield counts()


def ranks(shingles: np.ndarray, ranked: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Each shingle's place in the order by count, -1 where it is not ranked."""
    if not len(ranked):
        return np.full(len(shingles), -1)
    at = np.minimum(np.searchsorted(ranked, shingles), len(ranked) - 1)
    return np.where(ranked[at] == shingles, order[at], -1)


def signatures(own: np.ndarray, ranked: np.ndarray, order: np.ndarray, frequent_from: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of a set: single shingles, and those made of frequent ones.

    own: its shingles, ascending; ranked: recurring shingles, ascending; order: their ranks by count, frequent
    from frequent_from on.
    """
    n = len(own)
    need = n - -(-PERCENT * n // 100) + 1  # a linked document misses fewer than so many
    none = np.zeros(0, np.uint64)
    rank = ranks(own, ranked, order)
    rare = own[rank < 0][:need]
    if len(rare) == need:
        return rare, none
    common = own[rank >= 0][np.argsort(rank[rank >= 0])]
    single = int((rank >= 0).sum() - (rank >= frequent_from).sum())
    rare = np.concatenate((rare, common[: min(single, need - len(rare))]))
    lacking, common = need - len(rare), common[single:]
    if not lacking:
        return rare, none
    entries = []
    band = int(math.log(n) / math.log(4 / 3))
    for b in (band, band + 1):  # linked sets differ by a band at most, so they share one of theirs
        width = (4 / 3) ** b
        if width < PAIRED_FROM:
            entries.append(common[:lacking])
            continue
        kind = common % np.uint64(width / 8)
        repeated = np.ones(len(kind), bool)
        repeated[np.unique(kind, return_index=True)[1]] = False
        last = int(np.searchsorted(np.cumsum(repeated), lacking)) + 1
        place = np.lexsort((common[:last], kind[:last]))
        chosen, kind = common[:last][place], kind[:last][place]
        for apart in range(1, last):
            same = kind[apart:] == kind[:-apart]
            if not same.any():
                break
            entries.append(mixed(chosen[:-apart][same] * _STEP + chosen[apart:][same] + np.uint64(b)))
    return rare, np.unique(np.concatenate(entries)) if entries else none


def _shared_entries(entries: DataFrame) -> DataFrame:
    """Of rows (entry, salt, node, n): those whose entry more than one node has, without repeats.

    A salted entry is spread over several groups, so all its nodes stay. Most entries have a single node; they are told
    apart where they were sorted and never leave the JVM.
    """
    by_node = Window.partitionBy("entry", "salt").orderBy("node")
    whole = by_node.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        entries.select("entry", "salt", "node", "n", F.lag("node").over(by_node).alias("before"),
                       F.first("node").over(whole).alias("lowest"), F.last("node").over(whole).alias("highest"))
        .filter("(salt > 0 or lowest <> highest) and (before is null or before <> node)").select("entry", "node", "n"))


def _beside_hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, int, np.ndarray]]:
    """(hub, its set, node, its set) from rows (hub, part, node, text) with each hub's own text first."""
    hub, of_hub = None, np.zeros(0, np.uint64)
    for batch in batches:
        hubs, nodes = batch.column("hub").to_pylist(), batch.column("node").to_pylist()
        for i, own in shingle_sets(batch.column("text")):
            if set_key(own) != nodes[i]:  # another text under the same identifier
                continue
            if nodes[i] == hubs[i]:
                hub, of_hub = hubs[i], own
            elif hub == hubs[i]:
                yield hub, of_hub, nodes[i], own


def _link(n: int, m: int, both: int) -> bool:
    return 100 * both >= PERCENT * (n + m - both)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) that reach the similarity."""
    found = [(node, hub) for hub, of_hub, node, own in _beside_hubs(batches)
             if _link(len(own), len(of_hub), len(np.intersect1d(own, of_hub, assume_unique=True)))]
    yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])


DIFFERENCES = "hub long, node long, n int, differences int, far boolean, element long, left int, leads boolean"


def differences(own: np.ndarray, of_hub: np.ndarray, ranked: np.ndarray, order: np.ndarray) -> tuple[int, bool, np.ndarray, int]:
    """How many shingles only one of both sets has, whether the sets are too unlike to link, those of these shingles
    that are indexed, and how many of them lead.

    The order is shared by all sets beside one hub: shingles that the hub lacks come first, rare ones before others.
    Linked sets of n and m shingles differ in (n + m) / 7 at most. So if one of them differs from the hub by more than a
    link allows, they share more than `common` of the other's differences, one of them among those that lead.
    """
    added, missing = np.setdiff1d(own, of_hub, assume_unique=True), np.setdiff1d(of_hub, own, assume_unique=True)
    ordered = np.concatenate([x[np.lexsort((x, ranks(x, ranked, order)))] for x in (added, missing)])
    n, m, size = len(own), len(of_hub), len(ordered)
    far = not _link(n, m, n - len(added))
    allowed = 100 - PERCENT, 100 + PERCENT  # differences a link allows, as a part of both sizes
    common = (allowed[1] * size + allowed[0] * (m - n)) // (2 * allowed[1])
    return size, far, ordered if far else ordered[: size - common], size - common


def _least_in_common(n: Column, m: Column) -> Column:
    """Index entries that linked sets of n and m shingles share at least; beyond their sizes' reach if too unlike.

    Linked sets share `both` shingles or more. The prefix that ends first holds a quarter of its set and one more,
    and lacks no more of them than its set does.
    """
    both = F.ceil((n + m) * PERCENT / (100 + PERCENT))
    spare = lambda size: F.floor(size * (100 - PERCENT) / 100) + 1 - (size - both)
    unlike = F.least(n, m) * 100 < F.greatest(n, m) * PERCENT
    return F.when(unlike, 1 << 40).otherwise(F.greatest(F.lit(1), F.least(spare(n), spare(m))))


def _compared(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """What compare makes of the texts of pairs (node, hub). Every text travels once per pair, to where its hub is."""
    pairs = stage(pairs, "near_duplicates")
    parts = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / TEXTS_PER_HUB).alias("parts"))
    spokes = pairs.join(parts, "hub").select("hub", F.pmod(F.xxhash64("node"), F.col("parts")).cast("long").alias("part"), "node")
    own = parts.select("hub", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("hub").alias("node"))
    wanted = stage(spokes.union(own).join(nodes.select("node", "found_by"), "node"), "near_duplicates")
    if wanted.count() <= SMALL_ROWS:
        wanted = F.broadcast(wanted)
    return stage(
        docs.join(wanted, "found_by").select("hub", "part", "node", "text", (F.col("hub") != F.col("node")).alias("spoke"))
        .repartition("hub", "part").sortWithinPartitions("hub", "part", "spoke")
        .mapInArrow(compare, schema), "near_duplicates")


def least_ranked(recurring: DataFrame, room: int) -> int:
    """The lowest count of documents from which on all shingles have room; above all counts if none have.

    recurring: (shingle, documents). Counts are told apart by their first three digits, so that few values come
    to the driver however large they are.
    """
    digits = F.length(F.col("documents").cast("string"))
    step = F.pow(F.lit(10), F.greatest(digits - 3, F.lit(0))).cast("long")
    counts = recurring.groupBy((F.col("documents") - F.col("documents") % step).alias("least")).agg(F.count(F.lit(1)).alias("n"))
    least = (1 << 63) - 1
    for r in counts.orderBy(F.desc("least")).collect():
        room -= r["n"]
        if room < 0:
            break
        least = r["least"]
    return least


def near_duplicates(docs: DataFrame) -> DataFrame:
    """docs: (doc_id long, text). One row per row of docs: doc_id, n_shingles, component_id.

    component_id is the smallest doc_id that links reach. Null and empty texts, and those without words, have
    no shingles and link with nothing, not with each other either. Long texts are compared whole; an empty table gives
    no rows. Repeated rows are in one component. Texts with a null
    doc_id link like others; component_id is null where no text of the component has a doc_id.
    """
    # Texts are fetched again by identifier, or by a hash where it is null; what else that finds is told by its set.
    own_id = F.col("doc_id").cast("long")
    docs = docs.select(own_id.alias("doc_id"), F.coalesce(own_id, F.xxhash64("text")).alias("found_by"), "text")
    read = stage(docs.mapInArrow(_read_sets, "doc_id long, found_by long, node long, n long, shingle long, documents long"), "near_duplicates")
    members = read.filter("node is not null").select("doc_id", "found_by", "node", "n")
    recurring = stage(
        read.filter("shingle is not null").groupBy("shingle").agg(F.sum("documents").alias("documents")), "near_duplicates")
    top = recurring.filter(F.col("documents") >= least_ranked(recurring, RANKED)).toArrow().sort_by([("documents", "ascending"), ("shingle", "ascending")])
    ranked = top["shingle"].to_numpy().view(np.uint64)
    frequent_from = int((top["documents"].to_numpy() <= max(8, members.count() // FREQUENT_SHARE)).sum())
    by_value = np.argsort(ranked)
    known = docs.sparkSession.sparkContext.broadcast((ranked[by_value], by_value, frequent_from))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            rows: list[tuple[np.ndarray, int, int, int]] = []
            for _, own in shingle_sets(batch.column("text")):
                if not len(own) or (node := set_key(own)) in seen:
                    continue
                seen.add(node)
                rare, common = signatures(own, *known.value)
                rows.append((rare, 0, node, len(own)))
                if len(common):
                    rows.append((common, 1 + node % SALTS, node, len(own)))
            if len(seen) > 1_000_000:
                seen.clear()
            if rows:
                times = [len(r[0]) for r in rows]
                columns = [np.concatenate([r[0] for r in rows]).view(np.int64)]
                columns += [np.repeat(np.array([r[i] for r in rows], t), times) for i, t in ((1, np.int32), (2, np.int64), (3, np.int32))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["entry", "salt", "node", "n"])

    entries = docs.select("text").mapInArrow(index, "entry long, salt int, node long, n int")
    shared = stage(_shared_entries(entries), "near_duplicates")

    nodes = stage(
        members.filter("n > 0").groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.coalesce(F.min("doc_id"), F.min("found_by")).alias("found_by")), "near_duplicates")

    def components(links: DataFrame) -> DataFrame:
        ends = links.select(F.col("a").alias("id"), F.col("b").alias("key")).union(links.select("b", "b"))
        return connected_components(ends.select("id"), ends).withColumnsRenamed({"id": "node", "component": "part"})

    # Shingles of one passage are shared by the same nodes; one entry stands for all of them.
    holders = shared.groupBy("entry").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("y"))
    kept = holders.groupBy("size", "x", "y").agg(F.min("entry").alias("entry"), F.count(F.lit(1)).alias("stands_for")).select("entry", "stands_for")
    entries_of = shared.groupBy("node").agg(F.count(F.lit(1)).alias("entries"))
    placed = stage(shared.join(kept, "entry").join(entries_of, "node").withColumn("part", F.col("node")), "near_duplicates")

    # The text that others were copied from shares most of its entries, so it is the first hub; whoever is not
    # linked to it meets a hub drawn anew in each entry. A hub has then met all others of its entry and leaves it.
    alike = F.least("entries", "other_entries") >= _least_in_common(F.col("n"), F.col("other_n"))
    links, parts = None, None
    for first in ([-F.col("entries"), F.xxhash64("node")], [F.xxhash64("node")]):
        hub = F.min(F.struct(*[c.alias(f"by{i}") for i, c in enumerate(first)], F.col("node").alias("hub"), F.col("n").alias("other_n"),
                             F.col("entries").alias("other_entries"), F.col("part").alias("other_part")))
        hubs = placed.groupBy("entry").agg(hub.alias("hub")).select("entry", "hub.hub", "hub.other_n", "hub.other_entries", "hub.other_part")
        beside = placed.join(hubs, "entry").filter("node <> hub")
        found = _compared(docs, nodes, beside.filter(alike & (F.col("part") != F.col("other_part"))).select("node", "hub").distinct(),
                          _linked, "a long, b long")
        links = found if links is None else links.union(found)
        parts = components(links)
        if "centre" not in placed.columns:
            beside = beside.withColumn("centre", F.col("hub"))
        labelled = beside.select("entry", "node", "n", "entries", "stands_for", "centre").join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
        several = labelled.groupBy("entry").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count(F.lit(1)).alias("holders"))
        placed = stage(labelled.join(several.filter("low <> high").select("entry", "holders"), "entry"), "near_duplicates")

    def differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hub, of_hub, node, own in _beside_hubs(batches):
            size, far, indexed, leading = differences(own, of_hub, *known.value[:2])
            if 3 * size > len(own) + len(of_hub):  # less than half alike: too many differences to be of use
                continue
            at = np.arange(len(indexed))
            same = [pa.repeat(pa.scalar(x, t), len(at)) for x, t in (
                (hub, pa.int64()), (node, pa.int64()), (len(own), pa.int32()), (size, pa.int32()), (far, pa.bool_()))]
            yield pa.RecordBatch.from_arrays(
                [*same, pa.array(indexed.view(np.int64)), pa.array((size - at).astype(np.int32)), pa.array(at < leading)],
                names=["hub", "node", "n", "differences", "far", "element", "left", "leads"])

    # In crowded entries, those near the first hub meet where they differ from it alike; all others meet by entry.
    crowded = placed.filter(F.col("holders") > CROWD).select("node", F.col("centre").alias("hub")).distinct()
    apart = _compared(docs, nodes, crowded, differing, DIFFERENCES)
    near = apart.select("node", F.col("hub").alias("centre")).distinct().withColumn("near", F.lit(True))
    apart = apart.join(placed.select("node", "part").distinct(), "node")
    one, other = apart.filter("far").alias("one"), apart.filter("leads").alias("other")
    by_difference = one.join(other, F.expr(f"""
        one.hub = other.hub and one.element = other.element and one.part <> other.part
        and (not other.far or (one.leads and one.node < other.node))
        and least(one.left, other.left) * {2 * (100 + PERCENT)}
            >= {100 + PERCENT} * (one.differences + other.differences) - {100 - PERCENT} * (one.n + other.n)""")
    ).select("one.node", F.col("other.node").alias("hub"))
    placed = placed.join(near, ["node", "centre"], "left").withColumn("near", F.coalesce("near", F.lit(False)))
    others = placed.select("entry", F.col("node").alias("hub"), F.col("n").alias("other_n"), F.col("entries").alias("other_entries"),
                           F.col("part").alias("other_part"), F.col("near").alias("other_near"))
    by_entry = (
        placed.join(others, (placed["entry"] == others["entry"]) & (F.col("part") < F.col("other_part")) & alike & ~(F.col("near") & F.col("other_near")))
        .groupBy("node", "hub", "n", "other_n").agg(F.sum("stands_for").alias("common"))
        .filter(F.col("common") >= _least_in_common(F.col("n"), F.col("other_n"))).select("node", "hub")
    )
    parts = components(links.union(_compared(docs, nodes, by_difference.union(by_entry).distinct(), _linked, "a long, b long")))

    named = nodes.join(parts, "node", "left").select("node", "doc_id", F.coalesce("part", "node").alias("part"))
    smallest = named.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    of_node = named.join(smallest, "part").select("node", "component_id")
    worded = members.filter("n > 0").join(of_node, "node").select("doc_id", "n", "component_id")
    blank = members.filter("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return worded.union(blank).withColumnRenamed("n", "n_shingles")
