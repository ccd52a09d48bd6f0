"""Benchmark decontamination: passages of documents that repeat a benchmark item.

A window with as many shingles as an item slides over the document. Windows and items are compared by
64-bit SimHash fingerprints: a multi-index table over eight blocks of eight bits finds every item within the
radius, since a distance of 23 or less leaves two bits or fewer in some block. What it finds is verified by
the exact weighted Jaccard similarity of the two bags of shingles.

A window that shares no shingle with any item has similarity 0, so only windows around shared shingles are
fingerprinted; that leaves out no match. Items are held in memory in blocks of bounded size, each compared
with all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.words import shingle_hashes, text_slices, word_hashes

SIMILARITY = 0.75
RADIUS = 23
BLOCKS = 8
ITEMS_AT_ONCE = 20_000
_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)
_RESULT = "doc_id long, item_id long, similarity double, first_shingle long"


def _signs(shingles: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of the 64 bits of every shingle."""
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def fingerprints(shingles: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of `size` shingles, as eight bytes each."""
    total = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum(_signs(shingles), axis=0, out=total[1:])
    return np.packbits(total[size:] - total[: len(total) - size] > 0, axis=1)


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Sum of the smaller weights over the sum of the larger ones; a shingle weighs as often as it occurs."""
    return (a & b).total() / max(1, (a | b).total())


class ItemIndex:
    """Benchmark items by their number of shingles."""

    def __init__(self, items: list[tuple[int, str]]):
        self.groups: dict[int, tuple[list[int], np.ndarray, np.ndarray, list[Counter]]] = {}
        by_size: dict[int, list] = {}
        column = pa.array([text for _, text in items], pa.large_string())
        for first, raw, offsets in text_slices(column):
            hashes, at = shingle_hashes(*word_hashes(raw, offsets))
            for i in range(len(at) - 1):
                if own := len(range(at[i], at[i + 1])):
                    by_size.setdefault(own, []).append((items[first + i][0], hashes[at[i]: at[i + 1]]))
        for size, own in sorted(by_size.items()):
            marks = np.concatenate([fingerprints(h, size) for _, h in own])
            # for each block and each of its 256 values: the items within two bits of it
            near = _BITS[np.arange(256)[None, :, None] ^ marks.T[:, None, :]] <= RADIUS // BLOCKS
            self.groups[size] = [i for i, _ in own], marks, near, [Counter(h.tolist()) for _, h in own]
        every = [h for own in by_size.values() for _, h in own]
        self.shingles = np.unique(np.concatenate(every)) if every else np.zeros(0, np.uint64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.shingles >> np.uint64(44)] = True

    def shared(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the shingles that occur in an item."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        return at[np.isin(hashes[at], self.shingles)] if len(at) else at

    def matches(self, hashes: np.ndarray, shared: np.ndarray) -> dict[int, tuple[float, int]]:
        """Best (similarity, first shingle) of every item found in a document."""
        found: dict[int, tuple[float, int]] = {}
        for size, (ids, marks, near, bags) in self.groups.items():
            size = min(size, len(hashes))
            breaks = np.flatnonzero(np.diff(shared) > size) + 1
            for run in np.split(shared, breaks):
                low = max(0, int(run[0]) - size + 1)
                part = hashes[low: int(run[-1]) + size]
                windows = fingerprints(part, size)
                hits = near[0][windows[:, 0]]
                for b in range(1, BLOCKS):
                    hits = hits | near[b][windows[:, b]]
                places, items = np.nonzero(hits)
                close = _BITS[windows[places] ^ marks[items]].sum(1) <= RADIUS
                for i, k in zip(places[close].tolist(), items[close].tolist()):
                    similarity = weighted_similarity(Counter(part[i: i + size].tolist()), bags[k])
                    if similarity >= SIMILARITY and similarity > found.get(ids[k], (0.0, 0))[0]:
                        found[ids[k]] = similarity, low + i
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs: (doc_id long, text); benchmark: (item_id long, text). One row per document and item it repeats:
    doc_id, item_id, similarity (0.75 to 1) and first_shingle, where the best window starts.

    Null and wordless texts match nothing. An item of fewer than five words is one shingle, its whole text, and
    is found only in documents that consist of it. Repeated documents give rows each, exactly repeated items count once.
    Long texts are searched whole; without documents or items there are no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null and item_id is not null")
    blocks = -(-benchmark.count() // ITEMS_AT_ONCE)
    spark, leaks = docs.sparkSession, []
    for block in range(blocks):
        own = benchmark.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().collect()
        held = spark.sparkContext.broadcast([(r["item_id"], r["text"]) for r in own])

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(held.value)
            for batch in batches:
                rows, places = [], []
                for first, raw, offsets in text_slices(batch.column("text")):
                    hashes, at = shingle_hashes(*word_hashes(raw, offsets))
                    shared = index.shared(hashes)
                    owners = np.searchsorted(at, shared, "right") - 1
                    for i in np.unique(owners):
                        found = index.matches(hashes[at[i]: at[i + 1]], shared[owners == i] - at[i])
                        rows += [(item, *best) for item, best in found.items()]
                        places += [first + i] * len(found)
                columns = list(zip(*rows)) or [[], [], []]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(places, pa.int64())), pa.array(columns[0], pa.int64()),
                     pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.int64())],
                    names=["doc_id", "item_id", "similarity", "first_shingle"])

        leaks.append(docs.mapInArrow(search, _RESULT))
    if not leaks:
        return spark.createDataFrame([], _RESULT)
    found = leaks[0]
    for more in leaks[1:]:
        found = found.unionByName(more)
    return found
