"""Removal of long passages that occur more than once, by suffix sorting.

Every byte that lies in a string of LENGTH bytes which also starts elsewhere is removed, in the same text or another.
No machine can sort the suffixes of a whole corpus, so texts are cut into shards that keep equal strings together: each
string of LENGTH bytes belongs to the lowest hash of the runs of KEY_BYTES bytes within it, which is the same wherever
the string stands. Neighbouring strings mostly share that hash, so a text becomes a few overlapping stretches, each a
row of numbers. Only stretches whose hash occurs again, there or elsewhere, are read once more; equal ones are read as two copies, however
many there are. A task sorts the suffixes of its stretches (`suffix_order`) and marks neighbours that share LENGTH
bytes or more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.suffix_order import sorted_suffixes
from martforge.llm.words import mixed
from martforge.sources.workspace import stage

LENGTH = 200
KEY_BYTES = 32
SLICE_BYTES = 1 << 20
SORTED_AT_ONCE = 6 << 20  # bytes of stretches sorted together, or one hash's stretches if they are more
_BASE = np.uint64(0x9E3779B97F4A7C15)
_VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
NAME = ["own_id", "own_text"]  # tells texts apart: the identifier, and a hash of the text


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(n, _BASE), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _window_lows(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every `width` neighbouring values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1: len(values)])


def stretches(raw: np.ndarray, edges: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of texts, given as bytes and where each text starts and the last one ends.

    Returns the number of each one's text, its shared hash, a hash of all its bytes, its first byte within the text, how
    many strings of `length` bytes it holds, and whether the shared hash stands in it more than once: only then can
    strings repeat within it.
    """
    width = min(KEY_BYTES, length)
    if len(raw) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64, bool))
    up, down = _powers(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUE[raw] * up[:-1], out=total[1:])
    runs = mixed((total[width:] - total[:-width]) * down[: len(raw) - width + 1])
    # The first and the last place of the lowest hash in each string; places take the lowest bits.
    place = np.arange(len(runs), dtype=np.uint64)
    bits = np.uint64((1 << len(runs).bit_length()) - 1)
    earliest = _window_lows(runs & ~bits | place, length - width + 1) & bits
    latest = bits - (_window_lows(runs & ~bits | (bits - place), length - width + 1) & bits)
    lows = runs[earliest]
    new = np.ones(len(lows), bool)
    new[1:] = lows[1:] != lows[:-1]
    new[edges[edges < len(lows)]] = True
    cut = np.maximum(edges[1:] - length + 1, edges[:-1])  # strings from here on leave their text
    new[cut[cut < len(lows)]] = True
    first = np.flatnonzero(new)
    count = np.diff(first, append=len(lows))
    text = np.searchsorted(edges, first, "right") - 1
    inside = first < cut[text]
    first, count, text = first[inside], count[inside], text[inside]
    whole = mixed((total[first + count + length - 1] - total[first]) * down[first] + count.astype(np.uint64))
    return text, lows[first], whole, first - edges[text], count, earliest[first] != latest[first + count - 1]


def _slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, edges of its texts) for about SLICE_BYTES at a time; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        yield first, raw[at[first]: at[last]], at[first: last + 1] - at[first]
        first = last


def _cut(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, raw, edges in _slices(batch.column("text")):
            text, key, whole, first, count, several = stretches(raw, edges, length)
            text = pa.array(text + row)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n).take(text) for n in NAME), pa.array(key.view(np.int64)), pa.array(whole.view(np.int64)),
                 pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)),
                 pa.array(several)], names=[*NAME, "key", "whole", "first", "strings", "several"])


def repeated_strings(texts: list[bytes], copies: list[int], length: int) -> Iterator[tuple[int, np.ndarray]]:
    """(number, [first, end) rows) of each text: its bytes in strings of `length` bytes that occur again.

    copies tells how many equal texts each one stands for.
    """
    sizes = np.array([len(t) + 1 for t, n in zip(texts, copies) for _ in range(min(n, 2))])
    number = np.array([i for i, n in enumerate(copies) for _ in range(min(n, 2))])
    joined = np.frombuffer(b"\xff".join([t for t, n in zip(texts, copies) for _ in range(min(n, 2))] + [b""]), np.uint8)  # no UTF-8 text has that byte
    repeats = np.zeros(len(joined) + 1, bool)
    for at, common in sorted_suffixes(joined, length):
        alike = np.flatnonzero(common >= length)
        repeats[at[alike]] = repeats[at[alike - 1]] = True
    starts = np.concatenate(([0], np.cumsum(sizes)))
    place = np.flatnonzero(repeats)
    of = np.searchsorted(starts, place, "right") - 1
    whole = place + length < starts[of + 1]
    place, of = place[whole], of[whole]
    if not len(place):
        return
    new = np.ones(len(place), bool)  # strings that touch or overlap make one run
    new[1:] = (place[1:] > place[:-1] + length) | (of[1:] != of[:-1])
    first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(place)) - 1
    begin, end, of = place[first] - starts[of[first]], place[last] - starts[of[last]] + length, of[first]
    runs = np.stack((begin, end), axis=1)
    for part in np.split(np.arange(len(of)), np.flatnonzero(np.diff(of)) + 1):
        k = of[part[0]]
        if k == 0 or number[k] != number[k - 1]:  # the second copy has the same ones
            yield int(number[k]), runs[part]


def _sort(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings within stretches that arrive sorted by their key."""
    held: list[tuple[int, int, int, bytes]] = []
    size = 0

    def spans() -> pa.RecordBatch:
        found = list(repeated_strings([h[3] for h in held], [h[2] for h in held], length))
        return pa.RecordBatch.from_arrays(
            [pa.array([held[i][k] for i, _ in found], pa.int64()) for k in (0, 1)]
            + [pa.array([r.astype(np.int32).tobytes() for _, r in found], pa.binary())], names=["key", "whole", "spans"])

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("key", "whole", "copies", "stretch"))):
            if size > SORTED_AT_ONCE and row[0] != held[-1][0]:
                yield spans()
                held, size = [], 0
            held.append(row)
            size += len(row[3]) * min(row[2], 2)
    if held:
        yield spans()


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes of their spans."""
    for batch in batches:
        sizes, kept, removed = [], [], []
        for text, begin, spans in zip(*(batch.column(c) for c in ("text", "begin", "spans"))):
            raw = (text.as_py() or "").encode()
            sizes.append(len(raw))
            begin, spans = begin.as_py() or [], spans.as_py() or []
            runs = [np.frombuffer(s, np.int32).reshape(-1, 2) + b for b, s in zip(begin, spans)]
            runs = np.concatenate(runs) if runs else np.zeros((0, 2), np.int64)
            runs = runs[np.argsort(runs[:, 0])]
            ends = np.maximum.accumulate(runs[:, 1])
            new = np.append(True, runs[1:, 0] > ends[:-1])[: len(runs)]
            runs = np.stack((runs[new, 0], ends[np.append(new[1:], True)[: len(runs)]]), axis=1).tolist()
            removed.append([{"begin": b, "end": e} for b, e in runs])
            kept.append(b"".join(raw[i:k] for i, k in zip([0, *(e for _, e in runs)], [*(b for b, _ in runs), len(raw)])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
             pa.array(removed, pa.list_(pa.struct({"begin": pa.int64(), "end": pa.int64()})))],
            names=["doc_id", "n_bytes", "kept", "removed"])


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """docs: (doc_id, text). One row per row of docs: doc_id, n_bytes, kept (the bytes left) and removed (begin, end).

    Removed is every byte of the UTF-8 text that lies in a string of `length` bytes which also starts at another place,
    in the same text or another; places are judged on the input. Removed runs that touch are one, so a character may be
    cut. Null and empty texts and those shorter than `length` stay as they are; null reads as empty. Equal texts, repeated
    rows included, lose everything if they are long enough. An empty table gives no rows.
    """
    own_text = F.xxhash64("text")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias(NAME[0]), own_text.alias(NAME[1]))
    cut = stage(
        docs.filter(F.octet_length("text") >= length).select(*NAME, "text")
        .mapInArrow(partial(_cut, length), "own_id long, own_text long, key long, whole long, first int, strings int, several boolean"), "repeated_passages")
    again = cut.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("several").alias("several")).filter("n > 1 or several").select("key")
    shared = stage(cut.join(again, "key"), "repeated_passages")
    # One text stands for all equal stretches.
    chosen = shared.groupBy("key", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*NAME, "first", "strings")).alias("at"))
    texts = docs.select(*NAME, F.encode("text", "UTF-8").alias("raw"))
    spans = stage(
        texts.join(chosen.select("key", "whole", "copies", "at.*"), NAME)
        .select("key", "whole", "copies", F.substring("raw", F.col("first") + 1, F.col("strings") + (length - 1)).alias("stretch"))
        .repartition("key").sortWithinPartitions("key").mapInArrow(partial(_sort, length), "key long, whole long, spans binary"), "repeated_passages")
    found = (
        shared.join(spans.dropDuplicates(["key", "whole"]), ["key", "whole"]).groupBy(*NAME)
        .agg(F.collect_list(F.struct("first", "spans")).alias("found")))
    return (
        docs.join(found, NAME, "left")
        .select("doc_id", "text", F.col("found.first").alias("begin"), F.col("found.spans").alias("spans"))
        .mapInArrow(_remove, "doc_id long, n_bytes long, kept binary, removed array<struct<begin: long, end: long>>"))
