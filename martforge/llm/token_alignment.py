"""Alignment of two tokenizers' tokens over whole texts, with counts of how often their tokens meet.

A text is read by a byte-level tokenizer (a `tokenizers` file) and a piece tokenizer (a `sentencepiece` model with
byte fallback). Both report character spans; these are the coarse cuts. A token that holds only part of a character,
or stands for one of its bytes, ends where its decoded bytes say. Bytes where tokens of both end cut them into groups;
tokens whose byte ranges overlap are linked.

Neither tokenizer joins anything across a space that follows a visible character, so texts are cut there and every
distinct stretch is read once per worker. Counts of linked pairs are summed by Spark; they come back to the tasks in
blocks of at most PAIRS_AT_ONCE pairs, each checked against that size, whatever the vocabularies hold.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.sources.workspace import stage

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
PAIRS_AT_ONCE = 4_000_000
STRETCHES_HELD = 400_000
LINKS_AT_ONCE = 4_000_000
CHARS_AT_ONCE = 1_000_000
CHARS_A_LINE = 4000  # tokenizers are slow on many short texts
# A space after a visible character starts a new stretch, except at the very end of a text.
_CUT = re.compile(r"(?<=\S) (?!\Z)")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def visible_bytes() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte: itself, or one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(moved)}


def _table(tokens: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Bytes and byte length by id, and whether the bytes are other than whole characters."""
    def partial(token: bytes) -> bool:
        try:
            token.decode()
        except UnicodeDecodeError:
            return True
        return False

    return tokens, np.array([len(t) for t in tokens]), np.array([partial(t) for t in tokens])


class TokenPair:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, folder: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(str(Path(folder, BYTE_TOKENIZER)))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=str(Path(folder, PIECE_TOKENIZER)))
        byte_of = visible_bytes()
        entries = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.of_a = _table([bytes(byte_of[c] for c in e) if all(c in byte_of for c in e) else e.encode() for e in entries])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.of_b = _table([
            bytes([int(found[1], 16)]) if (found := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces])
        self.of_b[2][[bool(_BYTE_PIECE.fullmatch(p)) for p in pieces]] = True
        self.kind = np.min_scalar_type(len(entries) * len(pieces))
        ids = range(max(len(entries), len(pieces)))
        self.names = [np.array([f"{i}{mark}" for i in ids], object) for mark in ",|;"]

    def key(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number for each pair of ids."""
        return (a * len(self.of_b[0]) + b).astype(self.kind)

    def spans(self, texts: list[str]) -> Iterator[tuple[list[list[int]], list[list[tuple[int, int]]], int, tuple]]:
        """Per tokenizer: ids and character spans of every text, what the spans lack of the leading space, its table."""
        read = self.a.encode_batch([" " + t for t in texts], add_special_tokens=False)
        yield [r.ids for r in read], [r.offsets for r in read], 0, self.of_a
        read = self.b.encode(texts, return_type="offset_mapping", num_threads=1)
        yield [r["ids"] for r in read], [r["offsets"] for r in read], 1, self.of_b


def _read(pair: TokenPair, lines: list[str]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Per tokenizer the ids and byte ends of all tokens, over all lines with a space before each; and whether the
    tokens of both give back a line's bytes. Lines where they do not are left out of the tokens."""
    whole = [f" {t}".encode() for t in lines]
    sizes = np.array([len(w) for w in whole])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    raw = np.frombuffer(b"".join(whole), np.uint8)
    char_at = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))  # first byte of every character
    first_char = np.searchsorted(char_at, starts)
    sound = np.ones(len(lines), bool)
    readings = []
    for ids, spans, shift, (token_bytes, lengths, partial) in pair.spans(lines):
        counts = np.array([len(i) for i in ids])
        line = np.repeat(np.arange(len(lines)), counts)
        flat = np.fromiter(chain.from_iterable(ids), np.int64, len(line))
        last = np.fromiter((s[1] for s in chain.from_iterable(spans)), np.int64, len(line)) + shift
        decoded = np.cumsum(lengths[flat])
        before = np.concatenate(([0], decoded))[np.concatenate(([0], np.cumsum(counts)))]
        sound &= np.diff(before) == sizes
        if b"".join(map(token_bytes.__getitem__, flat.tolist())) != raw.tobytes():
            sound &= [b"".join(map(token_bytes.__getitem__, i)) == w for i, w in zip(ids, whole)]
        coarse = char_at[np.minimum(first_char[line] + last, len(char_at) - 1)]
        readings.append((flat, np.where(partial[flat], decoded - before[line] + starts[line], coarse), line))
    return [(flat[sound[line]], ends[sound[line]]) for flat, ends, line in readings], sound


def _lines(texts: list[str]) -> list[list[str]]:
    """Texts that can be read as one line, joined by spaces; one that ends in white space ends its line."""
    lines, size = [[]], 0
    for text in texts:
        if size > CHARS_A_LINE or lines[-1] and (not lines[-1][-1] or lines[-1][-1][-1].isspace()):
            lines.append([])
            size = 0
        lines[-1].append(text)
        size += len(text) + 1
    return lines


def align(pair: TokenPair, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Align both readings of each text with a space before it.

    Returns per text COUNTS (all zero unless both readings give back its bytes), its groups as text, each ending in a
    semicolon, and the pairs of ids of all links in text order (as many as the last count says). Texts are those
    between _CUT's spaces, or whole ones that don't begin with white space.
    """
    lines = _lines(texts)
    ((a, a_ends), (b, b_ends)), sound = _read(pair, [" ".join(own) for own in lines])
    if not sound.all():  # find the texts at fault
        lines = [part for own, good in zip(lines, sound) for part in ([own] if good else [[t] for t in own])]
        ((a, a_ends), (b, b_ends)), sound = _read(pair, [" ".join(own) for own in lines])
    starts = np.cumsum([0] + [len(t.encode()) + 1 for t in texts])
    ends_a, ends_b = np.zeros(starts[-1] + 1, bool), np.zeros(starts[-1] + 1, bool)
    ends_a[a_ends], ends_b[b_ends] = True, True
    upto_a, upto_b = np.cumsum(ends_a), np.cumsum(ends_b)
    cuts, both = np.flatnonzero(ends_a | ends_b), np.flatnonzero(ends_a & ends_b)
    at_a, at_b = upto_a[cuts] - ends_a[cuts], upto_b[cuts] - ends_b[cuts]  # a stretch up to a cut lies in one token of each
    # Names in the order of groups: those of the first tokenizer, then those of the second.
    names = np.empty(len(a) + len(b), object)
    last_a, last_b = upto_a[both] - 1, upto_b[both] - 1
    in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    named = pair.names[0][a]
    named[last_a] = pair.names[1][a[last_a]]
    names[np.arange(len(a)) + np.repeat(last_b + 1 - in_b, in_a)] = named
    named = pair.names[0][b]
    named[last_b] = pair.names[2][b[last_b]]
    names[np.arange(len(b)) + np.repeat(last_a + 1, in_b)] = named
    upto = (upto_a + upto_b)[starts].tolist()
    names = names.tolist()
    groups = ["".join(names[i:k]) for i, k in zip(upto, upto[1:])]
    counts = np.stack([np.diff(np.cumsum(m)[starts]) for m in (ends_a, ends_b, ends_a & ends_b, ends_a | ends_b)], axis=1)
    return counts, groups, pair.key(a[at_a], b[at_b])


class _Stretches:
    """The stretches met so far, each aligned once; forgotten when there are too many."""

    def __init__(self, folder: str):
        self.pair = TokenPair(folder)
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.links: list[bytes] = []
        self.counts = np.zeros((0, len(COUNTS)), np.int64)

    def _add(self, new: list[str]) -> None:
        counts, groups, links = align(self.pair, new)
        self.number.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        self.groups += groups
        raw, ends = links.tobytes(), (np.cumsum(counts[:, -1]) * links.itemsize).tolist()
        self.links += [raw[i:k] for i, k in zip([0, *ends], ends)]
        self.counts = np.concatenate((self.counts, counts))

    def read(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, str, bytes]]:
        """For each text its COUNTS, the hash of its groups and its links."""
        if len(self.groups) > STRETCHES_HELD:
            self.clear()
        cut = [_CUT.split(t) if t else [] for t in texts]
        new, size = [], 0
        for stretch in dict.fromkeys(chain.from_iterable(cut)):
            if stretch in self.number:
                continue
            new.append(stretch)
            size += len(stretch)
            if size > CHARS_AT_ONCE:
                self._add(new)
                new, size = [], 0
        if new:
            self._add(new)
        nothing = np.zeros(len(COUNTS), np.int64), "", b""
        for own in cut:
            numbers = list(map(self.number.__getitem__, own))
            counts = self.counts[numbers]
            if not own or not counts[:, 0].all():
                yield nothing
                continue
            groups = "".join(map(self.groups.__getitem__, numbers))[:-1]
            yield counts.sum(axis=0), hashlib.sha256(groups.encode()).hexdigest(), b"".join(map(self.links.__getitem__, numbers))


@lru_cache(maxsize=1)
def _stretches(folder: str) -> _Stretches:
    """Kept by a Python worker between its tasks."""
    return _Stretches(folder)


def _slices(column: pa.Array) -> Iterator[list[str | None]]:
    """The texts of a column, about CHARS_AT_ONCE characters at a time."""
    held, size = [], 0
    for text in column:
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size > CHARS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def aligned_texts(docs: DataFrame, folder: str) -> DataFrame:
    """Per row of docs: doc_id, COUNTS, groups_sha256, and all its links as an array of pair keys in bytes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = _stretches(folder)
        for batch in batches:
            at = 0
            for texts in _slices(batch.column("text")):
                counts, sha, links = zip(*met.read(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), *map(pa.array, np.stack(counts, axis=1)), pa.array(sha), pa.array(links)],
                    names=["doc_id", *COUNTS, "groups_sha256", "links"])
                at += len(texts)

    schema = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, links binary"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, schema)


def linked_pairs(aligned: DataFrame, kind: np.dtype) -> DataFrame:
    """How many links of all texts hold each pair: key, times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counts() -> pa.RecordBatch:
            keys, times = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(times.astype(np.int64))], names=["key", "times"])

        for batch in batches:
            for links in batch.column("links"):
                held.append(np.frombuffer(links.as_buffer(), kind))
                size += len(held[-1])
                if size > LINKS_AT_ONCE:
                    yield counts()
                    held, size = [], 0
        if held:
            yield counts()

    return aligned.select("links").mapInArrow(count, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))


def align_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """docs: (doc_id, text). One row per row of docs: doc_id, COUNTS, n_best, count_sum, groups_sha256.

    n_best counts the links whose pair is the most frequent one of its piece over all docs, ties included; count_sum
    adds up the frequencies of the links' pairs. groups_sha256 hashes the ids of all groups, `a1,a2|b1;a3|b2,b3`.

    Null and empty texts, and texts whose tokens of either kind do not give back their bytes, have no tokens: zeros
    and an empty groups_sha256. Texts of any length are read whole. Repeated rows count each time and give equal rows;
    an empty table gives no rows. folder holds both tokenizers and defaults to TOKENIZER_DIR.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    pair = TokenPair(folder)
    kind, pieces = pair.kind, len(pair.of_b[0])
    aligned = stage(aligned_texts(docs, folder), "token_alignment")
    pairs = stage(linked_pairs(aligned, kind), "token_alignment")
    piece = F.col("key") % pieces
    most = pairs.groupBy(piece.alias("piece")).agg(F.max("times").alias("most"))
    blocks = max(1, math.ceil(pairs.count() * 1.2 / PAIRS_AT_ONCE))
    rated = stage(
        pairs.withColumn("piece", piece).join(most, "piece")
        .select("key", "times", (F.col("times") == F.col("most")).cast("long").alias("best"), F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block")),
        "token_alignment")
    rows = aligned.select("*", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for block in range(blocks):
        table = rated.filter(F.col("block") == block).toArrow().sort_by("key")
        known = docs.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("key", "times", "best")))
        if block:  # one block in memory at a time
            rows = stage(rows, "token_alignment")
        rows = rows.mapInArrow(_rated(known, kind), rows.schema)
    return rows.select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")


def _rated(known, kind: np.dtype):
    """Adds what the links' pairs in the known block give to n_best and count_sum."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times, best = known.value
        keys = keys.astype(kind)
        for batch in batches:
            more = np.zeros((2, len(batch)), np.int64)
            for i, links in enumerate(batch.column("links") if len(keys) else ()):
                own = np.frombuffer(links.as_buffer(), kind)
                at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                at = at[keys[at] == own]
                more[:, i] = best[at].sum(), times[at].sum()
            for name, sums in zip(("n_best", "count_sum"), more):
                sums += batch.column(name).to_numpy()
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(sums))
            yield batch

    return rate
