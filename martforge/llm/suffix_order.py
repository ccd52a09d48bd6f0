"""External suffix sorting by induction, with common prefixes.

A suffix that is smaller than its successor but follows a larger one starts a piece. Once such suffixes are in order,
all others follow: scanning the order upwards yields every falling suffix just after its successor was seen, scanning
it downwards yields the rising ones. Suffixes wait in queues, one per first character, as tuples of position and
common prefix with the one before; queues beyond a memory bound move to an unnamed temporary file. The pieces
themselves are put in order by a first such pass. Their names form a shorter text, which is sorted in memory if it
fits, and by the same induction otherwise.

Prefixes count up to a limit; suffixes that share more are in any order.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

MEMORY = 512 << 20  # bytes of queued tuples
NAMES_AT_ONCE = 20_000_000  # names sorted in memory
BLOCK = 1 << 20
PADDING = 8


class Queues:
    """A priority queue: tuples of arrays leave by character, and in order of arrival within one."""

    def __init__(self, memory: int):
        self.memory, self.size, self.file = memory, 0, None
        self.waiting: dict[int, list] = {}

    def push(self, chars: np.ndarray, *columns: np.ndarray) -> None:
        """Add tuples that are sorted by their character."""
        if not len(chars):
            return
        edges = [0, *(np.flatnonzero(chars[1:] != chars[:-1]) + 1).tolist(), len(chars)]
        for i, k in zip(edges, edges[1:]):
            self.waiting.setdefault(int(chars[i]), []).append(tuple(c[i:k] for c in columns))
        self.size += sum(c.nbytes for c in columns)
        if self.size > self.memory:
            self.file = self.file or tempfile.TemporaryFile()
            for queue in self.waiting.values():
                for i, part in enumerate(queue):
                    if isinstance(part[0], np.ndarray):
                        queue[i] = [(self.file.seek(0, 2), self.file.write(c.tobytes()), c.dtype)[::2] + (len(c),) for c in part]
            self.size = 0

    def _read(self, part) -> tuple[np.ndarray, ...]:
        if isinstance(part[0], np.ndarray):
            self.size -= sum(c.nbytes for c in part)
            return part
        columns = []
        for at, kind, length in part:
            self.file.seek(at)
            columns.append(np.frombuffer(self.file.read(length * kind.itemsize), kind))
        return tuple(columns)

    def pop(self, char: int) -> Iterator[tuple[np.ndarray, ...]]:
        """All tuples of a character in blocks, those pushed meanwhile included."""
        while parts := self.waiting.pop(char, None):
            held, size = [], 0
            for part in parts:
                held.append(self._read(part))
                size += len(held[-1][0])
                if size > BLOCK:
                    yield tuple(map(np.concatenate, zip(*held)))
                    held, size = [], 0
            if held:
                yield tuple(map(np.concatenate, zip(*held)))


def common_prefix(padded: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
    """Equal leading characters of the suffixes at a and b, up to a limit (one for all, or one each).

    padded: the text and PADDING more characters, so that bytes can be compared eight at a time.
    """
    limit = np.minimum(limit, len(padded) - PADDING - np.maximum(a, b))
    bytes_ = padded.itemsize == 1
    words = np.ndarray(len(padded) - PADDING, np.uint64, padded, strides=(1,)) if bytes_ else padded
    n = np.zeros(len(a), np.int64)
    open_ = np.arange(len(a))
    while len(open_):
        differ = words[a[open_] + n[open_]] ^ words[b[open_] + n[open_]]
        equal = differ == 0
        if bytes_:  # the lowest bit that differs names the first character that does
            ended = differ[~equal]
            n[open_[~equal]] += np.log2((ended & (~ended + np.uint64(1))).astype(float)).astype(np.int64) >> 3
        open_ = open_[equal]
        n[open_] += 8 if bytes_ else 1
        open_ = open_[n[open_] < limit[open_]]
    return np.minimum(n, limit)


def _lowest(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The lowest of values[first: last + 1] for many ranges."""
    power = np.log2(last - first + 1).astype(np.int64)
    levels = np.empty((int(power.max(initial=0)) + 1, len(values)), values.dtype)
    levels[0] = values
    for k in range(1, len(levels)):
        half = 1 << (k - 1)
        levels[k] = levels[k - 1]
        np.minimum(levels[k - 1, :-half], levels[k - 1, half:], out=levels[k, :-half])
    return np.minimum(levels[power, first], levels[power, last + 1 - (1 << power)])


class _Scan:
    """One scan over suffixes in order, which puts their predecessors of one kind into queues."""

    def __init__(self, text: np.ndarray, up: bool, chars: int, limit: int, memory: int):
        self.text, self.up, self.limit, self.queues = text, up, limit, Queues(memory)
        self.kind = np.min_scalar_type(limit + 1)
        # By first character: the lowest common prefix since the last suffix queued, or one less than none.
        self.since = np.full(chars if limit else 0, -1, np.int64)

    def send(self, char: int, at: np.ndarray, common: np.ndarray, same: bool) -> None:
        """Queue predecessors of suffixes that start with char, also those with an equal character if same."""
        before = self.text[np.maximum(at - 1, 0)]
        wanted = before > char if self.up else before < char
        if same:
            wanted |= before == char
        chosen = np.flatnonzero(wanted & (at > 0))
        chars = before[chosen]
        order = np.argsort(chars, kind="stable")
        chosen, chars = chosen[order], chars[order]
        if not self.limit:
            self.queues.push(chars, at[chosen] - 1)
            return
        new = np.ones(len(chosen), bool)
        new[1:] = chars[1:] != chars[:-1]
        first = np.where(new, 0, np.concatenate(([0], chosen[:-1] + 1)) if len(chosen) else 0)
        low = _lowest(common, first, chosen).astype(np.int64)
        low[new] = np.minimum(low[new], self.since[chars[new]])
        np.minimum(self.since, int(common.min()), out=self.since)
        last = np.append(new[1:], True) if len(chosen) else new
        after = chosen[last] + 1
        rest = np.full(len(after), 1 << 30)
        inside = after < len(common)
        rest[inside] = _lowest(common, after[inside], np.full(int(inside.sum()), len(common) - 1))
        self.since[chars[last]] = rest
        self.queues.push(chars, at[chosen] - 1, np.minimum(low + 1, self.limit).astype(self.kind))


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the end of the text is smallest."""
    rising = np.zeros(len(text), bool)
    differ = np.flatnonzero(text[1:] != text[:-1])
    if len(differ):
        rising[: differ[-1] + 1] = np.repeat(text[differ] < text[differ + 1], np.diff(differ, prepend=-1))
    return rising


def _induced(padded: np.ndarray, seeds: np.ndarray, common: np.ndarray, limit: int, memory: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """From the order of the seeds that of all suffixes, last characters first: character, positions upwards, and
    common prefixes with the position before (0 for the first). Without a limit only rising ones, without prefixes."""
    text = padded[:-PADDING]
    chars = np.flatnonzero(np.bincount(text)) if text.itemsize == 1 else np.unique(text)
    size = int(chars[-1]) + 1
    up, down = _Scan(text, True, size, limit, memory), _Scan(text, False, size, limit, memory)
    pair = lambda a, b: int(common_prefix(padded, np.array([a]), np.array([b]), limit)[0])
    falling = Queues(memory)
    edges = np.searchsorted(text[seeds], np.append(chars, size))
    end = np.array([len(text) - 1])
    up.queues.push(text[end], end, *([np.zeros(1, up.kind)] if limit else []))
    if limit:
        up.since[text[end]] = limit
    for char, i, k in zip(chars.tolist(), edges.tolist(), edges[1:].tolist()):
        last = None
        for at, *own in up.queues.pop(char):
            falling.push(np.full(len(at), char), at, *own)
            up.send(char, at, own[0] if own else at, True)
            last = at[-1]
        for first in range(i, k, BLOCK):
            at, own = seeds[first: min(k, first + BLOCK)], None
            if limit:
                own = common[first: min(k, first + BLOCK)].astype(up.kind)
                if first == i:
                    own[0] = pair(last, at[0]) if last is not None else 0
            up.send(char, at, own, False)
    for char in chars[::-1].tolist():
        found = []
        last = None
        for at, *own in down.queues.pop(char):
            down.send(char, at, own[0] if own else at, True)
            found.append((at, *own))
            last = at[-1]
        risen = tuple(map(np.concatenate, zip(*found))) if found else None
        fallen = list(falling.pop(char))
        fallen = tuple(map(np.concatenate, zip(*fallen))) if fallen else None
        if fallen is not None:
            at = fallen[0][::-1]
            own = None
            if limit:  # downwards, each prefix belongs to the position after
                own = np.empty(len(at), down.kind)
                own[1:] = fallen[1][:0:-1]
                own[0] = pair(last, at[0]) if last is not None else 0
            for first in range(0, len(at), BLOCK):
                down.send(char, at[first: first + BLOCK], own[first: first + BLOCK] if limit else None, False)
        if not limit:
            if risen is not None:
                yield char, risen[0][::-1], risen[0]
            continue
        parts, prefixes = [], []
        if fallen is not None:
            parts.append(fallen[0])
            prefixes.append(fallen[1])
        if risen is not None:
            at = risen[0][::-1]
            own = np.empty(len(at), down.kind)
            own[1:] = risen[1][:0:-1]
            own[0] = pair(fallen[0][-1], at[0]) if fallen is not None else 0
            parts.append(at)
            prefixes.append(own)
        yield char, np.concatenate(parts), np.concatenate(prefixes)


def _names_in_order(names: np.ndarray, starts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the pieces' suffixes by their first limit characters, and which share these with the one before.

    names: ranks of the pieces in text order, which start at starts. Each round packs as many ranks into a number as
    fit, so the compared length doubles or triples.
    """
    rank, length, n = names.astype(np.uint64), 1, len(names)
    bits = int(n + 1).bit_length()
    fold = max(2, 64 // bits)
    rank += np.uint64(1)
    while True:
        key = rank.copy()
        for k in range(1, fold):
            key <<= np.uint64(bits)
            key[: max(0, n - k * length)] |= rank[k * length:]
        order = np.argsort(key)
        key = key[order]
        same = np.zeros(n, bool)
        same[1:] = key[1:] == key[:-1]
        length *= fold
        if not same.any() or length >= n or (starts[length:] - starts[:-length]).min() >= limit:
            return order, same
        rank[order] = np.cumsum(~same).astype(np.uint64)


def sorted_suffixes(text: np.ndarray, limit: int, memory: int = MEMORY, names_at_once: int = NAMES_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All suffixes of a text of unsigned numbers, a block per first character, last characters first.

    Each block gives positions in ascending order of their suffixes, and for each how many characters its suffix shares
    with the one before, up to limit; 0 for the first of a block. An empty text has none.
    """
    if not len(text):
        return
    padded = np.append(text, np.zeros(PADDING, text.dtype))
    rising = _rising(text)
    starts = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    alike = np.zeros(len(starts), bool)
    if len(starts) > 1:
        # Pieces run up to the next start, its first character included.
        lengths = np.append(np.diff(starts) + 1, len(text) - starts[-1])
        number = np.full(len(text), -1, np.int32 if len(starts) < 1 << 31 else np.int64)
        number[starts] = np.arange(len(starts))
        place = starts[np.argsort(text[starts], kind="stable")]
        blocks = [at[number[at] >= 0] for _, at, _ in _induced(padded, place, place, 0, memory)]
        place = np.concatenate(blocks[::-1])
        number = number[place]
        size = np.minimum(lengths[number[1:]], lengths[number[:-1]])
        same = (lengths[number[1:]] == lengths[number[:-1]]) & (common_prefix(padded, place[1:], place[:-1], size) == size)
        same &= (number[1:] != len(starts) - 1) & (number[:-1] != len(starts) - 1)  # the last piece ends the text
        names = np.empty(len(starts), np.uint32)
        names[number] = np.concatenate(([0], np.cumsum(~same)))
        if len(names) <= names_at_once:
            order, alike = _names_in_order(names, starts, limit)
        else:
            depth = limit // 2 + 1  # a piece moves on by two characters at least
            order, shared = map(np.concatenate, zip(*list(sorted_suffixes(names, depth, memory, names_at_once))[::-1]))
            alike = shared >= depth
        starts = starts[order]
    common = np.where(alike, limit, 0)
    different = np.flatnonzero(~alike[1:]) + 1
    common[different] = common_prefix(padded, starts[different], starts[different - 1], limit)
    for _, at, own in _induced(padded, starts, common, limit, memory):
        yield at, own
