"""Toxicity by a subsequence string kernel.

The kernel counts the four-letter subsequences two strings share, gaps allowed and discounted, so an insult
still matches when characters are inserted, left out or spaced apart. A support vector machine is trained
on Nystroem features: kernel values against landmark strings, whitened by the landmarks' own kernel matrix.
Its decision function is linear in the subsequences that the landmarks contain, so after training it is
folded into one table of weights, and whole texts are scored by sliding over every letter: the highest sum
within a short window is the document's margin.

Labels belong to whole documents. The insult in a toxic one is found by alternating between training and
picking each toxic document's most suspicious words (multiple-instance learning); every word of a clean
document counts as clean.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.samples import labelled_texts
from martforge.llm.words import text_slices

LETTERS, SPAN, DECAY = 4, 6, 0.7
WINDOW = 9
LANDMARKS = 450
COST = 10.0
ROUNDS = 5
TEXTS_PER_LABEL = 2500
_GAPS = [(a, b, c, np.float32(DECAY ** (c - LETTERS + 1))) for a, b, c in combinations(range(1, SPAN), LETTERS - 1)]

# Letter classes: a-z, four for other scripts' bytes, 0 for white space; anything else is skipped.
_SKIP = 255
_CLASS = np.full(256, _SKIP, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:192] = 27 + np.arange(64) % 4
_WORD = re.compile(r"[^\W\d_]+")
_LETTERS = " abcdefghijklmnopqrstuvwxyz\u00c0\u00c1\u00c2\u00c3"
_APART = 31  # in no word, so in no learned subsequence


def letter_codes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter classes with one 0 between words, and each row's start among them; rows begin and end with 0."""
    rows = len(offsets) - 1
    marked = np.insert(_CLASS[raw], offsets, 0) if len(raw) else np.zeros(rows + 1, np.uint8)
    starts = offsets + np.arange(rows + 1)
    keep = marked != _SKIP
    before = np.concatenate(([0], np.cumsum(keep)))
    codes, starts = marked[keep], before[starts]
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == 0) & (codes[:-1] == 0)
    again[starts] = False
    before = np.concatenate(([0], np.cumsum(~again)))
    return codes[~again], before[starts]


def subsequence_keys(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.float32]]:
    """For each way to skip letters: the 20-bit key of the subsequence starting at every position, and its weight."""
    wide = np.concatenate([codes, np.zeros(SPAN, np.uint8)]).astype(np.int32)
    n = len(codes)
    for a, b, c, weight in _GAPS:
        yield (wide[:n] << 15) | (wide[a: n + a] << 10) | (wide[b: n + b] << 5) | wide[c: n + c], weight


@dataclass
class SubsequenceModel:
    weights: np.ndarray  # one per subsequence key
    slope: float
    offset: float

    def windows(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Letters of a slice, each row's start among them, and the window sum from every letter on."""
        codes, starts = letter_codes(raw, offsets)
        apart = WINDOW + SPAN  # no window reaches into the next row
        codes = np.insert(codes, np.repeat(starts, apart), np.tile([0] + [_APART] * (apart - 1), len(starts)))
        starts = starts + apart * np.arange(len(starts))
        n = len(codes)
        at = np.zeros(n, np.float32)
        for keys, weight in subsequence_keys(codes):
            at += self.weights[keys] * weight
        total = np.zeros(n + WINDOW, np.float64)
        np.cumsum(at, out=total[1: n + 1], dtype=np.float64)
        total[n + 1:] = total[n]
        sums = total[WINDOW:] - total[:n]
        return codes, starts, sums

    def margins(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Highest window sum of every row of a slice; rows without letters get that of blank text."""
        _, starts, sums = self.windows(raw, offsets)
        return np.maximum.reduceat(sums, starts[:-1])

    def strongest(self, texts: list[str]) -> list[str]:
        """The letters of each text's highest window."""
        found = []
        for _, raw, offsets in text_slices(pa.array(texts, pa.large_string())):
            codes, starts, sums = self.windows(raw, offsets)
            for a, b in zip(starts[:-1], starts[1:]):
                i = a + int(sums[a:b].argmax())
                found.append("".join(_LETTERS[c] for c in codes[i: i + WINDOW + SPAN - 1] if c != _APART))
        return found

    def score_column(self, texts: pa.Array) -> np.ndarray:
        parts = [self.margins(raw, at) for _, raw, at in text_slices(texts)]
        margin = np.concatenate(parts) if parts else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def _word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word number, subsequence key, weight) of every subsequence of every word, boundaries included."""
    column = pa.array(words, pa.large_string())
    numbers, keys, weights = [], [], []
    for first, raw, offsets in text_slices(column):
        codes, starts = letter_codes(raw, offsets)
        owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        codes = codes[: starts[-1]]
        for k, (key, weight) in enumerate(subsequence_keys(codes)):
            reach = np.arange(len(codes)) + _GAPS[k][2]
            inside = reach <= starts[owner + 1]  # the next row's leading 0 closes the word
            numbers.append(owner[inside] + first)
            keys.append(key[inside])
            weights.append(np.full(inside.sum(), weight))
    return np.concatenate(numbers), np.concatenate(keys), np.concatenate(weights)


def _kernel(words: tuple[np.ndarray, np.ndarray, np.ndarray], n: int, landmarks: np.ndarray, slot: np.ndarray) -> np.ndarray:
    """Kernel values of n words against the landmarks' feature rows (one row per slot)."""
    number, key, weight = words
    known = slot[key] >= 0
    out = np.zeros((n, landmarks.shape[1]), np.float32)
    number, rows, weight = number[known], slot[key[known]], weight[known]
    order = np.argsort(number, kind="stable")
    number, rows, weight = number[order], rows[order], weight[order]
    for part in np.array_split(np.arange(len(number)), max(1, len(number) // 20_000)):
        if len(part):
            own, first = np.unique(number[part], return_index=True)
            out[own] += np.add.reduceat(landmarks[rows[part]] * weight[part, None], first, axis=0)
    return out


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Linear support vector machine with squared hinge loss by Newton steps; the last weight is the constant."""
    x = np.concatenate([x, np.ones((len(x), 1), x.dtype)], 1).astype(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + np.eye(len(w)), a.T @ y[inside])
        if np.allclose(new, w, atol=1e-5):
            break
        w = new
    return w


def train_model(samples: list[tuple[int, str]], seed: int = 7) -> SubsequenceModel:
    """Fit to (label 0/1, text). With one label only, every text gets the score one half."""
    weights = np.zeros(1 << 20, np.float32)
    if len({label for label, _ in samples}) < 2:
        return SubsequenceModel(weights, 0.0, 0.0)
    rng = np.random.default_rng(seed)
    bags = [(label, sorted({w for w in _WORD.findall(text.lower()) if len(w) > 2})) for label, text in samples]
    toxic, clean = (Counter(w for label, own in bags if label == k for w in own) for k in (1, 0))
    suspicion = {w: n / (1 + 20 * clean[w]) for w, n in toxic.items()}
    pool = list(clean)
    common = [w for w, _ in clean.most_common(2000)]
    clean_texts = [text for label, text in samples if not label]
    hard: list[str] = []
    few = max(1, sum(label for label, _ in samples) // 200)  # rare words recur in copies of one text
    model = SubsequenceModel(weights, 1.0, 0.0)
    for _ in range(ROUNDS):
        found = Counter(w for label, own in bags if label for w in sorted(own, key=lambda w: -suspicion[w])[:2])
        insults = [w for w, n in found.most_common(3000) if n > few and not clean[w]] or [w for w, _ in found.most_common(50)]
        # insults as written, and made-up spellings with one letter put in or left out
        bent = [w[:i] + (w[i - 1] if i % 2 else "x") + w[i:] for w in insults for i in [int(rng.integers(1, len(w)))]]
        good = [*hard, *common, *rng.choice(pool, min(len(pool), 4000)).tolist()]
        words = insults + bent + good
        y = np.array([1.0] * (2 * len(insults)) + [-1.0] * len(good))
        marks = [*rng.permutation(insults)[: LANDMARKS // 3].tolist()]
        marks += rng.permutation(hard or good)[: LANDMARKS - len(marks)].tolist()
        number, key, weight = _word_features(marks)
        used, row = np.unique(key, return_inverse=True)
        table = np.zeros((len(used), len(marks)), np.float32)
        np.add.at(table, (row, number), weight)
        table /= np.sqrt((table**2).sum(0)) + 1e-6
        slot = np.full(1 << 20, -1, np.int32)
        slot[used] = np.arange(len(used))
        values, vectors = np.linalg.eigh((table.T @ table).astype(np.float64))
        strong = values > 1e-4
        whiten = vectors[:, strong] / np.sqrt(values[strong])
        x = _kernel(_word_features(words), len(words), table, slot) @ whiten
        cost = np.where(y > 0, len(good) / (2 * len(insults)), 1.0) * COST
        w = _machine(x, y, cost)
        weights[:] = 0
        weights[used] = table @ (whiten @ w[:-1])
        # pick each toxic document's insults anew, and learn from the clean windows most like insults
        words = sorted(toxic)
        margin = []
        for i in range(0, len(words), 20_000):  # a few at a time, as a word has a hundred features
            part = words[i: i + 20_000]
            n, k, v = _word_features(part)
            margin += np.bincount(n, weights[k] * v, len(part)).tolist()
        suspicion = {t: m - 2.0 * (clean[t] > 0) for t, m in zip(words, margin)}
        hard = sorted({*hard, *model.strongest(clean_texts)})
    margin = np.concatenate([model.margins(raw, at) for _, raw, at in text_slices(pa.array([t for _, t in samples]))])
    goal = np.array([label for label, _ in samples], np.float64)
    x, w = np.stack([margin, np.ones(len(margin))], 1), np.zeros(2)
    balance = np.where(goal == 1, 0.5 / goal.mean(), 0.5 / (1 - goal.mean()))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (balance * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (balance * (goal - p)) - 0.1 * w)
    model.slope, model.offset = float(w[0]), float(w[1])
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs: (doc_id, text, ...); labels: (doc_id, label 0/1), rows to learn from. docs' rows as the struct `row`
    with a `score` from 0 to 1 in front. Null and empty texts have no insult and score lowest; long texts are read
    whole and score by their worst passage. Repeated rows score alike. Without both labels every score is one half;
    an empty table gives no rows."""
    model = train_model(labelled_texts(docs, labels, TEXTS_PER_LABEL))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = pa.array(model.score_column(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([score, batch.column("row")], ["score", "row"])

    rows = docs.select("text", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.mapInArrow(scored, f"score double, row {rows.schema['row'].dataType.simpleString()}")
