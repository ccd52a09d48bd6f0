"""Quality classification with a small convolutional network over bytes.

Learned filters slide over the whole text, byte by byte. Their strongest responses in each chunk (chunks
overlap by a filter's width) feed a small dense layer that gives the chunk's log-odds of being good; the
mean and the worst chunk are combined into one probability. The network is trained here with numpy on a
bounded sample. A filter over embedded bytes is a sum of one table row per offset, so scoring needs
lookups and additions only, on a bounded slice of text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.samples import labelled_texts
from martforge.llm.words import text_slices

FILTERS, WIDTH, EMBEDDING, HIDDEN = 24, 6, 8, 16
CHUNK = 400
TEXTS_PER_LABEL = 2000


@dataclass
class ByteNetwork:
    embedding: np.ndarray  # 256 x EMBEDDING
    filters: np.ndarray  # WIDTH x EMBEDDING x FILTERS
    bias: np.ndarray  # FILTERS
    inner: np.ndarray  # FILTERS x HIDDEN
    inner_bias: np.ndarray
    outer: np.ndarray  # HIDDEN
    outer_bias: np.ndarray  # 1
    combine: np.ndarray  # weights of the mean and the lowest chunk, and a constant

    @classmethod
    def fresh(cls, seed: int = 3) -> ByteNetwork:
        r = np.random.default_rng(seed)
        draw = lambda *shape, fan: (r.standard_normal(shape) / np.sqrt(fan)).astype(np.float32)
        zero = lambda n: np.zeros(n, np.float32)
        return cls(draw(256, EMBEDDING, fan=1), draw(WIDTH, EMBEDDING, FILTERS, fan=WIDTH * EMBEDDING), zero(FILTERS),
                   draw(FILTERS, HIDDEN, fan=FILTERS), zero(HIDDEN), draw(HIDDEN, fan=HIDDEN), zero(1),
                   np.array([1, 0, 0], np.float32))

    def tables(self) -> np.ndarray:
        """What every byte adds to every filter, for each offset: WIDTH x 256 x FILTERS."""
        return np.einsum("be,kef->kbf", self.embedding, self.filters).astype(np.float32)

    def chunk_odds(self, pooled: np.ndarray) -> np.ndarray:
        hidden = np.maximum(np.maximum(pooled + self.bias, 0) @ self.inner + self.inner_bias, 0)
        return hidden @ self.outer + self.outer_bias[0]


def responses(tables: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Every filter at every position of the last axis but its last WIDTH - 1 bytes."""
    n = raw.shape[-1] - WIDTH + 1
    out = tables[0].take(raw[..., :n], axis=0)
    for k in range(1, WIDTH):
        out += tables[k].take(raw[..., k: n + k], axis=0)
    return out


def document_odds(network: ByteNetwork, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(mean, lowest) chunk log-odds of every text in a slice; an empty text counts as one blank chunk."""
    lengths = np.diff(offsets)
    room = np.maximum(lengths, 1) + WIDTH - 1  # zero bytes part the texts
    at = np.concatenate(([0], np.cumsum(room)))
    padded = np.zeros(at[-1] + WIDTH, np.uint8)
    padded[np.arange(len(raw)) + np.repeat(at[:-1] - offsets[:-1], lengths)] = raw
    chunks = -(-np.maximum(lengths, 1) // CHUNK)
    first = np.concatenate(([0], np.cumsum(chunks)[:-1]))
    starts = np.repeat(at[:-1], chunks) + CHUNK * (np.arange(chunks.sum()) - np.repeat(first, chunks))
    ends = np.minimum(starts + CHUNK, np.repeat(at[:-1] + np.maximum(lengths, 1), chunks))
    pooled = np.empty((len(starts), FILTERS), np.float32)
    tables = network.tables()
    step = 16  # few enough chunks that their responses stay in a core's cache
    for i in range(0, len(starts), step):
        lo, hi = starts[i], ends[min(i + step, len(starts)) - 1]
        bounds = np.stack([starts[i: i + step], ends[i: i + step]], 1).ravel() - lo
        out = responses(tables, padded[lo: hi + WIDTH])
        pooled[i: i + step] = np.maximum.reduceat(out, bounds, axis=0)[::2]
    odds = network.chunk_odds(pooled)
    return np.stack([np.add.reduceat(odds, first) / chunks, np.minimum.reduceat(odds, first)], 1)


def _adam(params: list[np.ndarray], rate: float):
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    t = 0

    def step(grads: list[np.ndarray]) -> None:
        nonlocal t
        t += 1
        for p, g, (m, v) in zip(params, grads, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)

    return step


def train_network(samples: list[tuple[int, str]], epochs: int = 6, batch: int = 64, seed: int = 3) -> ByteNetwork:
    """Fit to (label 0/1, text). Chunks of a text carry its label; both labels weigh the same."""
    network, rng = ByteNetwork.fresh(seed), np.random.default_rng(seed)
    if len({label for label, _ in samples}) < 2:
        return network
    chunks, goals = [], []
    for label, text in samples:
        raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        for i in rng.permutation(max(1, -(-len(raw) // CHUNK)))[:4]:
            piece = np.zeros(CHUNK + WIDTH - 1, np.uint8)
            part = raw[i * CHUNK: (i + 1) * CHUNK + WIDTH - 1]
            piece[: len(part)] = part
            chunks.append(piece)
            goals.append(label)
        # Short texts set off few filters. An excerpt of good text is good; one of a bad text may miss what is bad.
        if label != 1:
            continue
        size = int(rng.integers(12, 200))
        i = int(rng.integers(0, max(1, len(raw) - size + 1)))
        piece = np.zeros(CHUNK + WIDTH - 1, np.uint8)
        piece[: len(raw[i: i + size])] = raw[i: i + size]
        chunks.append(piece)
        goals.append(label)
    data, goal = np.stack(chunks), np.array(goals, np.float32)
    weight = np.where(goal == 1, 0.5 / goal.mean(), 0.5 / (1 - goal.mean())).astype(np.float32)
    n = network
    step = _adam([n.embedding, n.filters, n.bias, n.inner, n.inner_bias, n.outer, n.outer_bias], 0.003)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(data)), max(1, len(data) // batch)):
            raw = data[rows]
            out = responses(n.tables(), raw)
            peak = out.argmax(1)  # rows x FILTERS: only the strongest place of a filter learns
            seen = np.take_along_axis(out, peak[:, None], 1)[:, 0] + n.bias
            pooled = np.maximum(seen, 0)
            inner = pooled @ n.inner + n.inner_bias
            hidden = np.maximum(inner, 0)
            odds = hidden @ n.outer + n.outer_bias[0]
            d = weight[rows] * (1 / (1 + np.exp(-odds)) - goal[rows]) / len(rows)
            d_inner = d[:, None] * n.outer * (inner > 0)
            d_seen = (d_inner @ n.inner.T) * (seen > 0)
            patch = raw[np.arange(len(rows))[:, None, None], peak[:, :, None] + np.arange(WIDTH)]  # rows, FILTERS, WIDTH
            shown = n.embedding[patch]
            d_embedding = np.zeros_like(n.embedding)
            np.add.at(d_embedding, patch, np.einsum("rf,kef->rfke", d_seen, n.filters))
            step([d_embedding, np.einsum("rf,rfke->kef", d_seen, shown), d_seen.sum(0), pooled.T @ d_inner,
                  d_inner.sum(0), hidden.T @ d, np.array([d.sum()], np.float32)])
    fit_combination(n, samples)
    return n


def fit_combination(network: ByteNetwork, samples: list[tuple[int, str]]) -> None:
    """Logistic regression of whole texts on their mean and lowest chunk."""
    goal = np.array([label for label, _ in samples], np.float64)
    x = np.concatenate([document_odds(network, raw, at) for _, raw, at in text_slices(pa.array([t for _, t in samples]))])
    x = np.concatenate([np.clip(x, -30, 30), np.ones((len(x), 1))], 1)
    weight, w = np.where(goal == 1, 0.5 / goal.mean(), 0.5 / (1 - goal.mean())), np.array([0.5, 0.5, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3)
        w += np.linalg.solve(hessian, x.T @ (weight * (goal - p)) - 1e-2 * w)
    network.combine = w.astype(np.float32)


def score_column(network: ByteNetwork, texts: pa.Array) -> np.ndarray:
    """Probability of good quality for every text."""
    parts = [document_odds(network, raw, at) for _, raw, at in text_slices(texts)]
    x = np.concatenate(parts) if parts else np.zeros((0, 2))
    return 1 / (1 + np.exp(-np.clip(np.clip(x, -30, 30) @ network.combine[:2] + network.combine[2], -30, 30).astype(np.float64)))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs: (doc_id, text, ...); labels: (doc_id, label 0/1), rows to learn from. docs' rows as the struct `row`
    with a `score` from 0 to 1 in front. Null and empty texts are scored as a blank page, long ones whole.
    Repeated rows score alike. Without both labels the network stays untrained and its scores mean nothing, but every
    row has one; an empty table gives no rows."""
    network = train_network(labelled_texts(docs, labels, TEXTS_PER_LABEL))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = pa.array(score_column(network, batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([score, batch.column("row")], ["score", "row"])

    rows = docs.select("text", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.mapInArrow(scored, f"score double, row {rows.schema['row'].dataType.simpleString()}")
