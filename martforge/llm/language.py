"""Language identification by compression.

A text compresses best after text of its own language. For each language a dictionary of raw sample text
is kept, every document is compressed with each of them, and the language with the smallest output wins.
Texts are lower-cased and reduced to letters and spaces first, and long ones are compressed in pieces so
that the dictionary matters to the end. The margin over the runner-up tells how sure the choice is.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pandas as pd
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.samples import labelled_texts

DICTIONARY_BYTES = 1 << 16
PIECE_BYTES = 2000
TEXTS_PER_LANGUAGE = 400
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_NOT_LETTERS = re.compile(r"(?:[\W\d_])+")


def letters_only(text: str) -> bytes:
    return _NOT_LETTERS.sub(" ", text.lower()).encode("utf-8", "replace")


def train_dictionaries(samples: list[tuple[str, str]]) -> dict[str, bytes]:
    """Raw dictionary content per language from (language, text) samples.

    Every text gives an equal part of the dictionary, the first text from its start, the last from its end and those
    between from in between, so that all places in a text are learned from. What short texts leave free goes to longer
    ones.
    """
    texts: dict[str, list[bytes]] = {}
    for language, text in samples:
        texts.setdefault(language, []).append(letters_only(text))
    content = {}
    for language, own in sorted(texts.items()):
        left, parts = DICTIONARY_BYTES, {}
        for done, i in enumerate(sorted(range(len(own)), key=lambda i: len(own[i]))):
            size = min(len(own[i]), max(0, left // (len(own) - done) - 1))
            start = (len(own[i]) - size) * i // max(1, len(own) - 1)
            parts[i] = own[i][start: start + size]
            left -= size + 1
        content[language] = b" ".join(parts[i] for i in range(len(own)))
    return content


def language_scorer(dictionaries: dict[str, bytes]) -> Callable[[str | None], tuple[str, float]]:
    """A function giving (language, confidence from 0 to 1) for one text."""
    settings = zstd.ZstdCompressionParameters(
        strategy=zstd.STRATEGY_LAZY, min_match=4, search_log=5, window_log=18, hash_log=15, chain_log=16,
        target_length=16, write_content_size=False, write_checksum=False, write_dict_id=False)
    compressors = {
        k: zstd.ZstdCompressor(dict_data=zstd.ZstdCompressionDict(v, dict_type=zstd.DICT_TYPE_RAWCONTENT),
                               compression_params=settings)
        for k, v in dictionaries.items()
    }

    def score(text: str | None) -> tuple[str, float]:
        if not text or not compressors or not _LETTER.search(text):
            return UNKNOWN, 0.0
        data = letters_only(text)
        pieces = [data[i: i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = {k: sum(len(c.compress(p)) for p in pieces) for k, c in compressors.items()}
        best = min(sizes, key=lambda k: (sizes[k], k))
        # bytes saved over each other language, relative to the text's length, as evidence against it
        scale = 1 + 0.01 * sizes[best]
        return best, 1 / sum(math.exp((sizes[best] - s) / scale) for s in sizes.values())

    return score


def identify_languages(docs: DataFrame, known: DataFrame, narrow: float = 0.6) -> DataFrame:
    """docs: (doc_id, text); known: (doc_id, lang), rows to learn from. Returns (doc_id, lang_pred, score, sure).

    Null texts and texts without a letter are `und` with score 0; so is everything when nothing can be
    learned. Of languages that compress a text equally well the first in text order is taken. Long texts are read whole,
    repeated rows are judged alike, and an empty table gives no rows. `sure` is false where the margin over the next language is narrow (score below `narrow`).
    """
    samples = labelled_texts(docs, known.select("doc_id", F.col("lang").alias("label")), TEXTS_PER_LANGUAGE)
    dictionaries = train_dictionaries(samples)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = language_scorer(dictionaries)
        for batch in batches:
            found = [score(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found],
                                "score": pd.Series([f[1] for f in found], dtype="float64")})

    # a null identifier would turn the column into floats on the way, so identifiers travel as text
    key = docs.schema["doc_id"].dataType
    return (
        docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
        .mapInPandas(identify, "doc_id string, lang_pred string, score double")
        .select(F.col("doc_id").cast(key).alias("doc_id"), "lang_pred", "score", (F.col("score") >= narrow).alias("sure"))
    )
