"""WARC archives: writing with revisit records, and reading that survives record marks inside payloads.

Archives are plain text files that Spark writes: a row is a record, the line separator the blank lines
that end one. They are read back in splits, cut at every `WARC/1.1` line, so each piece is a candidate
record that names its successor by its length. Whether a candidate is real depends on the chain from
the start of its file: tasks emit (offset, successor) pairs without payloads, and pointer jumping keeps what
the chain reaches. A mark inside a payload is never reached; its piece is joined to the record it belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.sources.workspace import stage

MARK = b"WARC/1.1\r\n"
END = "\r\n\r\n"
SMALLEST_SHARED = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"  # what the format calls such a revisit
_PIECE = "file string, block long, place long"


def write_archive(pages: DataFrame, path: str, smallest: int = SMALLEST_SHARED) -> None:
    """pages: (page_id, url, html). One record per row under `path`, a file per partition.

    Of records with equal payloads of at least `smallest` bytes the one with the largest page_id holds the
    payload; the others are revisits of it without payload. Null html is an empty payload. Repeated rows of
    the page that holds a payload hold it too; a null page_id never does while another one is equal. Long payloads are
    written whole; an empty table gives an archive without records.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    size, digest = F.octet_length("html"), F.sha1(F.col("html").cast("binary"))
    shared = stage(
        rows.filter(size >= smallest).select("page_id", digest.alias("shared_digest"))
        .groupBy("shared_digest").agg(F.max("page_id").alias("first_page"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1").drop("n"), "warc")
    rows = rows.withColumn("digest", digest).withColumn("size", size)
    rows = rows.join(shared, (F.col("digest") == F.col("shared_digest")) & (F.col("size") >= smallest), "left")
    revisit = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    header = F.concat_ws(
        "\r\n", F.lit(MARK.decode().strip()),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn("page_id")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("Payload-Length: "), F.col("size")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("first_page"))),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size"))),
    )
    body = F.when(revisit, "").otherwise(F.col("html"))
    rows.select(F.concat(header, F.lit(END), body).alias("value")).write.option("lineSep", END).text(path)


def _split(piece: bytes) -> tuple[bytes, int]:
    """Header of a piece and the length its record should have, -1 without a valid header."""
    header, blank, _ = piece.partition(END.encode())
    at = header.rfind(b"\r\nContent-Length: ")
    number = header[at + 18:].split(b"\r\n")[0] if blank and at >= 0 else b""
    return header, len(header) + int(number) + 2 * len(END) if number.isdigit() else -1


def _pieces(spark: SparkSession, path: str, payloads: bool) -> DataFrame:
    """Candidate records with their place (bytes since the first piece of their file split)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, place = None, 0
        for batch in batches:
            out: dict[str, list] = {k: [] for k in ("file", "block", "place", "size", "expected", "piece")}
            for value, file, block in zip(*(batch.column(i) for i in range(3))):
                piece, own = value.as_py(), (file.as_py(), block.as_py())
                if own != split:
                    split, place = own, 0
                values = (*own, place, len(piece), _split(piece)[1], piece if payloads else None)
                for column, v in zip(out.values(), values):
                    column.append(v)
                place += len(piece) + len(MARK)
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(out.values(), (pa.string(), *[pa.int64()] * 4, pa.binary()))], names=list(out))

    rows = spark.read.option("lineSep", MARK.decode()).text(path)
    rows = rows.select(F.col("value").cast("binary"), "_metadata.file_path", "_metadata.file_block_start")
    return rows.mapInArrow(read, f"{_PIECE}, size long, expected long, piece binary")


def reachable(successor: np.ndarray, first: int) -> np.ndarray:
    """Which of n places the chain from `first` visits; successor n ends it. Jumps double each round."""
    n = len(successor)
    jump, seen = np.append(successor, n), np.zeros(n + 1, bool)
    seen[first] = True
    for _ in range(max(1, n.bit_length() + 1)):
        seen[jump[seen]] = True
        jump = jump[jump]
    return seen[:n]


def _broken(file: pd.DataFrame) -> pd.DataFrame:
    """Pieces of one archive file that are not whole records: the record each belongs to, null where none."""
    file = file.sort_values(["block", "place"], ignore_index=True)
    start = np.concatenate(([0], np.cumsum(file["size"].to_numpy() + len(MARK))))[:-1]
    after = start + file["expected"].to_numpy() + len(MARK)
    n = len(file)
    found = np.minimum(np.searchsorted(start, after), n - 1)
    successor = np.where((file["expected"] >= 0) & (start[found] == after), found, n)
    real = reachable(successor, min(1, n - 1)) & (np.arange(n) > 0)  # piece 0 lies before the first mark
    owner = np.maximum.accumulate(np.where(real, np.arange(n), 0))
    whole = real & (file["size"].to_numpy() == file["expected"].to_numpy())
    inside = (owner > 0) & (start < start[owner] + file["expected"].to_numpy()[owner])
    out = file[["file", "block", "place"]].copy()
    out["owner_block"] = pd.array(np.where(inside, file["block"].to_numpy()[owner], -1), "Int64")
    out["owner_place"] = np.where(inside, file["place"].to_numpy()[owner], -1)
    return out[~whole & (np.arange(n) > 0)]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives under `path`: (header string, payload binary).

    An archive file's offsets (not its payloads) are gathered in one task, so files should stay within the
    usual gigabyte. Bytes that belong to no record of the chain are left out.
    """
    places = _pieces(spark, path, payloads=False).drop("piece")
    broken = stage(
        places.groupBy("file").applyInPandas(_broken, f"{_PIECE}, owner_block long, owner_place long"), "warc")
    pieces = _pieces(spark, path, payloads=True).filter("not (block = 0 and place = 0)")
    whole = pieces.join(broken, ["file", "block", "place"], "left_anti").select("piece")
    parts = pieces.join(broken.filter("owner_block >= 0"), ["file", "block", "place"])

    def joined(record: pd.DataFrame) -> pd.DataFrame:
        record = record.sort_values(["block", "place"])
        return pd.DataFrame({"piece": [MARK.join(record["piece"])]})

    mended = parts.groupBy("file", "owner_block", "owner_place").applyInPandas(joined, "piece binary")

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers, payloads = [], []
            for piece in batch.column(0):
                piece = piece.as_py()
                header, expected = _split(piece)
                headers.append(header.decode("utf-8", "replace"))
                payloads.append(piece[len(header) + len(END): expected - len(END)])
            yield pa.RecordBatch.from_arrays([pa.array(headers, pa.string()), pa.array(payloads, pa.binary())], ["header", "payload"])

    return whole.unionByName(mended).mapInArrow(parsed, "header string, payload binary")


def header_field(name: str):
    """Value of a header line, null where the record has none."""
    value = F.regexp_extract("header", rf"(?m)^{name}: (.*?)\r?$", 1)
    return F.when(value != "", value)
