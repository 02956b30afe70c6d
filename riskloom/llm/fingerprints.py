"""SimHash fingerprints of texts, and the search for all fingerprints within a Hamming radius.

Each pair of neighbouring words is a term; a term votes once for each time it occurs.  Its hash
says which way it votes on each of 128 bits, and the majority sets the bit.  Texts that share
most of their word pairs agree in most bits.

``with_next`` puts documents in order and compares each with the one after it.  Texts travel once, compressed.

For the search the bits are cut into one block more than the radius.  Two fingerprints within the
radius agree in at least one whole block, so one table for each block finds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.hashing import join_hashes, mix, word_hashes_of

BITS = 128
ROWS_A_RANGE = 5_000  # documents that are put in order together, as long as there are no more than
MOST_RANGES = 5_000


def simhash(words: np.ndarray) -> tuple[int, int]:
    """The two signed 64-bit halves of the fingerprint of a text with these word hashes; (0, 0) without words."""
    terms = join_hashes(words, 2)
    if not len(terms):
        return 0, 0
    hashes = np.stack((terms, mix(terms ^ np.uint64(0x5851F42D4C957F2D))), axis=1)
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 16_320):  # sums of 255 rows at a time fit in a byte
        bits = np.unpackbits(hashes[at:at + 16_320].view(np.uint8), axis=1)
        votes += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    high, low = np.packbits(2 * votes > len(hashes)).view(np.int64).tolist()
    return high, low


def fingerprint(text: str) -> Column:
    """The fingerprint of a text column as two longs.  Equal texts have equal fingerprints; null is like empty."""
    @F.pandas_udf("high long, low long")
    def prints(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([simhash(words) for words in word_hashes_of(texts)], columns=["high", "low"])

    return prints(text)


def unpack(packed: pd.Series) -> list[str]:
    """The texts that ``with_next`` has compressed."""
    reader = zstandard.ZstdDecompressor()
    return [reader.decompress(p).decode("utf-8", "surrogatepass") for p in packed]


def with_next(docs: DataFrame) -> DataFrame:
    """Each document of ``docs`` (doc_id, text) with the next one in ascending doc_id: doc_id, n_chars, packed, fp, next.

    ``packed`` is the compressed text, null texts being empty, and ``next`` has the packed and fp of the
    following document; after the last comes the first.  Repeated doc_ids follow each other, in the
    order of their compressed texts.  The ids are cut into ranges at ids that occur.  The document at
    which a range begins is also sent to the range before, so no range waits for another.
    """
    ids = docs.where("doc_id IS NOT NULL").agg(F.count("*"), F.min("doc_id"))
    rows, first = ids.first()
    parts = min(1 + rows // ROWS_A_RANGE, MOST_RANGES)
    inner = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 20_000)).first()[0] if parts > 1 else []
    # a bounded list: one id for each range
    starts = np.array(sorted({first or 0, *(inner or [])}), dtype=np.int64)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = zstandard.ZstdCompressor()
        for batch in batches:
            doc = batch["doc_id"].to_numpy(np.int64)
            part = np.searchsorted(starts, doc, side="right") - 1
            texts = [t or "" for t in batch["text"]]
            prints = np.array([simhash(words) for words in word_hashes_of(texts)], dtype=np.int64).reshape(-1, 2)
            rows = pd.DataFrame({
                "part": part, "guest": False, "doc_id": doc, "n_chars": [len(t) for t in texts],
                "packed": [writer.compress(t.encode("utf-8", "surrogatepass")) for t in texts],
                "high": prints[:, 0], "low": prints[:, 1]})
            yield rows
            begins = rows[starts[part] == doc]
            if len(begins):
                yield begins.assign(part=(begins["part"] - 1) % len(starts), guest=True)

    sent = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInPandas(
        send, "part int, guest boolean, doc_id long, n_chars long, packed binary, high long, low long")
    order = Window.partitionBy("part").orderBy("guest", "doc_id", "packed")
    rows = sent.select("part", "guest", "doc_id", "n_chars", "packed", F.struct("high", "low").alias("fp"))
    return (rows.withColumn("next", F.lead(F.struct("packed", "fp")).over(order)).where("NOT guest")
            .select("doc_id", "n_chars", "packed", "fp", "next"))


def count_near(prints: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """For each query_id of ``queries``, how many rows of ``prints`` have a fingerprint within ``radius`` bits: n_near."""
    return within_radius(prints, queries, radius).groupBy("query_id").agg(F.sum("rows").alias("n_near"))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return (F.bit_count(a["high"].bitwiseXOR(b["high"])) + F.bit_count(a["low"].bitwiseXOR(b["low"])))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, from 0 to 1; unrelated texts come near one half."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def as_hex(a: Column) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(a["high"]), 16, "0"), F.lpad(F.hex(a["low"]), 16, "0")))


def _blocks(fp: Column, radius: int) -> Column:
    """(number, bits) of each of radius + 1 blocks; a block may not span the two halves."""
    left = (radius + 2) // 2
    blocks = []
    for half, count in (("high", left), ("low", radius + 1 - left)):
        edges = [round(64 * k / count) for k in range(count + 1)] if count else []
        for start, end in zip(edges, edges[1:]):
            mask = (1 << (end - start)) - 1
            bits = F.shiftrightunsigned(fp[half], start)
            blocks.append(F.struct(F.lit(len(blocks)).alias("block"),
                                   (bits.bitwiseAND(F.lit(mask)) if mask < 2**63 else bits).alias("bits")))
    return F.array(*blocks)


def within_radius(prints: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """All fingerprints within ``radius`` bits of each query's.

    ``prints`` has a column ``fp`` (high, low), ``queries`` also ``query_id``.  Returns query_id, fp,
    distance and rows, the number of rows of ``prints`` with that fingerprint.  Rows with equal
    fingerprints are counted before the search, so a large group of copies is one entry.
    """
    known = prints.groupBy("fp").agg(F.count("*").alias("rows"))
    table = known.select("fp", "rows", F.inline(_blocks(F.col("fp"), radius)))
    asked = queries.select("query_id", F.col("fp").alias("asked"), F.inline(_blocks(F.col("fp"), radius)))
    near = distance(F.col("fp"), F.col("asked"))
    return (asked.join(table, ["block", "bits"]).where(near <= radius)
            .select("query_id", "fp", near.alias("distance"), "rows").distinct())
