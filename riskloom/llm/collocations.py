"""Phrases whose words occur together far more often than chance would have it.

Phrases grow by one word at a time.  A phrase of k + 1 words is a pair of overlapping phrases of k
words, and it can be frequent only if both are.  Each round reads the texts once and counts pairs of
neighbouring phrases that passed the round before:

* the most frequent phrases are ranked, and their ranks address a table directly: pairs of ranks fall
  into square tiles, and a tile with many pairs is counted with one dense ``bincount``;
* the pairs of thin tiles, and those with a phrase beyond the ranks, are counted as sorted coordinates.

The frequent pairs are ranked again for the next round.  Tasks send a row for each distinct pair, and
Spark adds them up.  Two tables of a fixed greatest size are sent to all tasks: the ranks, and a bitmap
of the frequent phrases, which only saves work; counts are exact whatever it lets through.

Words and phrases are known by 63-bit hashes that include the language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.hashing import hash_words, mix
from riskloom.session import written

UNKNOWN = "und"
TILE = 512  # ranks along each side of a tile
RANKED = 1 << 15  # phrases of each length that have a rank
BITMAP_BITS = 1 << 30  # most bits of the bitmap; it has 16 for each frequent phrase, as long as they fit
HELD_WORDS = 1 << 19  # distinct words that a task gathers before it adds up their counts
HELD_PAIRS = 1 << 20  # the same for pairs

#: For each place k to cut a phrase: its score, k, and the counts of both parts.  Products may pass 64 bits.
SCORES_OF_CUTS = """
transform(sequence(1, size(heads)), k -> named_struct(
    'score', (1000 * cast(a as decimal(38,0)) * cast(n as decimal(38,0)))
             div (cast(heads[k - 1] as decimal(38,0)) * cast(tails[k - 1] as decimal(38,0))),
    'k', k, 'l', heads[k - 1], 'r', tails[k - 1]))
"""

_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_ID = np.uint64(1 << 63)  # set in every id, so that ranks and ids can stand in one column
_KIND = np.zeros(256, dtype=np.uint8)  # 0: part of a word, 1: between words, 2: end of a piece
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = 2


@dataclass
class Words:
    """The words of some texts in order: their bytes, hashes, and the number of the piece that each is in."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    pieces: np.ndarray


def split_words(texts: Iterable[str | None], langs: Iterable[str]) -> Iterator[Words]:
    """Lower-case A-Z and split texts into pieces and words, about two megabytes of texts at a time."""
    group, salts, size = [], [], 0
    for text, lang in zip(texts, langs):
        group.append((text or "").encode("utf-8", "surrogatepass"))
        salts.append(lang)
        size += len(group[-1])
        if size >= 1 << 21:
            yield _split(group, salts)
            group, salts, size = [], [], 0
    if group:
        yield _split(group, salts)


def _split(texts: list[bytes], langs: list[str]) -> Words:
    data = b"\n".join(texts).lower() + b"\n"  # of bytes, only A-Z have a lower case
    kind = _KIND[np.frombuffer(data, dtype=np.uint8)]
    word = kind == 0
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    if word[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    breaks = np.flatnonzero(kind == 2)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    codes, names = pd.factorize(np.array(langs, dtype=object))
    salts = np.array([hash_words(n, np.array([0]), np.array([len(n)]))[0] for n in (str(x).encode() for x in names)])
    salt = salts[codes][np.searchsorted(text_ends, starts, side="right")]
    return Words(data, starts, ends - starts, pair_ids(salt, hash_words(data, starts, ends - starts)),
                 np.searchsorted(breaks, starts))


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The id of an ordered pair: a word in its language, or a phrase made of two that overlap."""
    return mix(left * _LEFT + right * _RIGHT) | _ID


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of each word in ``docs`` (lang, text): lang, word, a."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            for lang, rows in batch.groupby("lang", sort=False):
                for words in split_words(rows["text"], [lang] * len(rows)):
                    ids, first, counts = np.unique(words.ids, return_index=True, return_counts=True)
                    if not len(ids):
                        continue
                    at, to = words.starts[first], words.starts[first] + words.lengths[first]
                    held.append(pd.DataFrame({"id": ids, "lang": lang, "a": counts, "word": [
                        words.data[i:j].decode("utf-8", "surrogatepass") for i, j in zip(at.tolist(), to.tolist())]}))
            if sum(map(len, held)) > HELD_WORDS:
                held = [_add_words(held)]
                if len(held[0]) > HELD_WORDS // 2:
                    yield held.pop()[["lang", "word", "a"]]
        if held:
            yield _add_words(held)[["lang", "word", "a"]]

    found = docs.mapInPandas(count, "lang string, word string, a long")
    return found.groupBy("lang", "word").agg(F.sum("a").alias("a"))


def _add_words(counted: list[pd.DataFrame]) -> pd.DataFrame:
    rows = pd.concat(counted, ignore_index=True)
    _, first, of = np.unique(rows["id"].to_numpy(), return_index=True, return_inverse=True)
    return rows.iloc[first].assign(a=np.bincount(of, weights=rows["a"]).astype(np.int64))


def with_word_ids(words: DataFrame) -> DataFrame:
    """Add ``id`` to ``words`` (lang, word)."""
    @F.pandas_udf("long")
    def ids(lang: pd.Series, word: pd.Series) -> pd.Series:
        found = [words.ids for words in split_words(word, lang)]  # each text is one word
        return pd.Series(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))

    return words.withColumn("id", ids("lang", "word"))


@dataclass
class Known:
    """The frequent phrases of one length: a bitmap of all, and the ids of the most frequent with their ranks."""

    bits: np.ndarray
    ids: np.ndarray  # in ascending order
    ranks: np.ndarray
    by_rank: np.ndarray

    def has(self, ids: np.ndarray) -> np.ndarray:
        at = ids & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def rank(self, ids: np.ndarray) -> np.ndarray:
        """The rank of each id, or -1."""
        if not len(self.ids):
            return np.full(len(ids), -1)
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return np.where(self.ids[at] == ids, self.ranks[at], -1)

    def code(self, ids: np.ndarray) -> np.ndarray:
        """The rank of each id, else the id itself; ranks take few bytes on their way through a shuffle."""
        rank = self.rank(ids)
        return np.where(rank >= 0, rank, ids.view(np.int64))

    def decode(self, codes: np.ndarray) -> np.ndarray:
        ids = codes.astype(np.int64).view(np.uint64)
        ids[codes >= 0] = self.by_rank[codes[codes >= 0]]
        return ids


def known_phrases(frequent: DataFrame, ranked: int = RANKED) -> Known:
    """Build the two bounded tables from ``frequent`` (id, lang, a)."""
    bits = 1 << 15  # one piece of the bitmap
    while bits < min(16 * frequent.count(), BITMAP_BITS):
        bits *= 2
    place = F.col("id").bitwiseAND(F.lit(bits - 1))
    pieces = (frequent.groupBy(F.shiftright(place, 15).alias("piece"))
              .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")).collect())
    bitmap = np.zeros(bits // 8, dtype=np.uint8)
    for piece, part in pieces:
        bitmap[piece << 12:(piece + 1) << 12] = np.frombuffer(part, dtype=np.uint8)
    # neighbours in rank are of one language, so that they meet in the same tiles
    top = frequent.orderBy(F.desc("a"), "id").select("lang", "a", "id").limit(ranked).toPandas()
    ids = top.sort_values(["lang", "a", "id"], ascending=[True, False, True])["id"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(ids)
    return Known(bitmap, ids[order], order, ids)


def count_sorted(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up the counts of equal pairs by sorting them."""
    if not len(left):
        return left, right, counts
    order = np.lexsort((right, left))
    left, right, counts = left[order], right[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], (left[1:] != left[:-1]) | (right[1:] != right[:-1]))))
    return left[first], right[first], np.add.reduceat(counts, first)


def count_pairs(left: np.ndarray, right: np.ndarray, known: Known) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct pairs with their counts: by direct address in full tiles, by sorting elsewhere."""
    row, column = known.rank(left), known.rank(right)
    inside = (row >= 0) & (column >= 0)
    side = len(known.ids) // TILE + 1
    tile = np.where(inside, row // TILE * side + column // TILE, side * side)
    sizes = np.bincount(tile, minlength=side * side + 1)
    full = np.flatnonzero(sizes[:-1] >= TILE * TILE // 8)
    for at in full.tolist():
        here = tile == at
        top, first = at // side * TILE, at % side * TILE
        counts = np.bincount((row[here] - top) * TILE + column[here] - first, minlength=TILE * TILE)
        cells = np.flatnonzero(counts)
        yield known.by_rank[top + cells // TILE], known.by_rank[first + cells % TILE], counts[cells]
    rest = ~np.isin(tile, full)
    yield count_sorted(left[rest], right[rest], np.ones(np.count_nonzero(rest), dtype=np.int64))


def count_longer(docs: DataFrame, frequent: DataFrame, length: int, least: int) -> DataFrame:
    """Phrases one word longer than the ``frequent`` ones (id, lang, a) of ``length`` words that occur ``least`` times.

    Returns before, after, id, a: the ids of a phrase without its last and without its first word, its
    own, and its count.
    """
    known = docs.sparkSession.sparkContext.broadcast(known_phrases(frequent))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for words in split_words(batch["text"], batch["lang"]):
                ids = words.ids
                for _ in range(length - 1):
                    ids = pair_ids(ids[:-1], ids[1:])
                passed = known.value.has(ids)
                kept = passed[:-1] & passed[1:] & (words.pieces[length:] == words.pieces[:-length])[:len(ids)]
                for part in count_pairs(ids[:-1][kept], ids[1:][kept], known.value):
                    held.append(part)
                    size += len(part[0])
                if size > HELD_PAIRS:
                    held = [count_sorted(*map(np.concatenate, zip(*held)))]
                    size = len(held[0][0])
                    if size > HELD_PAIRS // 2:
                        yield coded(held)
                        held, size = [], 0
        if held:
            yield coded(held)

    def coded(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
        before, after, counts = count_sorted(*map(np.concatenate, zip(*parts)))
        return pd.DataFrame({"before": known.value.code(before), "after": known.value.code(after), "a": counts})

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            before, after = known.value.decode(batch["before"].to_numpy()), known.value.decode(batch["after"].to_numpy())
            yield pd.DataFrame({"before": before.view(np.int64), "after": after.view(np.int64),
                                "id": pair_ids(before, after).view(np.int64), "a": batch["a"]})

    found = docs.mapInPandas(count, "before long, after long, a long")
    found = found.groupBy("before", "after").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
    return found.mapInPandas(decoded, "before long, after long, id long, a long")


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, list[DataFrame]]:
    """Word totals of each language, and the phrases of 1 to ``longest`` words that occur ``least`` times.

    A phrase has its words, its count ``a``, and the counts of all its beginnings (``heads``, the
    shortest first) and ends (``tails``, the longest first).
    """
    words = written(count_words(docs), "words")
    none = F.array().cast("array<long>")
    levels = [written(with_word_ids(words.where(F.col("a") >= least)), "phrases-1").select(
        "id", "lang", F.array("word").alias("words"), "a", none.alias("heads"), none.alias("tails"))]
    for length in range(1, longest):
        short = levels[-1]
        before = short.select(F.col("id").alias("before"), "lang", "words", F.concat("heads", F.array("a")).alias("heads"))
        after = short.select(F.col("id").alias("after"), F.element_at("words", -1).alias("last"),
                             F.concat(F.array("a"), "tails").alias("tails"))
        longer = count_longer(docs, short, length, least).join(before, "before").join(after, "after")
        levels.append(written(longer.select(
            "id", "before", "after", "lang", F.concat("words", F.array("last")).alias("words"), "a", "heads", "tails"),
            f"phrases-{length + 1}"))
    return words.groupBy("lang").agg(F.sum("a").alias("n")), levels


def find_collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text): lang, rank, phrase, a, l, r, n, score.

    Candidates have 2 to ``longest`` words and occur ``least`` times within pieces of text.  The score
    compares a phrase's count with what its two parts would have by chance, in thousandths, at the
    cut where it is lowest.  A phrase that only ever occurs within the same longer one is left out.
    Null texts are empty, and a null language is ``und``.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    totals, levels = frequent_phrases(docs, longest, least)
    found = None
    for k, level in enumerate(levels[1:], 2):
        rows = level.select("id", "lang", "words", "a", "heads", "tails")
        if k < longest:
            within = levels[k].select(F.explode(F.array("before", "after")).alias("id"), "a")
            rows = rows.join(within.distinct(), ["id", "a"], "left_anti")
        found = rows if found is None else found.unionByName(rows)
    best = F.array_min(F.expr(SCORES_OF_CUTS))
    rows = found.join(totals, "lang").withColumn("cut", best).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language, of those that occur 100 times in all documents."""
    return find_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
