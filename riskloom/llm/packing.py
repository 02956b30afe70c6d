"""Packing tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut into full pieces and a rest.  Pieces are placed by the
sum-of-squares rule: keep, for each gap that open sequences have left, the number of such
sequences, and put a piece where the sum of the squares of these numbers becomes smallest.
That keeps many different gaps open, so that later pieces find an exact fit.

Each task packs what it reads, in groups of bounded size, so tokens aren't moved between machines.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from riskloom.llm.tokens import WordTokenizer

LENGTH = 2048
PIECES_A_GROUP = 20_000  # packed together; each group leaves a few sequences part-filled
SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def pack_group(lengths: np.ndarray, capacity: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed longest first by the sum-of-squares rule."""
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, dtype=np.int64)
    sequence, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # moving a sequence from gap g to gap g - size changes the sum by 2 (count[g - size] - count[g] + 1);
        # a filled sequence (gap 0) counts no more, and a new one adds to its gap only
        change = 2 * (count[:capacity + 1 - size] - count[size:]) + 2
        change[0] = 1 - 2 * count[size]
        change[count[size:] == 0] = np.iinfo(np.int64).max
        gap = size + int(np.argmin(change))
        fresh = 2 * count[capacity - size] + 1 if size < capacity else 0
        if count[gap] and change[gap - size] <= fresh:
            count[gap] -= 1
            number = open_at[gap].pop()
        else:
            gap, number, made = capacity, made, made + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_at[gap - size].append(number)
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = LENGTH) -> DataFrame:
    """Tokenise and pack ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    A document is its text's ids and a closing 0; a null or empty text is the 0 alone.  Longer ones
    are cut into full pieces and a rest.  Returns a row for each piece: doc_id, piece and start
    (its place in the document), length, ids (little-endian 32-bit), and its sequence_id and offset.
    """
    def placed(pieces: list[tuple], group: int) -> pd.DataFrame:
        sequence, offset = pack_group(np.array([p[3] for p in pieces], dtype=np.int64), length)
        rows = pd.DataFrame(pieces, columns=["doc_id", "piece", "start", "length", "ids"])
        return rows.assign(sequence_id=(group << 20) + sequence, offset=offset)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, step = WordTokenizer(tokenizer_path), 4 * length
        held, group = [], TaskContext.get().partitionId() << 24
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], tokenizer.id_bytes(batch["text"])):
                ids += b"\0\0\0\0"
                for piece, at in enumerate(range(0, len(ids), step)):
                    held.append((doc_id, piece, at // 4, len(ids[at:at + step]) // 4, ids[at:at + step]))
                    if len(held) == PIECES_A_GROUP:
                        yield placed(held, group)
                        held, group = [], group + 1
        if held:
            yield placed(held, group)

    return docs.select("doc_id", "text").mapInPandas(pack, SCHEMA)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens, with the tokenizer file in $TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
