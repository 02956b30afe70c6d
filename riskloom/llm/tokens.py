"""Fast tokenisation with a vocabulary that never joins characters across white space."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CLOSING = r"^(?s:(?P<core>.*?)(?P<marks>[,.;:!?*#$]*))$"
IDS = pa.large_binary()
JOINED = 1 << 13  # words that are tokenised as one text


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit integers.

    Words repeat, so each different one of many texts is tokenised once.  This is exact for
    tokenizers that split at white space and drop it.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        self._tokenizer = Tokenizer.from_file(path)
        size = self._tokenizer.get_vocab_size()
        self._ends_word = np.array([(self._tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4")
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _each(self, words: pa.Array) -> pa.Array:
        """Ids of ``words``, tokenised one by one."""
        return pa.array([ids.tobytes() for ids in self._encode(words.to_pylist())], IDS)

    def _plain_words(self, words: pa.Array) -> pa.Array:
        """Ids of words of letters alone: tokenised in joined texts, cut where a word ends."""
        joined = (" ".join(words[at:at + JOINED].to_numpy(zero_copy_only=False)) for at in range(0, len(words), JOINED))
        ids = np.concatenate([np.empty(0, "<u4"), *(self._encode([text])[0] for text in joined)])
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            return self._each(words)
        places = np.concatenate(([0], 4 * ends)).astype(np.int64)
        return pa.Array.from_buffers(IDS, len(words), [None, pa.py_buffer(places), pa.py_buffer(ids)])

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Ids of ``words``.  One before closing marks is tokenised like the word alone, then the marks."""
        cores, marks = (part.dictionary_encode() for part in pc.extract_regex(words, CLOSING).flatten())
        plain = pc.utf8_is_alpha(cores.dictionary)
        known = self._plain_words(cores.dictionary.filter(plain))
        place = pc.if_else(plain, pa.array(np.cumsum(plain.to_numpy(zero_copy_only=False)) - 1), None)
        ids = pc.binary_join_element_wise(known.take(place.take(cores.indices)), self._each(marks.dictionary).take(marks.indices),
                                          pa.scalar(b"", IDS))
        others = ids.is_null()
        return pc.replace_with_mask(ids, others, self._each(words.filter(others)))

    def id_bytes(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in turn; a null text has none."""
        for some in _grouped(texts):
            by_text = pc.split_pattern(pc.replace_substring(pa.array(some, pa.large_string()), "\n", " "), " ")
            words = by_text.values.dictionary_encode()
            ids = self._word_ids(words.dictionary).take(words.indices)
            # the ids of all words lie in a row, so those of a text are one piece
            _, places, joined = ids.buffers()
            ends = np.frombuffer(places, np.int64)[by_text.offsets.to_numpy()].tolist()
            yield from (joined[start:end].to_pybytes() for start, end in zip(ends, ends[1:]))


def _grouped(texts: Iterable[str | None], characters: int = 32_000_000) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``characters`` altogether; null becomes empty."""
    some, size = [], 0
    for text in texts:
        some.append(text or "")
        size += len(some[-1])
        if size >= characters:
            yield some
            some, size = [], 0
    if some:
        yield some
