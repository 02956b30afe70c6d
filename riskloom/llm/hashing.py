"""Hashing of a text's words and word shingles, for use inside Spark's Arrow batches.

Words are the maximal runs without ASCII white space (``[^\\x20\\x09-\\x0D]+``), with A-Z
lower-cased.  Hashes are 64 bits wide, equal in every process, and depend on the word alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

#: Odd multipliers for the places of a shingle, so that the order of its words counts.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xA0761D6478BD642F], dtype=np.uint64)
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)
_LONG = 64  # bytes of a word beyond which it is hashed by itself


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the words of ``data`` at ``starts``, eight bytes at a time for all words at once."""
    eights = np.ndarray(len(data), dtype="<u8", buffer=data + bytes(8), strides=(1,))
    hashes, going = lengths.astype(np.uint64), np.arange(len(starts))
    for at in range(0, _LONG, 8):
        left = np.minimum(lengths[going] - at, 8)
        hashes[going] = mix(hashes[going] * _PLACES[0] + (eights[starts[going] + at] & _FIRST_BYTES[left]))
        going = going[lengths[going] > at + 8]
        if not len(going):
            return hashes
    for i in going.tolist():
        hashes[i] = xxh3_64_intdigest(data[starts[i]:starts[i] + lengths[i]])
    return hashes


def word_hashes_of(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text in turn, one 64-bit hash for each of its words in order; none for null and blank texts."""
    for group in _grouped(texts):
        ends = np.cumsum([len(text) + 1 for text in group])
        data = b" ".join(group).lower()  # of bytes, only A-Z have a lower case
        codes = np.frombuffer(data, dtype=np.uint8)
        letter = (codes != 32) & (codes - np.uint8(9) > 4)
        edge = np.flatnonzero(letter[1:] != letter[:-1]) + 1
        edge = np.concatenate((np.flatnonzero(letter[:1]), edge, len(data) + np.flatnonzero(letter[-1:]) ))
        starts, lengths = edge[::2], edge[1::2] - edge[::2]
        yield from np.split(hash_words(data, starts, lengths), np.searchsorted(starts, ends[:-1]))


def _grouped(texts: Iterable[str | None], most: int = 1 << 20) -> Iterator[list[bytes]]:
    """Consecutive texts as UTF-8, in lists of about ``most`` bytes."""
    group, size = [], 0
    for text in texts:
        group.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(group[-1])
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word of ``text``, in order."""
    return next(word_hashes_of([text]))


def join_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` (at most 5) consecutive words; a shorter sequence counts as one run."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    runs = words[:count] * _PLACES[0]
    for k in range(1, size):
        runs += words[k:k + count] * _PLACES[k]
    return mix(runs + np.uint64(size))


def shingle_sets(texts: Iterable[str | None], size: int = 5) -> Iterator[np.ndarray]:
    """For each text in turn, the sorted distinct hashes of its ``size``-word shingles."""
    for words in word_hashes_of(texts):
        runs = np.sort(join_hashes(words, size))
        yield runs[np.concatenate((runs[:1] == runs[:1], runs[1:] != runs[:-1]))]
