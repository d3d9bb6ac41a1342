"""Batch tokenization into flat arrays, and rolling hashes over word spans."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def make_byte_table(separators: str, lower_case: bool) -> bytes:
    """Build a translation table mapping ASCII ``separators`` to spaces and optionally A-Z to a-z."""
    uppercase = string.ascii_uppercase if lower_case else ""
    return bytes.maketrans(
        (separators + uppercase).encode(),
        (" " * len(separators) + uppercase.lower()).encode(),
    )


NOT_ALPHANUMERIC = "".join(char for char in map(chr, range(128)) if not char.isalnum())

CASE_SENSITIVE = make_byte_table(string.whitespace, lower_case=False)
LOWER_CASED = make_byte_table(string.whitespace, lower_case=True)
ALPHANUMERIC = make_byte_table(NOT_ALPHANUMERIC, lower_case=True)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts in one byte buffer, with a single space after each word.

    Word ``i`` starts at byte ``starts[i]`` of ``data``, and text ``t`` at word ``bounds[t]``. Both
    arrays include a trailing end offset.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_table: bytes) -> Words:
        """Tokenize ``texts`` using a table from ``make_byte_table``. Texts must be non-null."""
        raw, offsets = utf8_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        raw = np.frombuffer(raw.tobytes().translate(byte_table), np.uint8)
        in_word = raw != SPACE
        is_word_end = np.roll(in_word, 1) & ~in_word
        data = raw[in_word | is_word_end]
        starts = np.append(0, np.flatnonzero(data == SPACE) + 1)
        return cls(data, starts, np.searchsorted(np.flatnonzero(is_word_end), offsets))

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spaced(self) -> pa.StringArray:
        """Return each word with its trailing space."""
        offsets = pa.py_buffer(self.starts.astype(np.int32))
        return pa.StringArray.from_buffers(len(self), offsets, pa.py_buffer(self.data))

    def vocabulary(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.spaced().dictionary_encode()
        return pc.ascii_rtrim(encoded.dictionary, " "), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        vocab, indices = self.vocabulary()
        return hash_each(vocab)[indices]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets, including the end."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_each(texts: pa.Array) -> np.ndarray:
    values = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class RollingHashes:
    """Polynomial rolling hashes over a hash sequence, computed in constant time per span."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), _BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._shifts = np.full(len(hashes) + 1, _INVERSE_BASE, np.uint64).cumprod()

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return ((self._sums[ends] - self._sums[starts]) * self._shifts[starts]).view(
            np.int64
        )

    def of_length(self, length: int) -> np.ndarray:
        """Return the hash of every span of ``length`` elements, indexed by start position."""
        sums = self._sums[length:] - self._sums[:-length]
        return (sums * self._shifts[:-length]).view(np.int64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def range_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the range index of each element in concatenated ranges of the given lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)
