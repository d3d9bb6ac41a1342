"""Document tokenization and chunking to the training sequence length."""

from __future__ import annotations

import itertools
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, posexplode
from tokenizers import Tokenizer

from cinefold.llm.tasks import to_list_array, make_text_udf
from cinefold.llm.words import CASE_SENSITIVE, Words, range_ids, concat_ranges

TOKEN = np.dtype("<u4")

# Memory limit for each worker's cache of token ids by word.
_REMEMBERED_BYTES = 48 << 20

# Each slice of text requires a full scan of the word cache, so slices are larger than the default.
_SLICE_BYTES = 4 << 20

_WORDS_PER_CALL = 2_000

# A tokenizer is assumed to drop whitespace if it encodes this text the same whole and word by word.
_PROBE = " One,  two\tthree's\n\n4\r\nfive.\x0bsix\x0c7 "


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into chunks of up to ``max_length`` tokens.

    Returns one ``(doc_id, piece, start, length, ids)`` row per chunk. Only a document's last chunk
    can be shorter than ``max_length``. ``start`` is the chunk's token offset in the document, and
    ``ids`` holds its token ids as little-endian unsigned 32-bit integers. ``tokenizer_file`` is a
    ``tokenizers`` file that must be available on every executor. A null or empty text yields just
    ``end_id``. Every row is chunked independently, even if its id is null or duplicated, and other
    columns are ignored.
    """
    tokenize_udf = make_text_udf(
        partial(
            _tokenize_batch,
            tokenizer_file=tokenizer_file,
            max_length=max_length,
            end_id=end_id,
        ),
        "array<binary>",
        _SLICE_BYTES,
    )
    return docs.select(
        "doc_id", posexplode(tokenize_udf("text")).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * max_length).alias("start"),
        (octet_length("ids") / TOKEN.itemsize).cast("bigint").alias("length"),
        "ids",
    )


def _tokenize_batch(
    texts: pa.Array, tokenizer_file: str, max_length: int, end_id: int
) -> pa.Array:
    ids, bounds = _get_encoder(tokenizer_file).encode(texts)
    ids = np.insert(ids, bounds[1:], end_id)
    bounds = bounds + np.arange(len(bounds))
    chunk_counts = -(-np.diff(bounds) // max_length)
    text_idx = range_ids(chunk_counts)
    offsets = (
        np.append(
            bounds[text_idx] + concat_ranges(0, chunk_counts) * max_length, len(ids)
        )
        * TOKEN.itemsize
    )
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]
    return to_list_array(
        pa.Array.from_buffers(pa.binary(), len(text_idx), buffers), text_idx, len(texts)
    )


class _Encoder:
    """A tokenizer wrapper that caches token ids per word if the tokenizer drops whitespace."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = itertools.chain.from_iterable(map(self._ids_of, _PROBE.split()))
        self._drops_white_space = self._ids_of(_PROBE) == list(per_word_ids)
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, TOKEN)
        self._starts = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` offsets delimiting the texts."""
        if not self._drops_white_space:
            per_text_ids = [
                np.array(self._ids_of(text), TOKEN) for text in texts.to_pylist()
            ]
            return np.concatenate(per_text_ids), np.cumsum([0, *map(len, per_text_ids)])
        self._forget_if_full()
        words = Words.of(texts, CASE_SENSITIVE)
        vocab, vocab_idx = words.vocabulary()
        cache_idx = self._entries(vocab)
        starts = self._starts[cache_idx]
        lengths = (self._starts[cache_idx + 1] - starts)[vocab_idx]
        ids = self._ids[concat_ranges(starts[vocab_idx], lengths)]
        return ids, np.append(0, np.cumsum(lengths))[words.bounds]

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _entries(self, vocab: pa.Array) -> np.ndarray:
        """Return the cache index of each word, adding any missing words to the cache."""
        vocab_idx = pc.index_in(self._words, vocab).fill_null(-1).to_numpy()
        cache_idx = np.full(len(vocab), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._remember(vocab.take(misses))
        return cache_idx

    def _remember(self, words: pa.Array) -> None:
        ids, starts = [self._ids], [self._starts]
        for batch in itertools.batched(
            words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        ):
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, TOKEN))
            ends = np.searchsorted(encoded.word_ids, np.arange(len(batch)), "right")
            starts.append(starts[-1][-1] + ends)
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._starts = np.concatenate(ids), np.concatenate(starts)

    def _forget_if_full(self) -> None:
        """Evict the newer half of the cache until it fits; common words tend to be cached first."""
        while (
            self._words.nbytes + self._ids.nbytes + self._starts.nbytes
            > _REMEMBERED_BYTES
        ):
            half = len(self._words) // 2
            self._words, self._starts = self._words[:half], self._starts[: half + 1]
            self._ids = self._ids[: self._starts[-1]]


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_file: str) -> _Encoder:
    return _Encoder(tokenizer_file)
