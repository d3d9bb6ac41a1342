import bisect
import os
import random
import struct
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cinefold.llm import tokens
from cinefold.llm.packing import assemble_sequences, pack_pieces
from cinefold.llm.queries import TOKENIZER_NAME, packing_plan
from cinefold.llm.tokens import token_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    bag,
    create_df,
    random_words,
    read_supplied_rows,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's <|endoftext|>, not <|ENDOFTEXT|>: ΟΔΟΣ \N{COMBINING ACUTE ACCENT} 42",
    *(" a" * count for count in range(6, 10)),
]


def tokenizer_file(name=TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force_chunks(docs, max_length, tokenizer_name=TOKENIZER_NAME):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_best_fit_decreasing_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_sequence_lengths(rows, capacity):
    """Assert that chunks are contiguous and within capacity, and return their lengths per sequence."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id]) <= capacity - row.length
        sequences[row.sequence_id].append(row.length)
    return list(sequences.values())


def pack_and_validate(spark, lengths, capacity):
    chunks_df = create_df(spark, enumerate(lengths), "id int, length int")
    rows = pack_pieces(chunks_df, capacity).collect()
    assert bag(row[:2] for row in rows) == bag(enumerate(lengths))
    return validate_sequence_lengths(rows, capacity)


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_tokenizer(spark, name):
    docs = [*enumerate(TEXTS), (None, "no id"), (1, "same id"), (1, "same id")]
    docs_df = with_conflicting_columns(create_df(spark, docs), "ids", "piece")
    result_df = token_pieces(docs_df, tokenizer_file(name), max_length=8, end_id=0)
    assert bag(result_df) == bag(brute_force_chunks(docs, 8, name))


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2_000)
    encoder = tokens._Encoder(tokenizer_file())
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for seed in range(6):
        text = " ".join(random_words(random.Random(seed), 200, vocabulary=300))
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


def test_packing_uses_best_fit_and_prioritizes_longer_chunks(strained):
    sequences = pack_and_validate(strained, [60, 70, 80, 100, 19, 20, 31], capacity=100)
    assert sorted(sequences) == [[60, 31], [70, 19], [80, 20], [100]]


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.randint(1, 128),
        lambda rng: rng.choice([1, 33, rng.randint(1, 20)]),
        lambda rng: rng.randint(32, 70),
    ],
    ids=["uniform", "hot and tiny", "around a third"],
)
def test_sequence_count_is_close_to_best_fit_decreasing(strained, draw):
    rng = random.Random(0)
    lengths = [draw(rng) for _ in range(3_000)]
    assert len(
        pack_and_validate(strained, lengths, 128)
    ) <= 1.01 * count_best_fit_decreasing_bins(lengths, 128)


def test_supplied_documents_are_packed_losslessly_and_near_optimally(spark, supplied):
    chunks = list(
        brute_force_chunks(
            read_supplied_rows(supplied, "documents", "doc_id", "text"), 2048
        )
    )
    rows = packing_plan(spark, supplied).collect()
    assert bag(row[:5] for row in rows) == bag(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in chunks
    )
    lower_bound = sum(row.length for row in rows) / 2048
    assert len(validate_sequence_lengths(rows, 2048)) <= 1.005 * lower_bound + 1


def test_chunks_round_trip_through_assembled_sequences(strained):
    docs = list(enumerate(TEXTS[:5] + TEXTS[-4:]))
    chunks_df = token_pieces(create_df(strained, docs), tokenizer_file(), 8, 0)
    packed_df = pack_pieces(
        with_conflicting_columns(chunks_df, "item", "size", "offset"), 8
    )
    assert bag(packed_df.select("item", "size").distinct()) == bag([("item", "size")])
    unpacked_chunks = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 8])
    ]
    assert bag(unpacked_chunks) == bag(
        (chunk[0], chunk[4]) for chunk in brute_force_chunks(docs, 8)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_and_validate(spark, [3, length], capacity=10)


def test_handles_empty_input(spark):
    assert pack_and_validate(spark, [], capacity=10) == []
