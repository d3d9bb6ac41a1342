import random
import re
import zlib
from collections import Counter

import pytest

from cinefold.llm.queries import shard_manifest
from cinefold.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    bag,
    create_df,
    get_executed_plan,
    read_supplied_rows,
    with_conflicting_columns,
)


def brute_force_shards(docs, num_shards):
    """Assign shards sequentially, yielding ``(doc_id, text, size, shard, slot)`` per document."""
    sizes = {doc_id: len((text or "").encode()) + 16 for doc_id, text in docs}
    total_bytes = sum(sizes.values())
    offset = 0
    shard_counts = Counter()
    for doc_id, text in sorted(docs):
        shard = (2 * offset + sizes[doc_id]) * num_shards // (2 * total_bytes)
        yield doc_id, text, sizes[doc_id], shard, shard_counts[shard]
        offset += sizes[doc_id]
        shard_counts[shard] += 1


@pytest.mark.parametrize("shards", [1, 7, 500])
def test_shards_match_sequential_assignment(strained, shards):
    rng = random.Random(shards)
    texts = [
        *EDGE_CASE_TEXTS,
        *("é" * rng.randrange(300) for _ in range(200)),
        *100 * ["same"],
    ]
    docs = list(
        zip([2**63 - 1, *rng.sample(range(-9_999, 9_999), len(texts) - 1)], texts)
    )
    assert bag(assign_shards(create_df(strained, docs), shards)) == bag(
        brute_force_shards(docs, shards)
    )


def test_supplied_documents_are_sharded_evenly_without_python_udfs(spark, supplied):
    manifest_df = shard_manifest(spark, supplied)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_executed_plan(manifest_df)
    )
    assert get_executed_plan(manifest_df).count("Exchange") == 1
    expected = list(
        brute_force_shards(
            read_supplied_rows(supplied, "documents", "doc_id", "text"), 40
        )
    )
    assert bag(manifest_df) == bag(
        (doc_id, size, zlib.crc32(text.encode()), "bytes", shard, slot, None)
        for doc_id, text, size, shard, slot in expected
    )
    shard_sizes = [
        sum(row[2] for row in expected if row[3] == shard) for shard in range(40)
    ]
    assert all(
        abs(size - sum(shard_sizes) / 40) <= max(row[2] for row in expected)
        for size in shard_sizes
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = [
        (None, "aaaa"),
        (None, "aaaa"),
        (1, "bbbb"),
        (1, "bbbb"),
        (2, "cccc"),
        (2, "dddd"),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(
            create_df(spark, docs), "size", "shard", "segment", "key"
        ),
        3,
    )
    assert bag(
        sharded_df.select("doc_id", "size", "shard", "slot", "segment", "key")
    ) == bag(
        (doc_id, 20, *divmod(i, 2), "segment", "key")
        for i, (doc_id, _) in enumerate(docs)
    )


def test_written_shards_round_trip_in_order(spark, work):
    docs = list(enumerate(3 * EDGE_CASE_TEXTS))
    write_shards(create_df(spark, docs), work, shards=4)
    assert [
        row[:2] for row in spark.read.parquet(work).orderBy("shard", "slot").collect()
    ] == docs


def test_handles_empty_input(spark):
    assert assign_shards(create_df(spark, []), 4).collect() == []
