"""Line-level deduplication: remove repeated runs of lines, detected by winnowing line hashes."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    inline,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from cinefold.folders import materialize
from cinefold.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    total_span_length,
    merge_spans_by_document,
    join_findings,
    remove_spans,
)
from cinefold.llm.tasks import to_list_array, to_struct_array, make_text_udf, workspace
from cinefold.llm.winnowing import winnow
from cinefold.llm.words import (
    CASE_SENSITIVE,
    RollingHashes,
    Words,
    hash_each,
    range_ids,
    concat_ranges,
)
from cinefold.operators.skew import lookup_join

MIN_RUN = 3
GRAM_SIZE = 2

# A line may be a whole paragraph, so a run with this many words qualifies regardless of line count.
MIN_WORDS = 50

_FINGERPRINTS_SCHEMA = (
    "array<struct<fingerprint bigint, around array<struct<hash bigint, number int>>>>"
)


def dedup_lines(
    docs: DataFrame,
    min_run: int = MIN_RUN,
    gram: int = GRAM_SIZE,
    count_column: str = "n_removed_lines",
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Remove the runs found by ``find_repeated_runs`` from each document's ``text``.

    The number of removed lines is stored in ``count_column``, replacing any existing column with
    that name. Other columns pass through. No rows are dropped: a fully duplicated document gets an
    empty text. Texts without repeated runs, including null and empty ones, are unchanged.
    """
    joined, spans_column = join_findings(
        docs, find_repeated_runs(docs, min_run, gram, min_words), "spans"
    )
    runs = col(spans_column)
    deduped_text = array_join(remove_spans(split("text", "\n"), runs), "\n")
    text = when(runs.isNull(), col("text")).otherwise(deduped_text)
    return joined.withColumns(
        {"text": text, count_column: total_span_length(runs)}
    ).drop(spans_column)


def find_repeated_runs(
    docs: DataFrame,
    min_run: int = MIN_RUN,
    gram: int = GRAM_SIZE,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return ``(doc_id, digest, spans)`` with the zero-based line ranges of repeated runs.

    A run is ``min_run`` consecutive lines, or fewer lines containing at least ``min_words`` words.
    It is repeated if it also starts at an earlier position, either in a document with a smaller id
    or in the same document. Lines are trimmed and compared by 64-bit hash, and words are split on
    ASCII whitespace. Blank lines are ignored when matching but included in the span of an enclosing
    run. The first occurrence of any line is always kept.

    Every window of ``min_run`` lines contains a fingerprint of ``gram`` lines that is identical in
    all its copies, so the result does not depend on ``gram``. Positions that share a fingerprint
    are extended over adjacent lines in both directions. A shorter run with enough words is
    fingerprinted as a whole. Each extension is compared only with its earliest occurrence, so the
    number of comparisons is linear in the number of copies rather than quadratic.

    Rows with a null id are ignored. Identical rows count as one document; rows with the same id but
    different texts are ordered by text hash. Texts may have any length, and the input may be empty.
    """
    if not 1 <= gram <= min_run:
        raise ValueError("gram must be between 1 and min_run")
    fingerprint_udf = make_text_udf(
        partial(_compute_fingerprints, gram=gram, min_run=min_run, min_words=min_words),
        _FINGERPRINTS_SCHEMA,
    )
    docs_with_id = docs.where(col("doc_id").isNotNull())
    position = struct(*IDENTITY_COLUMNS, "start")
    with workspace(docs.sparkSession) as scratch:
        fingerprints = scratch.keep(
            docs_with_id.select(*identity_columns(), inline(fingerprint_udf("text")))
        )
        shared_fingerprints = (
            fingerprints.groupBy("fingerprint").count().where(col("count") > 1)
        )
        matches = lookup_join(
            fingerprints, scratch.keep(shared_fingerprints), "fingerprint", "left_semi"
        )
        candidate_runs = scratch.keep(
            matches.select(*IDENTITY_COLUMNS, inline(_run_extensions(min_run)))
        )
        first_occurrences = scratch.keep(
            candidate_runs.groupBy("lines")
            .agg(F.min(position).alias("earliest"), count("*").alias("copies"))
            .where(col("copies") > 1)
        )
        duplicates = lookup_join(candidate_runs, first_occurrences, "lines").where(
            position > col("earliest")
        )
        return materialize(merge_spans_by_document(duplicates))


def _run_extensions(min_run: int) -> Column:
    """Return every extension of a fingerprint to a full run, ordered by start line."""
    context_lines = col("around")
    length = least(size(context_lines), lit(min_run))

    def build_extension(start: Column) -> Column:
        return struct(
            F.slice(context_lines, start + 1, length)["hash"].alias("lines"),
            context_lines[start]["number"].alias("start"),
            (context_lines[start + length - 1]["number"] + 1).alias("end"),
        )

    return transform(sequence(lit(0), size(context_lines) - length), build_extension)


def _compute_fingerprints(
    texts: pa.Array, gram: int, min_run: int, min_words: int
) -> pa.Array:
    """Return each text's fingerprints, along with the lines of the windows that selected them."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(split_texts.flatten())
    line_offsets = split_texts.offsets.to_numpy()
    nonblank_indices = np.flatnonzero(pc.binary_length(lines).to_numpy())
    hashes = hash_each(lines)[nonblank_indices]
    line_numbers = concat_ranges(0, np.diff(line_offsets))[nonblank_indices].astype(
        np.int32
    )

    rolling_hashes = RollingHashes(hashes)
    bounds = np.searchsorted(nonblank_indices, line_offsets)
    selected = winnow(rolling_hashes, bounds, gram, min_run)
    text_indices = range_ids(np.diff(bounds))
    word_counts = Words.of(lines, CASE_SENSITIVE).counts[nonblank_indices]
    run_starts, run_ends = _find_runs_by_word_count(
        word_counts, text_indices, min_run, min_words
    )
    # Invert the bits so that a run's hash does not collide with a gram made of the same lines.
    values = np.append(selected.value, ~rolling_hashes.between(run_starts, run_ends))
    starts = np.append(selected.start, run_starts)
    ends = np.append(selected.end, run_ends)

    order = np.argsort(starts, kind="stable")
    starts, lengths = starts[order], (ends - starts)[order]
    context_indices = concat_ranges(starts, lengths)
    context_lines = to_struct_array(
        hash=hashes[context_indices].view(np.int64),
        number=line_numbers[context_indices],
    )
    contexts = to_list_array(context_lines, range_ids(lengths), len(lengths))
    fingerprints = to_struct_array(fingerprint=values[order], around=contexts)
    return to_list_array(fingerprints, text_indices[starts], len(texts))


def _find_runs_by_word_count(
    word_counts: np.ndarray, text_indices: np.ndarray, min_run: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs under ``min_run`` lines that reach ``min_words`` words."""
    word_offsets = np.append(0, np.cumsum(word_counts))
    lengths = np.arange(1, min_run)
    remaining_lines = np.searchsorted(text_indices, text_indices, "right") - np.arange(
        len(text_indices)
    )
    starts, length_indices = np.nonzero(lengths <= remaining_lines[:, None])
    ends = starts + lengths[length_indices]
    has_min_words = word_offsets[ends] - word_offsets[starts] >= min_words
    return starts[has_min_words], ends[has_min_words]
