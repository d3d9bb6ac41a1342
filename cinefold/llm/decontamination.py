"""Detect benchmark contamination in training documents with BM25 retrieval and overlap checks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    log1p,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_substr,
    sort_array,
    struct,
    substr,
    zeroifnull,
)

from cinefold.folders import Materializer, materialize
from cinefold.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    unique_column_name,
    join_findings,
)
from cinefold.llm.prefix_sums import with_prefix_sums
from cinefold.llm.tasks import to_list_array, to_struct_array, make_text_udf, workspace
from cinefold.llm.wand import InvertedIndex
from cinefold.llm.words import (
    ALPHANUMERIC,
    RollingHashes,
    Words,
    range_ids,
    concat_ranges,
)
from cinefold.operators.combine import union_by_name
from cinefold.operators.skew import lookup_join

# Maximum words per broadcast index, excluding its last item. Each word takes about 100 bytes.
# Larger benchmarks are split into several indexes, and the corpus is scanned once per index.
WORDS_PER_INDEX = 1_000_000

# Standard BM25 parameters.
_K1 = 1.2
_B = 0.75

# Impact scores are scaled so that every item's retrieval threshold equals this value.
_THRESHOLD = 1 << 24

# Non-ASCII whitespace and punctuation: the no-break space, inverted marks, guillemets, Unicode's
# General Punctuation block, and the ideographic space, comma and full stop.
_TYPOGRAPHY = r"[\x{A0}¡¿«»\x{2000}-\x{206F}\x{3000}-\x{3002}]"

# Matches a character from a script written without spaces, or a full-width punctuation mark.
_UNSPACED = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
    r"\x{3003}-\x{303F}\x{30FC}\x{FF01}-\x{FF65}]"
)

_MEASURES = (
    "bm25 double, question_overlap double, answer_overlap double, longest_run bigint"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for retrieving candidate benchmark items and confirming contamination.

    A term is an n-gram of ``term_words`` words. Bigrams are far rarer than single words, which
    keeps posting lists short. Passages are sliding windows of ``passage_words`` words with a stride
    of ``passage_step``. A passage retrieves an item if its BM25 score reaches that of ``min_terms``
    average terms of the item, or ``min_share`` of the item's score against itself.

    An item word overlaps if it is part of a shingle (``shingle`` consecutive words) that also
    occurs in or near the passage. Contamination is confirmed if the question or answer overlap
    reaches ``min_overlap`` and at least ``min_words`` item words overlap (or all of them, if there
    are fewer), or if ``min_run`` consecutive words overlap.

    An item shorter than a shingle must match in full. To exclude trivial phrases, its words must
    total at least ``min_chars`` characters, with each ideograph counting as two.
    """

    term_words: int = 2
    passage_words: int = 128
    passage_step: int = 96
    min_terms: float = 6
    min_share: float = 0.4
    shingle: int = 5
    min_overlap: float = 0.6
    min_words: int = 8
    min_run: int = 13
    min_chars: int = 12


def split_benchmark_items(benchmark_df: DataFrame) -> DataFrame:
    """Split each benchmark item's ``text`` and return ``(item_id, question, answer)``.

    The answer is the text after the last question mark, or the last sentence if there is none.
    """
    through_last_question_mark, before_last_sentence = (
        regexp_substr("text", lit(pattern))
        for pattern in (r"(?s)\A.*\?", r"(?s)\A.*[.!:\n](?=\s+\S)")
    )
    question = coalesce(through_last_question_mark, before_last_sentence, "text")
    answer = substr("text", F.length(question) + 1)
    return benchmark_df.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
    words_per_index: int = WORDS_PER_INDEX,
    column: str = "leaks",
) -> DataFrame:
    """Add ``column`` to ``docs``, listing the ``(item_id, question, answer)`` items in each text.

    Each entry has the ``item_id``, the best ``bm25`` score, ``question_overlap``,
    ``answer_overlap`` and ``longest_run``. Every passage is used as a query and retrieves all items
    above the threshold. Matching ignores case and punctuation, including curly quotes, dashes and
    no-break spaces. The corpus is not shuffled if the benchmark fits in a single index.

    Null or empty texts have no matches. Results depend only on each row's text, so null ids and
    duplicate rows need no special handling. A null question or answer is treated as empty and has
    an overlap of 0. Items are deduplicated. Those shorter than a shingle must match in full and get
    a ``bm25`` of 0. Either input may be empty. Other columns pass through, but an existing column
    with the same name as ``column`` is replaced.
    """
    with workspace(docs.sparkSession) as scratch:
        weighted_df, total_words = _compute_item_weights(items, rules, scratch.keep)
        fits_one_index = total_words <= words_per_index
        partitions = (
            [weighted_df]
            if fits_one_index
            else _partition_items(weighted_df, words_per_index, scratch.keep)
        )
        first_udf, *other_udfs = (
            _searcher(partition_df, rules) for partition_df in partitions
        )
    if not other_udfs:
        return docs.withColumn(column, sort_array(first_udf("text")))
    matches_df = union_by_name(
        materialize(
            docs.select(*identity_columns(), explode(search_udf("text")).alias("leak"))
        )
        for search_udf in other_udfs
    )
    doc_matches_df = matches_df.groupBy(*IDENTITY_COLUMNS).agg(
        collect_set("leak").alias("found")
    )
    joined_df, matches_col = join_findings(docs, doc_matches_df, "found")
    all_matches = concat(first_udf("text"), coalesce(matches_col, array()))
    return joined_df.withColumn(column, sort_array(all_matches)).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    matches_col = unique_column_name(docs, "leaks")
    return (
        find_contamination(docs, items, rules, column=matches_col)
        .where(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def _words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(texts, _TYPOGRAPHY, " ")
    return Words.of(pc.utf8_lower(normalized), ALPHANUMERIC)


def _split_tokens(texts: pa.Array) -> Words:
    """Tokenize into words, or into single characters for scripts written without spaces."""
    return _words(pc.replace_substring_regex(texts, _UNSPACED, r" \0 "))


def _compute_item_weights(
    items: DataFrame, rules: ContaminationConfig, materializer: Materializer
) -> tuple[DataFrame, int]:
    """Return the items with their word hashes and BM25 term weights, and the total word count.

    Items shorter than a shingle have null ``postings`` and use ``_split_tokens`` for ``words``.
    """

    def extract_features(texts: pa.Array, questions: pa.Array) -> pa.Array:
        words = _words(texts)
        hashes = words.hashes()
        term_counts = np.maximum(words.counts - rules.term_words + 1, 0)
        terms = RollingHashes(hashes).of_length(rules.term_words)[
            concat_ranges(words.bounds[:-1], term_counts)
        ]
        tokens = _split_tokens(texts)
        char_counts = pc.utf8_length(tokens.spaced()).to_numpy() - 1
        ideograph_counts = pc.count_substring_regex(
            tokens.spaced(), r"\p{Han}"
        ).to_numpy()
        token_rows = range_ids(tokens.counts)
        return to_struct_array(
            words=to_list_array(
                pa.array(hashes.view(np.int64)), range_ids(words.counts), len(texts)
            ),
            terms=to_list_array(pa.array(terms), range_ids(term_counts), len(texts)),
            question_words=_words(questions).counts,
            units=to_list_array(
                pa.array(tokens.hashes().view(np.int64)), token_rows, len(texts)
            ),
            chars=np.bincount(
                token_rows, char_counts + ideograph_counts, len(texts)
            ).astype(np.int64),
        )

    features = make_text_udf(
        extract_features,
        "words array<bigint>, terms array<bigint>, question_words bigint, "
        "units array<bigint>, chars bigint",
    )(concat_ws(" ", "question", "answer"), make_valid_utf8(concat_ws("", "question")))
    distinct_df = items.select("item_id", "question", "answer").distinct()
    features_df = distinct_df.select("item_id", features.alias("own")).select(
        monotonically_increasing_id().alias("item"), "item_id", "own.*"
    )
    all_items_df = materializer(features_df).withColumn(
        "has_answer", F.size("words") > col("question_words")
    )
    is_long = F.size("words") >= max(rules.shingle, rules.term_words)
    long_items_df = all_items_df.where(is_long)
    short_items_df = all_items_df.where(
        ~is_long & (col("chars") >= max(1, rules.min_chars))
    ).select(
        "item", "item_id", col("units").alias("words"), "question_words", "has_answer"
    )
    (short_item_words,) = short_items_df.agg(zeroifnull(F.sum(F.size("words")))).first()
    num_items, long_item_words = long_items_df.agg(
        count("*"), zeroifnull(F.sum(F.size("words")))
    ).first()

    size = F.size("words").alias("size")
    term = explode("terms").alias("term")
    postings_df = materializer(
        long_items_df.select("item", size, term).groupBy("item", "size", "term").count()
    )
    doc_freq_df = postings_df.groupBy("term").agg(count("*").alias("holders"))
    idf = log1p((num_items - col("holders") + 0.5) / (col("holders") + 0.5))
    length_norm = _K1 * (
        1 - _B + _B * col("size") * (num_items / max(1, long_item_words))
    )
    weight = (idf * col("count") * (_K1 + 1) / (col("count") + length_norm)).alias(
        "weight"
    )
    item_postings_df = (
        lookup_join(postings_df, doc_freq_df, "term")
        .groupBy("item")
        .agg(sort_array(collect_list(struct("term", weight))).alias("postings"))
    )
    weighted_df = long_items_df.select(*short_items_df.columns).join(
        item_postings_df, "item"
    )
    return (
        materializer(weighted_df.unionByName(short_items_df, allowMissingColumns=True)),
        long_item_words + short_item_words,
    )


def _partition_items(
    weighted: DataFrame, words_per_index: int, materializer: Materializer
) -> list[DataFrame]:
    """Partition items by cumulative word count, which bounds partition size regardless of skew."""
    cumulative_df = with_prefix_sums(
        weighted, ["item"], materializer, words_before=F.size("words")
    )
    partitioned_df = materializer(
        cumulative_df.withColumn("part", floor(col("words_before") / words_per_index))
    )
    part_ids = sorted(
        part_id for (part_id,) in partitioned_df.select("part").distinct().collect()
    )
    return [partitioned_df.where(col("part") == part_id) for part_id in part_ids]


def _searcher(
    weighted: DataFrame, rules: ContaminationConfig
) -> Callable[[str], Column]:
    index = weighted.sparkSession.sparkContext.broadcast(
        _ItemIndex(weighted.toArrow(), rules)
    )
    id_type = weighted.schema["item_id"].dataType.simpleString()
    return_type = f"array<struct<item_id {id_type}, {_MEASURES}>>"
    return make_text_udf(lambda texts: index.value.leaks(texts), return_type)


class _ShortItemIndex:
    """Exact-match index of items shorter than a shingle, keyed by the hash of all their tokens."""

    def __init__(self, items: pa.Table):
        tokens = items["words"].combine_chunks()
        lengths, hashes = tokens.value_lengths().to_numpy(), tokens.flatten().to_numpy()
        ends, hashes = np.cumsum(lengths), hashes.view(np.uint64)
        self._openings = {
            size: hashes[ends[lengths == size] - size] for size in np.unique(lengths)
        }
        item_hashes = RollingHashes(hashes).between(ends - lengths, ends)
        self._items = np.argsort(item_hashes)
        self._wholes = item_hashes[self._items]
        overlaps = (
            items["question_words"].to_numpy() > 0,
            items["has_answer"].to_numpy(),
        )
        self.measures = np.column_stack([np.zeros(len(items)), *overlaps, lengths])

    def found_in(self, texts: pa.Array) -> Iterator[tuple[int, int]]:
        """Yield ``(row, item)`` for each occurrence of a complete item in a text."""
        tokens = _split_tokens(texts)
        hashes = tokens.hashes()
        token_rows = range_ids(tokens.counts)
        rolling_hashes = RollingHashes(hashes)
        for length, first_token_hashes in self._openings.items():
            starts = np.flatnonzero(np.isin(hashes, first_token_hashes))
            starts = starts[starts + length <= tokens.bounds[token_rows[starts] + 1]]
            window_hashes = rolling_hashes.between(starts, starts + length)
            offsets = np.searchsorted(self._wholes, window_hashes)
            counts = np.searchsorted(self._wholes, window_hashes, "right") - offsets
            yield from zip(
                np.repeat(token_rows[starts], counts),
                self._items[concat_ranges(offsets, counts)],
            )


class _ItemIndex:
    """BM25 index for one partition of benchmark items, with shingles for verifying candidates."""

    def __init__(self, weighted: pa.Table, rules: ContaminationConfig):
        self._rules = rules
        is_short = weighted["postings"].is_null()
        short_items, weighted = weighted.filter(is_short), weighted.filter(
            pc.invert(is_short)
        )
        self._short = _ShortItemIndex(short_items) if len(short_items) else None
        self._first_short = len(weighted)
        self._ids = pa.concat_tables([weighted, short_items])[
            "item_id"
        ].combine_chunks()
        self._question_words = weighted["question_words"].to_numpy()
        words, postings = (
            weighted[name].combine_chunks() for name in ("words", "postings")
        )
        self._bounds = np.append(0, np.cumsum(words.value_lengths().to_numpy()))
        hashes = RollingHashes(words.flatten().to_numpy().view(np.uint64))
        self._shingles = hashes.of_length(rules.shingle)

        term_counts = postings.value_lengths().to_numpy()
        terms, weights = (field.to_numpy() for field in postings.flatten().flatten())
        item_indices = range_ids(term_counts)
        self_scores = np.bincount(item_indices, weights, len(weighted))
        self._thresholds = self_scores * np.minimum(
            rules.min_share, rules.min_terms / term_counts
        )
        impacts = np.ceil(weights / self._thresholds[item_indices] * _THRESHOLD).astype(
            np.int64
        )
        self._index = InvertedIndex(terms, item_indices, impacts)

    def leaks(self, texts: pa.Array) -> pa.Array:
        rules, words = self._rules, _words(texts)
        hashes = RollingHashes(words.hashes())
        extra_passages = -(
            -np.maximum(words.counts - rules.passage_words, 0) // rules.passage_step
        )
        passage_rows = range_ids(extra_passages + 1)
        starts = (
            words.bounds[passage_rows]
            + concat_ranges(0, extra_passages + 1) * rules.passage_step
        )
        ends = np.minimum(starts + rules.passage_words, words.bounds[passage_rows + 1])

        positions, posting_lists = self._index.lists_of(
            hashes.of_length(rules.term_words)
        )
        offsets = np.searchsorted(positions, starts)
        counts = np.maximum(
            np.searchsorted(positions, ends - rules.term_words, "right") - offsets, 0
        )
        candidates = self._index.search(
            range_ids(counts), posting_lists[concat_ranges(offsets, counts)], _THRESHOLD
        )

        best_metrics: dict[tuple[int, int], np.ndarray] = {}
        for passage, item, score in candidates:
            row = passage_rows[passage]
            item_length = self._bounds[item + 1] - self._bounds[item]
            start = max(starts[passage] - item_length, words.bounds[row])
            end = min(ends[passage] + item_length, words.bounds[row + 1])
            shingle_starts = np.arange(start, end - rules.shingle + 1)
            if overlap := self._verify(
                item, hashes.between(shingle_starts, shingle_starts + rules.shingle)
            ):
                metrics = (score / _THRESHOLD * self._thresholds[item], *overlap)
                best_metrics[row, item] = np.maximum(
                    metrics, best_metrics.get((row, item), 0)
                )
        if self._short:
            for row, item in self._short.found_in(texts):
                best_metrics[row, self._first_short + item] = self._short.measures[item]

        rows, items = np.array(sorted(best_metrics), np.int64).reshape(-1, 2).T
        bm25, question_overlap, answer_overlap, longest_run = np.reshape(
            [best_metrics[key] for key in sorted(best_metrics)], (-1, 4)
        ).T
        matches = to_struct_array(
            item_id=self._ids.take(items),
            bm25=bm25,
            question_overlap=question_overlap,
            answer_overlap=answer_overlap,
            longest_run=longest_run.astype(np.int64),
        )
        return to_list_array(matches, rows, len(texts))

    def _verify(
        self, item: int, passage_shingles: np.ndarray
    ) -> tuple[float, float, int] | None:
        """Return question overlap, answer overlap and longest run, or None if not contaminated."""
        rules = self._rules
        item_shingles = self._shingles[
            self._bounds[item] : self._bounds[item + 1] - rules.shingle + 1
        ]
        shingle_mask = np.isin(item_shingles, passage_shingles)
        word_mask = np.convolve(shingle_mask, np.ones(rules.shingle)) > 0
        qa_masks = np.split(word_mask, [self._question_words[item]])
        question_overlap, answer_overlap = (
            mask.sum() / max(1, len(mask)) for mask in qa_masks
        )
        shingle_run = np.diff(np.flatnonzero(~np.pad(shingle_mask, 1))).max() - 1
        longest_run = shingle_run and shingle_run + rules.shingle - 1
        has_min_words = word_mask.sum() >= min(rules.min_words, len(word_mask))
        if longest_run >= rules.min_run or (
            has_min_words and max(question_overlap, answer_overlap) >= rules.min_overlap
        ):
            return question_overlap, answer_overlap, longest_run
        return None
