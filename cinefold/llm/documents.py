"""Helpers for identifying documents, joining findings back to them and removing spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from cinefold.functions.arrays import let

# Documents are keyed by id and text hash, so different texts with a duplicate id stay distinct.
IDENTITY_COLUMNS = ("doc_id", "digest")


def identity_columns() -> list[Column]:
    return [col("doc_id"), xxhash64("text").alias("digest")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_findings(
    docs: DataFrame, findings_df: DataFrame, column: str
) -> tuple[DataFrame, str]:
    """Left-join ``column`` onto ``docs`` under a unique name, and return the result and that name.

    ``findings_df`` must have at most one row per ``IDENTITY_COLUMNS`` key. Unmatched documents get
    null. It is never broadcast, because it grows with the corpus and its arrays are many times
    larger in memory than on disk.
    """
    join_key = unique_column_name(docs, "document")
    output_col = unique_column_name(docs, column)
    keyed_df = findings_df.select(
        struct(*IDENTITY_COLUMNS).alias(join_key), col(column).alias(output_col)
    ).hint("merge")
    return (
        docs.withColumn(join_key, struct(*identity_columns()))
        .join(keyed_df, join_key, "left")
        .drop(join_key),
        output_col,
    )


def merge_spans_by_document(spans_df: DataFrame) -> DataFrame:
    """Group ``(start, end)`` rows by ``IDENTITY_COLUMNS`` into a sorted ``spans`` array.

    Adjacent or overlapping spans are merged. Within a document, a span may be strictly nested in
    another only if a third span runs from the inner span's start to the outer span's end.
    """

    def merge_spans(sorted_spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return coalesce(left["end"] < right["start"], lit(True))

        return zip_with(
            F.filter(
                sorted_spans, lambda span, i: has_gap(get(sorted_spans, i - 1), span)
            ),
            F.filter(
                sorted_spans, lambda span, i: has_gap(span, get(sorted_spans, i + 1))
            ),
            lambda first, last: struct(
                first["start"].alias("start"), last["end"].alias("end")
            ),
        )

    collected_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    return (
        spans_df.groupBy(*IDENTITY_COLUMNS)
        .agg(collected_spans)
        .withColumn("spans", let(col("spans"), merge_spans))
    )


def total_span_length(spans: Column) -> Column:
    """Return the number of elements covered by the disjoint ``spans``, or 0 for null."""
    zero = lit(0).cast("bigint")
    total = aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])
    return coalesce(total, zero)


def remove_spans(elements: Column, spans: Column) -> Column:
    """Remove the sorted, disjoint, zero-based ``spans`` from the ``elements`` array."""

    def concat_gaps(array: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(array))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(array, start + 1, end - start)
            )
        )

    return let(elements, concat_gaps)
