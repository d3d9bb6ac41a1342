"""Classify URLs with rules, falling back to logistic regression. No Python runs on executors."""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
    xxhash64,
)

from cinefold.tables import create_single_row_df

ALLOW, BLOCK = "allow", "block"

GRAM_LENGTHS = (3, 4, 5)
NUM_BUCKETS = 1 << 15

_REGULARISATION = 0.01
_ITERATIONS = 30


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model over hashed character n-grams of the host and path."""

    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(cls, labelled_df: DataFrame, num_buckets: int = NUM_BUCKETS) -> UrlModel:
        """Train on ``(url, blocked)`` rows, dropping duplicates and rows with nulls.

        An empty URL is always added as an allowed example, so an empty input blocks nothing.
        """
        empty_url_df = labelled_df.sparkSession.range(0, 1, numPartitions=1).select(
            lit(""), lit(0.0)
        )
        train_df = labelled_df.select(
            "url", col("blocked").cast("double").alias("label")
        ).dropna()
        ngrams = _hash_ngrams(extract_host("url"), extract_path("url"))
        hashing_tf = HashingTF(inputCol="grams", outputCol="features")
        hashing_tf.setParams(numFeatures=num_buckets, binary=True)
        lr_model = LogisticRegression(
            regParam=_REGULARISATION, maxIter=_ITERATIONS, standardization=False
        ).fit(
            hashing_tf.transform(
                train_df.union(empty_url_df).distinct().withColumn("grams", ngrams)
            )
        )
        return cls(lr_model.coefficients.toArray().tolist(), lr_model.intercept)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UrlModel:
        """Load a model written to ``path`` by ``save``."""
        return cls(*spark.read.parquet(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the new directory ``path`` so later crawls are scored consistently."""
        model_df = create_single_row_df(
            spark, _array_literal(self.weights), lit(self.intercept)
        )
        model_df.toDF("weights", "intercept").write.parquet(path)

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the block probability as a column, inlining the fixed-size weight vector."""
        weights = _array_literal(self.weights)
        # For a bigint, ``hash`` is the same Murmur3 that ``HashingTF`` used during training.
        buckets = transform(
            _hash_ngrams(host, path),
            lambda ngram: pmod(F.hash(ngram), lit(len(self.weights))),
        )
        margin = aggregate(
            array_distinct(buckets),
            lit(self.intercept),
            lambda acc, idx: acc + weights[idx],
        )
        return 1 / (1 + exp(-margin))


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` columns.

    The longest matching rule takes precedence, with ties going to the longer host and then to a
    block rule. If no rule matches, ``url`` is blocked when its probability is at least
    ``threshold``. This runs in one pass with no shuffle, so host skew adds no cost.

    URLs that are null or have no ``://`` get an empty host and path. Long URLs are not truncated.
    The verdict depends only on the URL, so null ids, duplicate rows and empty tables need no
    special handling. Other columns are preserved unless they share a name with a new column.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != BLOCK),
    )
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            lit([rule.name, rule.verdict]),
        )
        for rule in sorted_rules
    ]
    first_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    model_verdict = when(col("block_probability") >= threshold, BLOCK).otherwise(ALLOW)
    return (
        pages_df.withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumn("rule", first_match[0])
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn("verdict", coalesce(first_match[1], model_verdict))
    )


def _array_literal(values: Sequence[float]) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), "array<double>")


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Hash all host and path n-grams. Hyphens and both ends of the host are treated as dots."""

    def hash_part(part: str, text: Column) -> Column:
        patterns = (lit(f"(?s)(?=(.{{{length}}}))") for length in GRAM_LENGTHS)
        ngrams = concat(*(regexp_extract_all(text, pattern, 1) for pattern in patterns))
        return transform(ngrams, lambda ngram: xxhash64(lit(part), ngram))

    normalized_host = concat(lit("."), translate(host, "-", "."), lit("."))
    return concat(hash_part("host", normalized_host), hash_part("path", lower(path)))
