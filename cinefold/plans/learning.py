"""Models that impute missing catalogue data: genres for untagged films, ratings for unrated ones.

The models are tables of counts and means, trained with aggregations and applied with joins, so
neither the vocabulary nor the set of people has to fit on one machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    log,
    right,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cinefold.folders import ScratchSpace, materialize
from cinefold.functions.rows import has_valid_rating
from cinefold.functions.text import words
from cinefold.model import FILM, GENRE, LINKS, RATING_SCALE, TAG
from cinefold.operators.combine import union_by_name
from cinefold.operators.skew import lookup_join
from cinefold.sources.catalogue import Catalogue, read_catalogue

# Labelled films whose id ends in one of these are held out of training for evaluation.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")

# Pseudo-count of films used to smooth each learned probability or mean towards the global value.
_PRIOR_FILMS = 10

# The z-score that a word-genre co-occurrence count must exceed to be included in the model.
_SIGNIFICANCE_THRESHOLD = 3.0

_FEATURE_TYPES = [*(link.target.name for link in LINKS), "word"]


def suggest_genres(spark: SparkSession, source: str) -> DataFrame:
    """Predict a genre for each untagged or held-out film from its title and description."""
    films = films_with_genres(read_catalogue(spark, source))
    is_tagged = col("genre_ids").isNotNull()
    model = GenreModel.learn(films.where(is_tagged & ~_is_holdout()))
    films_to_score = films.where(~is_tagged | _is_holdout()).withColumn(
        "held_out", is_tagged
    )
    return model.suggest(films_to_score, key=["id", "held_out"])


def predict_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Predict the rating of each unrated or held-out film from its genres, people and words.

    Each genre, person and word is target-encoded as the smoothed offset from the mean rating of the
    other training films that have it. A linear regression is then fitted on each film's mean
    encoding per feature type.
    """
    catalogue = read_catalogue(spark, source)
    label = when(has_valid_rating() & ~_is_holdout(), col("rating"))
    films = catalogue[FILM].withColumns(
        {"label": label, "held_out": has_valid_rating() & _is_holdout()}
    )
    is_training = col("label").isNotNull()
    mean_rating = films.agg(avg("label")).first()[0]
    if mean_rating is None:
        return films.select(
            "id", "held_out", lit(None).cast("double").alias("predicted_rating")
        )

    with ScratchSpace(spark) as scratch:
        encodings = _target_encode_features(
            catalogue, films.withColumn("offset", label - mean_rating), scratch
        )
        film_features = materialize(
            films.select("id", "label", "held_out").join(encodings, "id", "left")
        )
    assembler = VectorAssembler(inputCols=_FEATURE_TYPES, outputCol="features")
    examples = assembler.transform(film_features.fillna(0.0, _FEATURE_TYPES))
    model = LinearRegression(solver="normal", regParam=0.01).fit(
        examples.where(is_training)
    )
    min_rating, max_rating = map(lit, RATING_SCALE)
    predicted = greatest(min_rating, least(max_rating, "prediction")).alias(
        "predicted_rating"
    )
    return model.transform(examples.where(~is_training)).select(
        "id", "held_out", predicted
    )


def films_with_genres(catalogue: Catalogue) -> DataFrame:
    """Return all films with ``genre_ids``: the existing genres each is tagged with, or null."""
    tags = catalogue.join(
        TAG, catalogue.ids(GENRE, "genre_id"), "genre_id", "left_semi"
    )
    genre_ids = collect_set("genre_id").alias("genre_ids")
    genres_per_film = tags.groupBy(col("film_work_id").alias("id")).agg(genre_ids)
    return catalogue[FILM].join(genres_per_film, "id", "left")


@dataclass(frozen=True)
class GenreModel:
    """Naive Bayes classifier over the words that are significantly associated with a genre.

    Dropping the other words stops noise from accumulating in long descriptions and keeps the model
    small. A film with no significant word falls back to the most frequent genre, ``commonest``.
    """

    evidence: DataFrame
    commonest: str | None

    @classmethod
    def learn(cls, films: DataFrame) -> GenreModel:
        """Train on rows with ``title``, ``description`` and ``genre_ids``."""

        def explode_with_null(values: Column) -> Column:
            return explode(array_append(values, lit(None).cast("string")))

        # A null word or genre marks a subtotal, so one aggregation also gives the marginal counts.
        counts = materialize(
            films.withColumn("word", explode_with_null(_distinct_words()))
            .withColumn("genre_id", explode_with_null(col("genre_ids")))
            .groupBy("word", "genre_id")
            .agg(count("*").alias("films"))
        )
        any_word = isnull("word")
        any_genre = isnull("genre_id")
        film_count = col("films")
        totals = counts.where(any_word).orderBy(
            any_genre.desc(), film_count.desc(), "genre_id"
        )
        if not (top_totals := totals.take(2)):
            return cls(
                counts.withColumns({"weight": lit(0.0), "prior": lit(0.0)}), None
            )
        grand_total, top_genre = top_totals

        word_counts = counts.where(any_genre).select(
            "word", film_count.alias("with_word")
        )
        genre_counts = counts.where(any_word).select(
            "genre_id", film_count.alias("in_genre")
        )
        p_genre = col("in_genre") / grand_total.films
        expected_count = col("with_word") * p_genre
        p_genre_given_word = (film_count + _PRIOR_FILMS * p_genre) / (
            col("with_word") + _PRIOR_FILMS
        )
        evidence = (
            lookup_join(counts.where(film_count > 1).dropna(), genre_counts, "genre_id")
            .join(word_counts, "word")
            .where(
                film_count - expected_count
                > _SIGNIFICANCE_THRESHOLD * sqrt(expected_count * (1 - p_genre))
            )
            .select(
                "word",
                "genre_id",
                log(p_genre_given_word / p_genre).alias("weight"),
                log(col("in_genre") / top_genre.films).alias("prior"),
            )
        )
        return cls(evidence, top_genre.genre_id)

    def suggest(self, films: DataFrame, key: list[str]) -> DataFrame:
        """Return the ``key`` columns and the most likely ``genre_id`` for each film."""
        film_words = films.select(*key, explode_outer(_distinct_words()).alias("word"))
        # Scores are relative to the most frequent genre's prior; use that genre if none is positive.
        scores = (
            lookup_join(film_words, self.evidence, "word", "left")
            .groupBy(*key, "genre_id")
            .agg((F.max("prior") + F.sum("weight")).alias("score"))
        )
        best_genre = F.max(when(col("score") > 0, struct("score", "genre_id")))[
            "genre_id"
        ]
        return scores.groupBy(key).agg(
            coalesce(best_genre, lit(self.commonest)).alias("genre_id")
        )


def _is_holdout() -> Column:
    return right("id", lit(1)).isin(*HOLDOUT_ID_SUFFIXES)


def _distinct_words() -> Column:
    return array_distinct(words("title", "description"))


def _target_encode_features(
    catalogue: Catalogue, films: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Target-encode features against ``offset`` and average them per film and feature type.

    Leave-one-out encoding excludes a film's own offset, which prevents target leakage.
    """

    def to_features(df: DataFrame, feature_type: str, value_column: str) -> DataFrame:
        feature_hash = xxhash64(lit(feature_type), value_column).alias("trait")
        return df.select("id", "offset", lit(feature_type).alias("kind"), feature_hash)

    feature_dfs = [
        to_features(
            films.withColumn("word", explode(_distinct_words())), "word", "word"
        )
    ]
    for link in LINKS:
        pairs = catalogue[link].select(
            col("film_work_id").alias("id"), link.target_column
        )
        linked_films = lookup_join(
            pairs.dropna().distinct(), films, "id", hot=catalogue.hot_films(link)
        )
        feature_dfs.append(
            to_features(linked_films, link.target.name, link.target_column)
        )
    features = scratch.keep(union_by_name(feature_dfs))

    totals = features.groupBy("trait").agg(
        F.sum("offset").alias("total"), count("offset").alias("films")
    )
    other_film_count = col("films") - col("offset").isNotNull().cast("int")
    encoding = (zeroifnull("total") - zeroifnull("offset")) / (
        other_film_count + _PRIOR_FILMS
    )
    return (
        lookup_join(features, totals, "trait")
        .groupBy("id")
        .agg(
            *[
                avg(when(col("kind") == kind, encoding)).alias(kind)
                for kind in _FEATURE_TYPES
            ]
        )
    )
