"""Aggregates of the movies index that a search front end serves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, avg, col, count, count_distinct, desc, when

from cinefold.functions.rows import has_valid_rating
from cinefold.model import ACTOR, CREDIT, FILM, TAG
from cinefold.operators.keyed import top_per_key
from cinefold.operators.skew import lookup_join
from cinefold.plans.documents import links_with_names
from cinefold.plans.rejects import valid_rows
from cinefold.sources.catalogue import read_catalogue


def genre_facets(spark: SparkSession, source: str) -> DataFrame:
    """Return the movie count, mean rating and distinct actor count per genre name in the index."""
    catalogue = read_catalogue(spark, source)
    movies = valid_rows(catalogue, FILM).select(
        col("id").alias("film_work_id"),
        when(has_valid_rating(), col("rating")).alias("rating"),
    )
    genre_names = links_with_names(catalogue, TAG).select(
        "film_work_id", col("name").alias("genre")
    )
    movie_genres = lookup_join(
        genre_names, movies, "film_work_id", hot=catalogue.hot_films(TAG)
    ).distinct()
    genre_stats = movie_genres.groupBy("genre").agg(
        count("*").alias("movies"),
        count("rating").alias("rated"),
        avg("rating").alias("mean_rating"),
    )
    actor_credits = catalogue[CREDIT].where(col("role") == ACTOR)
    actor_counts = (
        lookup_join(
            actor_credits, movie_genres, "film_work_id", hot=catalogue.hot_films(CREDIT)
        )
        .groupBy("genre")
        .agg(count_distinct("person_id").alias("actors"))
    )
    return genre_stats.join(actor_counts, "genre", "left").fillna({"actors": 0})


def top_movies_per_genre(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-rated valid films for each named genre."""
    catalogue = read_catalogue(spark, source)
    rated_films = valid_rows(catalogue, FILM).where(has_valid_rating())
    movies = rated_films.withColumnsRenamed({"id": "film_id", "rating": "imdb_rating"})
    # A valid film has only named genres, so its tags need no further validation.
    tags = catalogue[TAG].withColumnRenamed("film_work_id", "film_id").distinct()
    candidates = lookup_join(tags, movies, "film_id", hot=catalogue.hot_films(TAG))
    top_movies = top_per_key(
        candidates, ["genre_id"], [desc("imdb_rating"), asc("film_id")], k
    )
    return top_movies.select("genre_id", "position", "film_id", "title", "imdb_rating")
