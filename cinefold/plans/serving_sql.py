"""Aggregates of the movies index in DuckDB SQL, computed from the built documents."""

from cinefold.plans.documents_sql import documents

GENRE_FACETS_SQL = f"""
WITH {documents()},
listed AS (
    SELECT unnest(genre) AS genre, if(imdb_rating BETWEEN 0 AND 10, imdb_rating, NULL) AS rating,
        list_transform(actors, lambda actor: actor.id) AS actor_ids
    FROM movies WHERE errors = [])
SELECT genre, count(*) AS movies, count(rating) AS rated, avg(rating) AS mean_rating,
    len(list_distinct(flatten(list(actor_ids)))) AS actors
FROM listed
GROUP BY genre
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {documents()}
SELECT genre_id,
    (row_number() OVER (PARTITION BY genre_id ORDER BY imdb_rating DESC, m.id))::INT AS position,
    m.id AS film_id, title, imdb_rating
FROM (SELECT DISTINCT * FROM genre_film_work)
JOIN movies m ON m.id = film_work_id
JOIN genre g ON g.id = genre_id
WHERE errors = [] AND imdb_rating BETWEEN 0 AND 10 AND g.name IS NOT NULL
QUALIFY position <= 10
"""
