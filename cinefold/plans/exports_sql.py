"""DuckDB SQL for the catalogue's alternative export formats."""

from cinefold.plans.documents_sql import documents
from cinefold.plans.polling_sql import PENDING_CTES

FILM_CREDITS_FLAT_SQL = f"""
WITH {PENDING_CTES}
SELECT f.id AS film_id, f.title, c.person_id, c.role, p.full_name, t.genre_id, g.name AS genre_name
FROM film_work f
SEMI JOIN routes r ON r.film_id = f.id
LEFT JOIN person_film_work c ON c.film_work_id = f.id
LEFT JOIN person p ON p.id = c.person_id
LEFT JOIN genre_film_work t ON t.film_work_id = f.id
LEFT JOIN genre g ON g.id = t.genre_id
"""

FILM_NAMES_BY_ROLE_SQL = f"""
WITH {documents()}
SELECT id, directors, director, actors_names, writers_names FROM movies
"""

PACK_UNPACK_PAIRS_SQL = """
SELECT source_table, id, packed, split_part(packed, ',', 1) AS unpacked_id,
    substr(packed, strpos(packed, ',') + 1) AS unpacked_label,
    split_part(packed, ',', 2) AS cut_label
FROM (
    SELECT 'film_work' AS source_table, id, id || ',' || coalesce(title, '') AS packed
    FROM film_work
    UNION ALL
    SELECT 'person', id, id || ',' || coalesce(full_name, '') FROM person)
"""

PERSON_FILMS_BY_ROLE_SQL = f"""
WITH {documents()},
parts AS (
    SELECT person_id, id, coalesce(title, '') AS title, list_sort(list(DISTINCT role)) AS roles
    FROM person_film_work JOIN film_work ON id = film_work_id
    GROUP BY ALL),
lists AS (
    SELECT person_id, list(struct_pack(id, title, roles) ORDER BY id) AS films
    FROM parts GROUP BY person_id)
SELECT id, full_name, coalesce(lists.films, []) AS films
FROM persons LEFT JOIN lists ON person_id = id
WHERE errors = []
"""
