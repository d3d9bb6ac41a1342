"""Rejected documents and their root causes in DuckDB SQL."""

from cinefold.plans.documents_sql import documents

REJECTED_DOCUMENTS_SQL = f"""
WITH {documents()}
SELECT _index, _id, errors FROM actions WHERE errors <> []
"""

REJECT_CAUSES_SQL = """
WITH blocks AS (
    SELECT id, 'no_title' AS cause, id AS cause_id FROM film_work WHERE title IS NULL
    UNION
    SELECT id, 'no_genre', id FROM film_work ANTI JOIN genre_film_work ON film_work_id = id
    UNION
    SELECT film_work_id, if(id IS NULL, 'missing_genre', 'nameless_genre'), coalesce(genre_id, '')
    FROM genre_film_work LEFT JOIN genre ON id = genre_id
    WHERE name IS NULL
    UNION
    SELECT film_work_id, if(id IS NULL, 'missing_person', 'nameless_person'),
        coalesce(person_id, '')
    FROM person_film_work LEFT JOIN person ON id = person_id
    WHERE full_name IS NULL AND role IN ('actor', 'writer'))
SELECT cause, cause_id, count(*) AS films_blocked, count(*) FILTER (causes = 1) AS films_released
FROM (
    SELECT *, count(*) OVER (PARTITION BY id) AS causes FROM blocks SEMI JOIN film_work USING (id))
GROUP BY cause, cause_id
"""
