"""DuckDB reference queries for the streaming metrics after the change feeds are fully consumed."""

from cinefold.model import TABLES
from cinefold.plans.capture_sql import FINAL_CATALOGUE_CTES

_ALL_WRITES = " UNION ".join(
    f"SELECT '{table.name}' AS source_table, change_id, committed_at, op FROM {table.changes_name}"
    for table in TABLES
)

STREAM_CHANGE_RATES_SQL = f"""
SELECT source_table, date_trunc('hour', committed_at) AS hour_start, count(*) AS changes,
    count(*) FILTER (op = 'insert') AS inserts,
    count(*) FILTER (op NOT IN ('insert', 'delete')) AS updates,
    count(*) FILTER (op = 'delete') AS deletes
FROM ({_ALL_WRITES})
GROUP BY source_table, hour_start
"""

STREAM_EDIT_BURSTS_SQL = """
WITH saves AS (
    SELECT *, committed_at > lag(committed_at) OVER (
        PARTITION BY id ORDER BY committed_at, change_id) + INTERVAL 5 MINUTE AS after_pause
    FROM (SELECT DISTINCT id, committed_at, change_id, op FROM film_work_changes)),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY id ORDER BY committed_at, change_id) AS burst
    FROM saves)
SELECT id, min(committed_at) AS first_at, max(committed_at) AS last_at, count(*) AS changes,
    last(change_id ORDER BY committed_at, change_id) AS last_change_id,
    last(op ORDER BY committed_at, change_id) AS last_op
FROM numbered
GROUP BY id, burst
"""

STREAM_NEW_FILM_LINKS_SQL = """
SELECT f.change_id, f.id, f.committed_at, count(DISTINCT t.genre_id) AS genres,
    min(t.committed_at) AS first_tag_at
FROM film_work_changes f
LEFT JOIN genre_film_work_changes t
    ON t.op = 'insert' AND t.film_work_id = f.id AND t.genre_id IS NOT NULL
    AND t.committed_at BETWEEN f.committed_at AND f.committed_at + INTERVAL 1 HOUR
WHERE f.op = 'insert'
GROUP BY f.change_id, f.id, f.committed_at
"""

STREAM_GENRE_MEMBERSHIP_SQL = f"""
WITH {FINAL_CATALOGUE_CTES},
pairs AS (
    SELECT film_work_id, genre_id, bool_or(at_end) AS at_end, bool_or(NOT at_end) AS at_start
    FROM (
        SELECT *, true AS at_end FROM final_genre_film_work
        UNION ALL SELECT *, false FROM genre_film_work)
    SEMI JOIN film_work ON id = film_work_id
    GROUP BY film_work_id, genre_id)
SELECT id AS genre_id, count(*) FILTER (at_end) AS films,
    count(*) FILTER (at_end AND NOT at_start) AS added,
    count(*) FILTER (at_start AND NOT at_end) AS removed
FROM genre LEFT JOIN pairs ON pairs.genre_id = id
GROUP BY id
"""
