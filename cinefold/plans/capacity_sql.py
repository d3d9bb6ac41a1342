"""DuckDB reference queries for the exact capacity metrics."""

from cinefold.plans.capture_sql import MISSED_CHANGES_SQL
from cinefold.plans.documents_sql import documents
from cinefold.plans.polling_sql import PENDING_CTES

CHANGE_FANOUT_SQL = """
WITH links AS (
    SELECT 'person' AS source_table, person_id AS id, film_work_id FROM person_film_work
    UNION ALL SELECT 'genre', genre_id, film_work_id FROM genre_film_work),
costs AS (
    SELECT film_work_id, count(*) AS cost
    FROM links WHERE film_work_id IN (SELECT id FROM film_work) GROUP BY film_work_id)
SELECT source_table, id, count(cost) AS films, coalesce(sum(cost), 0)::BIGINT AS link_rows
FROM (SELECT 'person' AS source_table, id FROM person UNION ALL SELECT 'genre', id FROM genre)
LEFT JOIN (SELECT DISTINCT * FROM links) USING (source_table, id)
LEFT JOIN costs USING (film_work_id)
GROUP BY source_table, id
"""

SYNC_RUN_REPORT_SQL = f"""
WITH {documents()}, {PENDING_CTES},
chosen AS (
    SELECT _index, _id, errors = [] AS is_valid, strlen(_source) AS size_bytes,
        EXISTS (FROM index_log l WHERE l._index = a._index AND l._id = a._id) AS is_stored
    FROM actions a SEMI JOIN selected USING (_index, _id))
SELECT _index, source_rows, count(_id) AS selected,
    count(*) FILTER (is_valid) AS written, count(*) FILTER (NOT is_valid) AS rejected,
    count(*) FILTER (is_valid AND NOT is_stored) AS inserted,
    count(*) FILTER (is_valid AND is_stored) AS replaced,
    coalesce(sum(size_bytes) FILTER (is_valid), 0)::BIGINT AS json_bytes
FROM (
    SELECT 'movies' AS _index, count(*) AS source_rows FROM film_work
    UNION ALL SELECT 'persons', count(*) FROM person
    UNION ALL SELECT 'genres', count(*) FROM genre)
LEFT JOIN chosen USING (_index)
GROUP BY _index, source_rows
"""

LARGEST_DOCUMENTS_SQL = f"""
WITH {documents()}
SELECT _index,
    (row_number() OVER (PARTITION BY _index ORDER BY strlen(_source) DESC, _id))::INT AS position,
    _id, strlen(_source) AS size_bytes
FROM valid
QUALIFY position <= 10
"""

LOOKBACK_COVERAGE_SQL = f"""
SELECT source_table, lookback_minutes, count(*) AS late_writes,
    count(*) FILTER (to_microseconds(behind_micros) < to_minutes(lookback_minutes)) AS caught
FROM (
    SELECT *, unnest([1, 10, 60, 120, 360, 1440, 10080]) AS lookback_minutes
    FROM ({MISSED_CHANGES_SQL}) WHERE reason = 'late')
GROUP BY source_table, lookback_minutes
"""
