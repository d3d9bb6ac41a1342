"""Change detection in DuckDB SQL. Helpers take a ``state`` prefix as in ``documents_sql``."""

HANDOVER_CURSORS_CTE = r"""
handed_over AS (
    SELECT source_table, try_strptime(cursor_text, '%Y-%m-%d %H:%M:%S') AS high_water
    FROM sync_state WHERE regexp_full_match(cursor_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'))"""


def timestamps_subquery(state: str = "") -> str:
    """Return a subquery that selects the timestamp of every polled row."""
    return f"""(
        SELECT 'film_work' AS source_table, id, updated_at FROM {state}film_work
        UNION ALL SELECT 'person', id, updated_at FROM {state}person
        UNION ALL SELECT 'genre', id, updated_at FROM {state}genre)"""


def poll(
    cte_prefix: str, state: str, cursor_table: str, lookback_hours: int = 0
) -> str:
    """Return prefixed CTEs for ``changed`` rows, their ``routes`` to films and ``selected`` keys."""
    return f"""
{cte_prefix}changed AS (
    SELECT source_table, id, updated_at
    FROM {timestamps_subquery(state)} LEFT JOIN {cursor_table} USING (source_table)
    WHERE high_water IS NULL OR updated_at > high_water - INTERVAL {lookback_hours} HOUR),
{cte_prefix}routes AS (
    SELECT id AS film_id, * FROM {cte_prefix}changed WHERE source_table = 'film_work'
    UNION ALL
    SELECT film_work_id, c.* FROM {cte_prefix}changed c
    JOIN {state}person_film_work ON source_table = 'person' AND id = person_id
    UNION ALL
    SELECT film_work_id, c.* FROM {cte_prefix}changed c
    JOIN {state}genre_film_work ON source_table = 'genre' AND id = genre_id),
{cte_prefix}selected AS (
    SELECT 'movies' AS _index, film_id AS _id, updated_at FROM {cte_prefix}routes
    UNION ALL
    SELECT source_table || 's', id, updated_at
    FROM {cte_prefix}changed WHERE source_table <> 'film_work')"""


PENDING_CTES = f"{HANDOVER_CURSORS_CTE}, {poll('', '', 'handed_over')}"


def _films_affected_by_sql(table: str) -> str:
    return f"""
WITH {PENDING_CTES}
SELECT f.id, f.updated_at, count(DISTINCT r.id) AS changed_{table}s,
    row_number() OVER (ORDER BY f.updated_at NULLS LAST, f.id) AS position
FROM film_work f JOIN routes r ON r.film_id = f.id AND r.source_table = '{table}'
GROUP BY f.id, f.updated_at
"""


CHANGED_ROWS_SQL = f"""
WITH {PENDING_CTES}
SELECT *,
    row_number() OVER (PARTITION BY source_table ORDER BY updated_at NULLS LAST, id) AS position
FROM changed
"""

FILMS_VIA_PERSONS_SQL = _films_affected_by_sql("person")

FILMS_VIA_GENRES_SQL = _films_affected_by_sql("genre")

AFFECTED_FILMS_SQL = f"""
WITH {PENDING_CTES}
SELECT f.id, bool_or(source_table = 'film_work') AS direct,
    bool_or(source_table = 'person') AS via_person, bool_or(source_table = 'genre') AS via_genre
FROM film_work f JOIN routes ON film_id = f.id
GROUP BY f.id
"""
