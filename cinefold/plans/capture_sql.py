"""DuckDB reference queries for the change data capture (CDC) jobs."""

from cinefold.model import ENTITIES, TABLES, Table


def _merged(table: Table, prefix: str, change_filter: str) -> str:
    return f"""
{prefix}{table.name} AS (
    SELECT * EXCLUDE (change_id, committed_at, op)
    FROM (FROM {table.name} UNION ALL BY NAME FROM {table.changes_name} WHERE {change_filter})
    QUALIFY op IS DISTINCT FROM 'delete' AND 1 = row_number() OVER (
        PARTITION BY {", ".join(table.key)}
        ORDER BY committed_at DESC NULLS LAST, change_id DESC))"""


def catalogue_after_changes(prefix: str, change_filter: str = "true") -> str:
    """Build a ``<prefix><table>`` CTE per table, applying changes that match ``change_filter``."""
    return ", ".join(_merged(table, prefix, change_filter) for table in TABLES)


FINAL_CATALOGUE_CTES = catalogue_after_changes("final_")

_ENTITY_WRITES = " UNION ".join(
    f"SELECT '{entity.name}' AS source_table, change_id, committed_at, op, id, updated_at, "
    f"(SELECT max(updated_at) FROM {entity.name}) AS snapshot_stamp FROM {entity.changes_name}"
    for entity in ENTITIES
)

MERGE_ENTITY_CHANGES_SQL = f"""
WITH {FINAL_CATALOGUE_CTES}
SELECT 'film_work' AS source_table, id, title AS label, description, rating, updated_at
FROM final_film_work
UNION ALL SELECT 'person', id, full_name, NULL, NULL, updated_at FROM final_person
UNION ALL SELECT 'genre', id, name, description, NULL, updated_at FROM final_genre
"""

MERGE_LINK_CHANGES_SQL = f"""
WITH {FINAL_CATALOGUE_CTES}
SELECT 'person_film_work' AS source_table, film_work_id, person_id AS linked_id, role
FROM final_person_film_work
UNION ALL SELECT 'genre_film_work', film_work_id, genre_id, NULL FROM final_genre_film_work
"""

FILM_HISTORY_SQL = """
WITH states AS (
    SELECT id, NULL AS valid_from, true AS present, title, description, rating FROM film_work
    UNION ALL
    SELECT id, committed_at, op <> 'delete', title, description, rating FROM film_work_changes
    QUALIFY row_number() OVER (PARTITION BY id, committed_at ORDER BY change_id DESC) = 1),
turns AS (
    SELECT *, if(present, struct_pack(title, description, rating), NULL) AS state FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST))
SELECT id, (sum(present::INT) OVER in_time)::INT AS version, title, description, rating, valid_from,
    lead(valid_from) OVER in_time AS valid_to
FROM turns
WINDOW in_time AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
QUALIFY present
"""

MISSED_CHANGES_SQL = f"""
WITH writes AS (
    SELECT *, greatest(snapshot_stamp, max(updated_at) FILTER (op <> 'delete') OVER (
        PARTITION BY source_table ORDER BY committed_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS high_water
    FROM ({_ENTITY_WRITES}))
SELECT source_table, change_id, id,
    CASE WHEN op = 'delete' THEN 'delete' WHEN updated_at IS NULL THEN 'no_stamp'
        WHEN updated_at <= high_water THEN 'late' END AS reason,
    if(reason = 'late', epoch_us(high_water) - epoch_us(updated_at), NULL) AS behind_micros
FROM writes
WHERE reason IS NOT NULL
"""
