"""DuckDB SQL for the expected index contents after the feeds are fully consumed."""

from cinefold.model import ENTITIES, GENRE, PERSON, TABLES, Entity
from cinefold.plans.capture_sql import FINAL_CATALOGUE_CTES
from cinefold.plans.documents_sql import MOVIE_FIELDS, documents
from cinefold.plans.stored_sql import JSON_OBJECT


def _latest_labelled_cte(entity: Entity) -> str:
    return f"""
last_{entity.name} AS (
    FROM {entity.changes_name} WHERE op <> 'delete' AND {entity.label} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY committed_at DESC, change_id DESC) = 1)"""


def _snapshot_with_overrides(state: str, **queries: str) -> str:
    """Build the CTEs for the snapshot's documents, with ``queries`` overriding the named tables."""
    table_ctes = [
        f"{state}{table.name} AS ({queries.get(table.name, f'FROM {table.name}')})"
        for table in TABLES
    ]
    return f"{', '.join(table_ctes)}, {documents(state)}"


def _streamed_documents_sql(entity: Entity) -> str:
    return f"""(
WITH {_latest_labelled_cte(entity)}, {_snapshot_with_overrides("own_", **{entity.name: f"FROM last_{entity.name}"})}
SELECT _index, _id, _source, change_id
FROM own_valid JOIN last_{entity.name} ON _index = '{entity.index}' AND _id = id)"""


def _renamed_rows_sql(entity: Entity) -> str:
    return f"""
    FROM last_{entity.name}
    UNION ALL BY NAME FROM {entity.name} ANTI JOIN last_{entity.name} USING (id)"""


STREAM_SYNC_SQL = " UNION ALL ".join(map(_streamed_documents_sql, ENTITIES))

STREAM_RENAME_PROPAGATION_SQL = f"""
WITH {_latest_labelled_cte(PERSON)}, {_latest_labelled_cte(GENRE)},
{_snapshot_with_overrides("renamed_", person=_renamed_rows_sql(PERSON), genre=_renamed_rows_sql(GENRE))}
SELECT {MOVIE_FIELDS} FROM renamed_movies
WHERE errors = [] AND id IN (
    SELECT film_work_id FROM person_film_work JOIN last_person p ON p.id = person_id
    UNION SELECT film_work_id FROM genre_film_work JOIN last_genre g ON g.id = genre_id)
"""

STREAM_INDEX_MAINTENANCE_SQL = (
    f"WITH {FINAL_CATALOGUE_CTES}, {documents('final_')} SELECT * FROM final_valid"
)

STREAM_INDEX_UPSERT_SQL = f"""
SELECT _index, _id, _source, action_id, sent_at
FROM (SELECT *, {JSON_OBJECT} AS doc FROM index_log)
WHERE _index IN ('movies', 'persons', 'genres')
    AND json_type(doc, '$.id') = 'VARCHAR' AND json_extract_string(doc, '$.id') = _id
QUALIFY row_number() OVER (PARTITION BY _index, _id ORDER BY sent_at DESC, action_id DESC) = 1
"""
