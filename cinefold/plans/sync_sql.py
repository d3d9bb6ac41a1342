"""DuckDB SQL equivalents of the sync cycle jobs."""

from collections.abc import Sequence

from cinefold.plans.documents_sql import (
    GENRE_FIELDS,
    MOVIE_FIELDS,
    PERSON_FIELDS,
    documents,
)
from cinefold.plans.paging_sql import pages
from cinefold.plans.polling_sql import (
    HANDOVER_CURSORS_CTE,
    PENDING_CTES,
    poll,
    timestamps_subquery,
)
from cinefold.plans.stored_sql import STORED_CTE

NO_CURSORS = "(SELECT '' AS source_table, NULL::TIMESTAMP AS high_water)"


def sync_cycle_ctes(
    snapshots: Sequence[str], cursors: str = NO_CURSORS, lookback_hours: int = 0
) -> str:
    """Build the ``synced`` CTE: documents after a cycle per snapshot, with their last ``cycle``."""
    ctes, writes = [], []
    for cycle, snapshot in enumerate(snapshots, start=1):
        ctes.append(f"""{poll(f"cycle{cycle}_", snapshot, cursors, lookback_hours)},
cycle{cycle}_cursors AS (
    SELECT source_table, max(high_water) AS high_water
    FROM (FROM {cursors} UNION ALL SELECT source_table, updated_at FROM {timestamps_subquery(snapshot)})
    GROUP BY source_table)""")
        writes.append(f"""
        SELECT *, {cycle} AS cycle
        FROM {snapshot}valid SEMI JOIN cycle{cycle}_selected USING (_index, _id)""")
        cursors = f"cycle{cycle}_cursors"
    return f"""{", ".join(ctes)},
synced AS (
    FROM ({" UNION ALL ".join(writes)})
    QUALIFY cycle = max(cycle) OVER (PARTITION BY _index, _id))"""


def _sync_index_sql(index: str, fields: str) -> str:
    return f"""
WITH {documents()}, {PENDING_CTES}
SELECT {fields} FROM {index} SEMI JOIN selected ON _index = '{index}' AND _id = id WHERE errors = []
"""


SYNC_MOVIES_SQL = _sync_index_sql("movies", MOVIE_FIELDS)

SYNC_PERSONS_SQL = _sync_index_sql("persons", PERSON_FIELDS)

SYNC_GENRES_SQL = _sync_index_sql("genres", GENRE_FIELDS)

SYNC_CYCLE_SQL = f"""
WITH {documents()}, {HANDOVER_CURSORS_CTE}, {sync_cycle_ctes([""], "handed_over")}, {STORED_CTE}
SELECT _index, _id, _source, true AS written FROM synced
UNION ALL
SELECT _index, _id, _source, false FROM stored ANTI JOIN synced USING (_index, _id)
"""

BACKFILL_INDEXES_SQL = f"WITH {documents()} SELECT * FROM valid"

BACKFILL_PAGED_INDEXES_SQL = f"WITH {documents()}, {pages(100)} SELECT * FROM paged"

SYNC_SINGLE_EDIT_SQL = f"""
WITH {documents()},
just_before AS (
    SELECT source_table,
        coalesce(max(updated_at) - INTERVAL 1 MICROSECOND, TIMESTAMP '2000-01-01') AS high_water
    FROM {timestamps_subquery()} GROUP BY source_table),
{poll("", "", "just_before")}
SELECT _index, _id, if(errors = [], _source, NULL) AS _source, errors
FROM actions SEMI JOIN selected USING (_index, _id)
"""

SLICED_CATCH_UP_SQL = f"""
WITH {documents()}, {poll("", "", NO_CURSORS)}
SELECT _index, _id, _source, first_year, last_year, slices
FROM valid JOIN (
    SELECT _index, _id, min(year(updated_at))::INT AS first_year,
        max(year(updated_at))::INT AS last_year, count(DISTINCT year(updated_at))::INT AS slices
    FROM selected WHERE updated_at IS NOT NULL GROUP BY _index, _id) USING (_index, _id)
"""

CURSOR_ADVANCE_SQL = f"""
WITH {PENDING_CTES}
SELECT *, strftime(high_water, '%Y-%m-%d %H:%M:%S') AS cursor_text
FROM (
    SELECT target, source, h.high_water AS previous, count(c.id) AS changed,
        coalesce(max(c.updated_at), h.high_water) AS high_water
    FROM (VALUES ('movies', 'film_work'), ('movies', 'person'), ('movies', 'genre'),
        ('persons', 'person'), ('genres', 'genre')) polled(target, source)
    LEFT JOIN handed_over h ON h.source_table = source
    LEFT JOIN changed c ON c.source_table = source
    GROUP BY target, source, h.high_water)
"""
