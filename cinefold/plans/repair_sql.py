"""The results of the repair jobs in DuckDB SQL."""

from cinefold.model import LINKS, Link
from cinefold.plans.deltas_sql import BOTH_STATES_CTES
from cinefold.plans.documents_sql import documents
from cinefold.plans.polling_sql import PENDING_CTES


def _changed_links_sql(link: Link) -> str:
    return f"""
    SELECT unnest(['movies', '{link.target.index}']) AS _index,
        unnest([film_work_id, {link.target_column}]) AS _id, added
    FROM (
        SELECT *, true AS added FROM (FROM final_{link.name} EXCEPT FROM {link.name})
        UNION ALL
        SELECT *, false FROM (FROM {link.name} EXCEPT FROM final_{link.name}))"""


REINDEX_LISTED_IDS_SQL = f"""
WITH {documents()}
SELECT * FROM valid SEMI JOIN index_log USING (_index, _id)
"""

SYNC_CASCADE_TITLES_SQL = f"""
WITH {documents()}, {PENDING_CTES},
embedded AS (
    SELECT _index, _id, count(DISTINCT id) AS changed_films
    FROM (
        SELECT 'persons' AS _index, person_id AS _id, film_work_id FROM person_film_work
        UNION ALL SELECT 'genres', genre_id, film_work_id FROM genre_film_work)
    JOIN changed ON source_table = 'film_work' AND id = film_work_id
    GROUP BY _index, _id)
SELECT v.*, s._id IS NOT NULL AS direct, coalesce(changed_films, 0) AS changed_films
FROM valid v
LEFT JOIN selected s ON s._index = v._index AND s._id = v._id
LEFT JOIN embedded e ON e._index = v._index AND e._id = v._id
WHERE v._index <> 'movies' AND (s._id IS NOT NULL OR e._id IS NOT NULL)
"""

SYNC_LINK_CHANGES_SQL = f"""
WITH {BOTH_STATES_CTES}, ends AS ({" UNION ALL ".join(map(_changed_links_sql, LINKS))})
SELECT _index, _id, _source,
    count(*) FILTER (added) AS links_added, count(*) FILTER (NOT added) AS links_removed
FROM final_valid JOIN ends USING (_index, _id)
GROUP BY _index, _id, _source
"""

RETRY_REJECTS_SQL = f"""
WITH {BOTH_STATES_CTES}
SELECT _index, _id,
    CASE WHEN b.errors IS NULL THEN 'deleted' WHEN b.errors = [] THEN 'released'
        ELSE 'invalid' END AS status,
    a.errors AS old_errors, coalesce(b.errors, []) AS errors,
    if(b.errors = [], b._source, NULL) AS _source
FROM actions a LEFT JOIN final_actions b USING (_index, _id)
WHERE a.errors <> []
"""

PURGE_INDEX_SQL = f"""
WITH {documents()}
SELECT _index, _id, if(a.errors IS NULL, 'gone', 'invalid') AS reason,
    coalesce(a.errors, []) AS errors
FROM (SELECT DISTINCT _index, _id FROM index_log WHERE _index IN ('movies', 'persons', 'genres'))
LEFT JOIN actions a USING (_index, _id)
WHERE a.errors IS DISTINCT FROM []
"""

REINDEX_AND_SWITCH_SQL = f"""
WITH {BOTH_STATES_CTES}
SELECT _index, _id, b._source, a._source IS NOT NULL AS in_previous
FROM final_valid b LEFT JOIN valid a USING (_index, _id)
"""
