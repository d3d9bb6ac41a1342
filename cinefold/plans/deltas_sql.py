"""DuckDB SQL that diffs two index states by comparing full builds of both."""

from cinefold.model import MOVIE_DOCUMENT
from cinefold.plans.capture_sql import FINAL_CATALOGUE_CTES
from cinefold.plans.documents_sql import documents, names_where
from cinefold.plans.paging_sql import pages
from cinefold.plans.sync_sql import sync_cycle_ctes

BOTH_STATES_CTES = f"{FINAL_CATALOGUE_CTES}, {documents()}, {documents('final_')}"

_FIELD_DIFF_CONDITIONS = {
    name: f"a.{name} IS DISTINCT FROM b.{name}" for name in MOVIE_DOCUMENT.names
}
_CHANGED_MEMBERS = ", ".join(
    f"if({condition}, (to_json({{'{name}': b.{name}}})::VARCHAR)[2:-2], NULL)"
    for name, condition in _FIELD_DIFF_CONDITIONS.items()
)

SYNC_PAGED_INDEXES_SQL = f"""
WITH {BOTH_STATES_CTES}, {pages(10)}, {pages(10, "final_")}
SELECT _index, _id,
    CASE WHEN a._source IS NULL THEN 'create' WHEN b._source IS NULL THEN 'delete'
        WHEN a._source = b._source THEN 'keep' ELSE 'replace' END AS action,
    b._source
FROM paged a FULL JOIN final_paged b USING (_index, _id)
"""

MINIMAL_INDEX_DELTA_SQL = f"""
WITH {BOTH_STATES_CTES}
SELECT _index, _id,
    CASE WHEN a._source IS NULL THEN 'create' WHEN b._source IS NULL THEN 'delete'
        ELSE 'replace' END AS action,
    b._source
FROM valid a FULL JOIN final_valid b USING (_index, _id)
WHERE a._source IS DISTINCT FROM b._source
"""

MOVIE_PARTIAL_UPDATES_SQL = f"""
WITH {BOTH_STATES_CTES}
SELECT a.id, {names_where(**_FIELD_DIFF_CONDITIONS)} AS changed_fields,
    '{{' || concat_ws(',', {_CHANGED_MEMBERS}) || '}}' AS patch
FROM movies a JOIN final_movies b ON a.id = b.id
WHERE a.errors = [] AND b.errors = [] AND changed_fields <> []
"""

SYNC_DRIFT_AUDIT_SQL = f"""
WITH {BOTH_STATES_CTES}, {sync_cycle_ctes(["", "final_"])}
SELECT _index, _id, 'missing' AS drift FROM final_valid ANTI JOIN synced USING (_index, _id)
UNION ALL
SELECT _index, _id,
    CASE WHEN errors IS NULL THEN 'orphan' WHEN errors <> [] THEN 'invalid' ELSE 'stale' END
FROM synced s LEFT JOIN final_actions f USING (_index, _id)
WHERE errors IS DISTINCT FROM [] OR s._source <> f._source
"""
