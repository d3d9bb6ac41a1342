"""Data quality checks on the source tables in DuckDB SQL."""

from cinefold.model import LINKS, TABLES, Link, Table
from cinefold.plans.documents_sql import documents


def _invalid_links_sql(link: Link) -> str:
    return f"""
SELECT '{link.name}' AS source_table, film_work_id, {link.target_column} AS linked_id,
    {"role" if "role" in link.key else "NULL"} AS role, count(*) AS copies,
    f.id IS NULL AS film_missing, t.id IS NULL AS linked_missing
FROM {link.name}
LEFT JOIN film_work f ON f.id = film_work_id
LEFT JOIN {link.target.name} t ON t.id = {link.target_column}
GROUP BY {", ".join(link.key)}, f.id, t.id
HAVING copies > 1 OR film_missing OR linked_missing
"""


def _column_profile_sql(table: Table, column: str, data_type: str) -> str:
    is_text = data_type == "string"
    blank_count = (
        f"count(*) FILTER (replace({column}, ' ', '') = '')" if is_text else "NULL"
    )
    return f"""
SELECT '{table.name}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
    {blank_count} AS blank_count, {f"max(length({column}))" if is_text else "NULL"}::INT AS max_length
FROM {table.name}
"""


LINK_INTEGRITY_SQL = "UNION ALL".join(map(_invalid_links_sql, LINKS))

SOURCE_PROFILE_SQL = "UNION ALL".join(
    _column_profile_sql(table, *column.split())
    for table in TABLES
    for column in table.schema.split(",")
)

CREDITS_LEFT_OUT_SQL = f"""
WITH {documents()}
SELECT DISTINCT film_work_id, person_id, role, full_name,
    CASE WHEN role IN ('actor', 'writer') THEN NULL
        WHEN role = 'director' THEN if(director = full_name, NULL, 'extra_director')
        WHEN translate(trim(role, ' '), 'ACDEIORTW', 'acdeiortw') IN ('actor', 'writer', 'director')
            THEN 'role_spelling'
        ELSE 'other_role' END AS reason
FROM person_film_work JOIN movies m ON m.id = film_work_id JOIN person p ON p.id = person_id
WHERE reason IS NOT NULL
"""
