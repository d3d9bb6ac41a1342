"""Film list pagination in DuckDB SQL, implemented by slicing the full lists."""

from cinefold.plans.documents_sql import documents


def pages(page_size: int, state: str = "") -> str:
    """Return the CTEs ``list_pages`` and ``paged`` (all valid documents, with lists paginated)."""
    return f"""
{state}lists AS (
    SELECT 'persons' AS _index, id AS _id, films FROM {state}persons WHERE errors = []
    UNION ALL
    SELECT 'genres', id, films FROM {state}genres WHERE errors = []),
{state}list_pages AS (
    SELECT _index, _id, (skipped // {page_size} + 1)::INT AS page,
        films[skipped + 1 : skipped + {page_size}] AS films, len(films) AS total_films
    FROM (
        SELECT *, unnest(range(0, greatest(len(films), 1), {page_size})) AS skipped FROM {state}lists)),
{state}paged AS (
    FROM {state}valid WHERE _index = 'movies'
    UNION ALL
    SELECT _index, _id,
        split_part(_source, ',"films":[', 1) || ',"total_films":' || len(films) || '}}'
    FROM {state}valid JOIN {state}lists USING (_index, _id)
    UNION ALL
    SELECT _index[:-2] || '_pages', _id || '/' || page,
        to_json(struct_pack(id := _id, page, films))::VARCHAR
    FROM {state}list_pages)"""


PAGED_FILM_LISTS_SQL = f"WITH {documents()}, {pages(100)} SELECT * FROM list_pages"
