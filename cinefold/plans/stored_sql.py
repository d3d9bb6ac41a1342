"""DuckDB SQL equivalents of the stored-document jobs."""

from cinefold.plans.documents_sql import names_where

# ``_source`` as JSON if it is a well-formed object, otherwise null.
JSON_OBJECT = "if(json_type(try_cast(_source AS JSON)) = 'OBJECT', try_cast(_source AS JSON), NULL)"

STORED_CTE = """
stored AS (
    FROM index_log
    QUALIFY row_number() OVER (PARTITION BY _index, _id ORDER BY sent_at DESC, action_id DESC) = 1
)"""

_PARSED_CTES = f"""{STORED_CTE},
parsed AS (
    SELECT _index, _id, {JSON_OBJECT} AS doc
    FROM stored WHERE _index IN ('movies', 'persons', 'genres'))"""

_JSON_NUMERIC_TYPES = "'UBIGINT', 'BIGINT', 'DOUBLE'"


def _json_type(name: str, json_expr: str = "doc") -> str:
    return f"coalesce(json_type({json_expr}, '$.{name}'), 'ABSENT')"


def _json_string(name: str, json_expr: str = "doc") -> str:
    return f"if({_json_type(name, json_expr)} = 'VARCHAR', json_extract_string({json_expr}, '$.{name}'), NULL)"


def _is_not_string(name: str, json_expr: str = "doc") -> str:
    return f"{_json_type(name, json_expr)} <> 'VARCHAR'"


def _has_unexpected_type(name: str, allowed_types: str) -> str:
    return f"{_json_type(name)} NOT IN ('ABSENT', 'NULL', {allowed_types})"


def _is_invalid_list(name: str, label_field: str | None = None) -> str:
    is_invalid = "json_type(e) IS DISTINCT FROM 'VARCHAR'"
    if label_field:
        is_invalid = (
            f"{_is_not_string('id', 'e')} OR {_is_not_string(label_field, 'e')}"
        )
    return f"""({_json_type(name)} NOT IN ('ABSENT', 'ARRAY')
        OR len(list_filter(json_extract(doc, '$.{name}[*]'), lambda e: {is_invalid})) > 0)"""


def _field_differs(name: str, column: str) -> str:
    return f"""({_has_unexpected_type(name, "'VARCHAR'")} OR {_json_string(name)} IS DISTINCT FROM {column})"""


_MOVIE_ERRORS = names_where(
    actors=_is_invalid_list("actors", "name"),
    actors_names=_is_invalid_list("actors_names"),
    description=_has_unexpected_type("description", "'VARCHAR'"),
    director=_has_unexpected_type("director", "'VARCHAR'"),
    genre=_is_invalid_list("genre"),
    id=_is_not_string("id"),
    imdb_rating=_has_unexpected_type("imdb_rating", _JSON_NUMERIC_TYPES),
    title=_is_not_string("title"),
    writers=_is_invalid_list("writers", "name"),
    writers_names=_is_invalid_list("writers_names"),
)
_PERSON_ERRORS = names_where(
    films=_is_invalid_list("films", "title"),
    full_name=_is_not_string("full_name"),
    id=_is_not_string("id"),
    roles=_is_invalid_list("roles"),
)
_GENRE_ERRORS = names_where(
    description=_has_unexpected_type("description", "'VARCHAR'"),
    films=_is_invalid_list("films", "title"),
    id=_is_not_string("id"),
    name=_is_not_string("name"),
)
_DIFFERING_FIELDS = names_where(
    description=f"_index <> 'persons' AND {_field_differs('description', 'description')}",
    full_name=f"_index = 'persons' AND {_field_differs('full_name', 'label')}",
    imdb_rating=f"""_index = 'movies' AND ({_has_unexpected_type("imdb_rating", _JSON_NUMERIC_TYPES)}
        OR try_cast(doc ->> '$.imdb_rating' AS DOUBLE) IS DISTINCT FROM rating)""",
    name=f"_index = 'genres' AND {_field_differs('name', 'label')}",
    title=f"_index = 'movies' AND {_field_differs('title', 'label')}",
)

_ENTRIES_CTES = f"""{_PARSED_CTES},
lists AS (
    SELECT _index, _id, field, json_extract(json_extract(doc, '$.' || field), '$[*]') AS elements
    FROM (SELECT *, unnest(if(_index = 'movies', ['actors', 'writers'], ['films'])) AS field
        FROM parsed)),
entries AS (
    SELECT _index, _id, field, position::INT AS position, {_json_string("id", "e")} AS entry_id,
        if(_index = 'movies', {_json_string("name", "e")}, {_json_string("title", "e")}) AS label
    FROM (SELECT *, unnest(elements) AS e, generate_subscripts(elements, 1) AS position FROM lists)
    WHERE entry_id IS NOT NULL)"""

UPSERT_BY_ID_SQL = f"""
WITH {STORED_CTE}
SELECT _index, _id, _source, action_id, sent_at, versions
FROM stored
JOIN (SELECT _index, _id, count(DISTINCT action_id) AS versions FROM index_log GROUP BY ALL)
    USING (_index, _id)
"""

INDEX_ROLLBACK_SQL = f"""
WITH {STORED_CTE},
wanted AS (
    FROM index_log WHERE sent_at <= TIMESTAMP '2024-03-01'
    QUALIFY row_number() OVER (PARTITION BY _index, _id ORDER BY sent_at DESC, action_id DESC) = 1)
SELECT _index, _id, if(w.action_id IS NULL, 'delete', 'restore') AS action, w._source
FROM stored s LEFT JOIN wanted w USING (_index, _id)
WHERE w.action_id IS NULL OR w._source IS DISTINCT FROM s._source
"""

VALIDATE_STORED_DOCUMENTS_SQL = f"""
WITH {_PARSED_CTES}
SELECT _index, _id,
    CASE WHEN doc IS NULL THEN ['_source']
        WHEN _index = 'movies' THEN {_MOVIE_ERRORS}
        WHEN _index = 'persons' THEN {_PERSON_ERRORS}
        ELSE {_GENRE_ERRORS} END AS errors
FROM parsed
"""

FLATTEN_STORED_DOCUMENTS_SQL = f"WITH {_ENTRIES_CTES} SELECT * FROM entries"

INDEX_RECONCILE_SQL = f"""
WITH {_PARSED_CTES},
source_rows AS (
    SELECT 'movies' AS _index, id AS _id, title AS label, description, rating FROM film_work
    UNION ALL SELECT 'persons', id, full_name, NULL, NULL FROM person
    UNION ALL SELECT 'genres', id, name, description, NULL FROM genre),
paired AS (
    SELECT _index, _id, {_DIFFERING_FIELDS} AS fields,
        CASE WHEN r._id IS NULL THEN 'orphan' WHEN p._id IS NULL THEN 'missing'
            WHEN doc IS NULL THEN 'unreadable' WHEN fields <> [] THEN 'different'
            ELSE 'same' END AS status
    FROM parsed p FULL JOIN source_rows r USING (_index, _id))
SELECT _index, _id, status, if(status = 'different', fields, []) AS differing FROM paired
"""

STALE_EMBEDDED_LABELS_SQL = f"""
WITH {_ENTRIES_CTES},
labels AS (
    SELECT true AS is_film, id, coalesce(title, '') AS current_label FROM film_work
    UNION ALL SELECT false, id, coalesce(full_name, '') FROM person)
SELECT entries.*, current_label,
    CASE WHEN id IS NULL THEN 'gone'
        WHEN contains(current_label, ',') AND label = split_part(current_label, ',', 1) THEN 'cut'
        WHEN label IS DISTINCT FROM current_label THEN 'outdated' END AS problem
FROM entries LEFT JOIN labels ON is_film = (field = 'films') AND id = entry_id
WHERE problem IS NOT NULL
"""

CROSS_INDEX_CONSISTENCY_SQL = f"""
WITH {_ENTRIES_CTES},
in_movies AS (SELECT _id AS film_id, entry_id AS person_id FROM entries WHERE _index = 'movies'),
in_persons AS (SELECT entry_id AS film_id, _id AS person_id FROM entries WHERE _index = 'persons')
SELECT film_id, person_id,
    if(person_id IN (SELECT _id FROM index_log WHERE _index = 'persons'),
        'film_not_listed', 'person_not_stored') AS problem
FROM (FROM in_movies EXCEPT FROM in_persons)
UNION
SELECT film_id, person_id, 'movie_not_stored'
FROM in_persons ANTI JOIN index_log ON _index = 'movies' AND _id = film_id
"""
