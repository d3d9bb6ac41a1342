"""DuckDB SQL that aggregates documents from one flat join instead of per link table.

Helpers return common table expressions. Their ``state`` is a table name prefix that selects the
catalogue state: empty for the snapshot, ``final_`` after all captured changes are applied.
"""


def _sorted_list(column: str, condition: str = "true") -> str:
    distinct_values = f"list(DISTINCT {column}) FILTER ({condition})"
    return f"coalesce(list_sort({distinct_values}, 'ASC', 'NULLS LAST'), [])"


def _has_null(column: str) -> str:
    return f"list_count({column}) < len({column})"


def names_where(**conditions: str) -> str:
    """Return a SQL expression listing the names whose condition is true."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"list_filter([{cases}], lambda name: name IS NOT NULL)"


def documents(state: str = "") -> str:
    """Return the ``movies``, ``persons``, ``genres``, ``actions`` and ``valid`` CTEs.

    ``actions`` holds all documents as JSON; ``valid`` holds those that pass validation.
    """
    person = "{'id': p.id, 'name': p.full_name}"
    film = "{'id': f.id, 'title': coalesce(f.title, '')}"
    movie_errors = names_where(
        genre=_has_null("genre"),
        title="title IS NULL",
        actors_names=_has_null("actors_names"),
        writers_names=_has_null("writers_names"),
    )
    return f"""
{state}movies AS (
    SELECT *, directors[-1] AS director, {movie_errors} AS errors
    FROM (
        SELECT f.id, any_value(f.rating) AS imdb_rating, any_value(f.title) AS title,
            any_value(f.description) AS description,
            {_sorted_list("g.name")} AS genre,
            {_sorted_list("p.full_name", "c.role = 'director'")} AS directors,
            {_sorted_list("p.full_name", "c.role = 'actor'")} AS actors_names,
            {_sorted_list("p.full_name", "c.role = 'writer'")} AS writers_names,
            {_sorted_list(person, "c.role = 'actor'")} AS actors,
            {_sorted_list(person, "c.role = 'writer'")} AS writers
        FROM {state}film_work f
        LEFT JOIN {state}person_film_work c ON c.film_work_id = f.id
        LEFT JOIN {state}person p ON p.id = c.person_id
        LEFT JOIN {state}genre_film_work t ON t.film_work_id = f.id
        LEFT JOIN {state}genre g ON g.id = t.genre_id
        GROUP BY f.id)),
{state}persons AS (
    SELECT *, {names_where(full_name="full_name IS NULL", roles=_has_null("roles"))} AS errors
    FROM (
        SELECT p.id, p.full_name, {_sorted_list("c.role")} AS roles,
            {_sorted_list(film, "f.id IS NOT NULL")} AS films
        FROM {state}person p
        LEFT JOIN {state}person_film_work c ON c.person_id = p.id
        LEFT JOIN {state}film_work f ON f.id = c.film_work_id
        GROUP BY p.id, p.full_name)),
{state}genres AS (
    SELECT g.id, g.name, g.description, {_sorted_list(film, "f.id IS NOT NULL")} AS films,
        CASE WHEN g.name IS NULL THEN ['name'] ELSE [] END AS errors
    FROM {state}genre g
    LEFT JOIN {state}genre_film_work t ON t.genre_id = g.id
    LEFT JOIN {state}film_work f ON f.id = t.film_work_id
    GROUP BY g.id, g.name, g.description),
{state}actions AS (
    SELECT 'movies' AS _index, id AS _id, to_json(struct_pack({MOVIE_FIELDS}))::VARCHAR AS _source,
        errors
    FROM {state}movies
    UNION ALL
    SELECT 'persons', id, to_json(struct_pack({PERSON_FIELDS}))::VARCHAR, errors FROM {state}persons
    UNION ALL
    SELECT 'genres', id, to_json(struct_pack({GENRE_FIELDS}))::VARCHAR, errors FROM {state}genres),
{state}valid AS (SELECT _index, _id, _source FROM {state}actions WHERE errors = [])"""


MOVIE_FIELDS = (
    "id, imdb_rating, genre, title, description, director, actors_names, writers_names, "
    "actors, writers"
)
PERSON_FIELDS = "id, full_name, roles, films"
GENRE_FIELDS = "id, name, description, films"

MOVIE_DOCUMENTS_SQL = (
    f"WITH {documents()} SELECT {MOVIE_FIELDS} FROM movies WHERE errors = []"
)

PERSON_DOCUMENTS_SQL = (
    f"WITH {documents()} SELECT {PERSON_FIELDS} FROM persons WHERE errors = []"
)

GENRE_DOCUMENTS_SQL = (
    f"WITH {documents()} SELECT {GENRE_FIELDS} FROM genres WHERE errors = []"
)
