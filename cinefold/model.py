"""The five catalogue tables, their relationships, and the three denormalized document schemas."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

# Roles included in movie documents. Person documents accept any role.
DIRECTOR = "director"
ACTOR = "actor"
WRITER = "writer"
MOVIE_ROLES = (DIRECTOR, ACTOR, WRITER)

# Valid rating range. Out-of-range values are indexed unchanged but treated as unrated.
RATING_SCALE = (0.0, 10.0)

DOCUMENT_KEY = ["_index", "_id"]

# Sort keys for applying CDC events and logged index actions, regardless of arrival order.
CHANGE_ORDER = ["committed_at", "change_id"]
ACTION_ORDER = ["sent_at", "action_id"]
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def _required_field(name: str) -> StructField:
    return StructField(name, StringType(), nullable=False)


def _optional_field(name: str, data_type: DataType = StringType()) -> StructField:
    return StructField(name, data_type)


def _array_field(
    name: str, element_type: DataType = StringType(), non_empty: bool = False
) -> StructField:
    data_type = ArrayType(element_type, containsNull=False)
    return StructField(
        name, data_type, nullable=False, metadata={"non_empty": non_empty}
    )


# Fields are in serialisation order. Their nullability and metadata define the validation rules.
PERSON_ENTRY = StructType([_required_field("id"), _required_field("name")])
FILM_ENTRY = StructType([_required_field("id"), _required_field("title")])
MOVIE_DOCUMENT = StructType(
    [
        _required_field("id"),
        _optional_field("imdb_rating", DoubleType()),
        _array_field("genre", non_empty=True),
        _required_field("title"),
        _optional_field("description"),
        _optional_field("director"),
        _array_field("actors_names"),
        _array_field("writers_names"),
        _array_field("actors", PERSON_ENTRY),
        _array_field("writers", PERSON_ENTRY),
    ]
)
PERSON_DOCUMENT = StructType(
    [
        _required_field("id"),
        _required_field("full_name"),
        _array_field("roles", non_empty=True),
        _array_field("films", FILM_ENTRY),
    ]
)
GENRE_DOCUMENT = StructType(
    [
        _required_field("id"),
        _required_field("name"),
        _optional_field("description"),
        _array_field("films", FILM_ENTRY),
    ]
)


@dataclass(frozen=True, eq=False)
class Table:
    """A catalogue table with its declared schema and key columns."""

    name: str
    schema: str
    key: tuple[str, ...]

    @property
    def id_columns(self) -> list[str]:
        """The key columns holding a film, person or genre id, used for row lookups."""
        return [name for name in self.key if name == "id" or name.endswith("_id")]

    @property
    def changes_name(self) -> str:
        return f"{self.name}_changes"

    @property
    def changes_schema(self) -> str:
        return f"change_id bigint, committed_at timestamp_ntz, op string, {self.schema}"


@dataclass(frozen=True, eq=False)
class Entity(Table):
    """A polled entity table. Each row is the root of one document in ``index``."""

    label: str
    index: str
    document: StructType

    @property
    def page_index(self) -> str:
        """The index that stores the documents' film lists when they are paginated."""
        return f"{self.name}_pages"


@dataclass(frozen=True, eq=False)
class Link(Table):
    """A many-to-many table from films to ``target``. May hold duplicates, nulls or orphan rows."""

    target: Entity
    target_column: str


FILM = Entity(
    name="film_work",
    schema="id string, title string, description string, rating double, updated_at timestamp_ntz",
    key=("id",),
    label="title",
    index="movies",
    document=MOVIE_DOCUMENT,
)
PERSON = Entity(
    name="person",
    schema="id string, full_name string, updated_at timestamp_ntz",
    key=("id",),
    label="full_name",
    index="persons",
    document=PERSON_DOCUMENT,
)
GENRE = Entity(
    name="genre",
    schema="id string, name string, description string, updated_at timestamp_ntz",
    key=("id",),
    label="name",
    index="genres",
    document=GENRE_DOCUMENT,
)
CREDIT = Link(
    name="person_film_work",
    schema="film_work_id string, person_id string, role string",
    key=("film_work_id", "person_id", "role"),
    target=PERSON,
    target_column="person_id",
)
TAG = Link(
    name="genre_film_work",
    schema="film_work_id string, genre_id string",
    key=("film_work_id", "genre_id"),
    target=GENRE,
    target_column="genre_id",
)

ENTITIES = (FILM, PERSON, GENRE)
PAGED = (PERSON, GENRE)
LINKS = (CREDIT, TAG)
TABLES = (*ENTITIES, *LINKS)
INDEXES = [entity.index for entity in ENTITIES]


class Relation(NamedTuple):
    """A relationship from one entity to another through a link table."""

    link: Link
    own_column: str
    other: Entity
    other_column: str


def relations(entity: Entity) -> list[Relation]:
    """Return the relations used to embed related rows in the documents of ``entity``."""
    if entity is FILM:
        return [
            Relation(link, "film_work_id", link.target, link.target_column)
            for link in LINKS
        ]
    return [
        Relation(link, link.target_column, FILM, "film_work_id")
        for link in LINKS
        if link.target is entity
    ]
