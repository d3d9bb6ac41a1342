"""Search engine mappings used to create the indexes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

from cinefold.model import ENTITIES, PAGED

NESTED = "nested"

_KEYWORD = {"type": "keyword"}
_TEXT = {"type": "text"}

_COMPATIBLE_MAPPING_TYPES = {
    StringType: ("keyword", "text"),
    DoubleType: ("double", "float"),
    StructType: (NESTED,),
}


def _nested_mapping(label: str) -> dict:
    """Build a nested mapping, so a query on id and label must match both in the same record."""
    return {"type": NESTED, "properties": {"id": _KEYWORD, label: _TEXT}}


def _index(**properties: dict) -> dict:
    return {"dynamic": "strict", "properties": properties}


MAPPINGS = {
    "movies": _index(
        id=_KEYWORD,
        imdb_rating={"type": "double"},
        genre=_KEYWORD,
        title=_TEXT,
        description=_TEXT,
        director=_TEXT,
        actors_names=_TEXT,
        writers_names=_TEXT,
        actors=_nested_mapping("name"),
        writers=_nested_mapping("name"),
    ),
    "persons": _index(
        id=_KEYWORD, full_name=_TEXT, roles=_KEYWORD, films=_nested_mapping("title")
    ),
    "genres": _index(
        id=_KEYWORD, name=_TEXT, description=_TEXT, films=_nested_mapping("title")
    ),
}


def get_validated_mappings(paged: bool = False) -> dict[str, dict]:
    """Return the mappings of the three indexes, plus those of the page indexes if ``paged``.

    Raises ``ValueError`` if a mapping omits a document field or gives it an incompatible type.
    """
    mappings = {}
    for entity in ENTITIES:
        mappings[entity.index] = mapping = MAPPINGS[entity.index]
        mapped, required = mapped_fields(mapping), _document_fields(entity.document)
        if mismatched := [
            name
            for name in required
            if mapped.get(name) not in _COMPATIBLE_MAPPING_TYPES[required[name]]
        ]:
            raise ValueError(
                f"The mapping of {entity.index} does not cover {', '.join(mismatched)}."
            )
        if paged and entity in PAGED:
            properties = dict(mapping["properties"])
            films = properties.pop("films")
            mappings[entity.index] = _index(**properties, total_films={"type": "long"})
            mappings[entity.page_index] = _index(
                id=_KEYWORD, page={"type": "integer"}, films=films
            )
    return mappings


def mapped_fields(mapping: Mapping, prefix: str = "") -> dict[str, str]:
    """Flatten a mapping to ``{field: type}``, with dotted paths such as ``actors.id``."""
    fields = {}
    for name, field in mapping.get("properties", {}).items():
        fields |= {prefix + name: field["type"]} | mapped_fields(
            field, f"{prefix}{name}."
        )
    return fields


def _document_fields(schema: StructType, prefix: str = "") -> dict[str, type[DataType]]:
    fields = {}
    for field in schema:
        data_type = field.dataType
        data_type = (
            data_type.elementType if isinstance(data_type, ArrayType) else data_type
        )
        fields[prefix + field.name] = type(data_type)
        if isinstance(data_type, StructType):
            fields |= _document_fields(data_type, f"{prefix}{field.name}.")
    return fields
