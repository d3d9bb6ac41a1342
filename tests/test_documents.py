import json

import pytest
from pyspark.sql.functions import col

from cinefold.model import CREDIT, FILM, PERSON, TAG
from cinefold.operators.validate import is_valid
from cinefold.plans.documents import (
    build_actions,
    build_all_actions,
    genre_documents,
    movie_documents,
    person_documents,
    parse_typed_documents,
)
from cinefold.plans.paging import paged_film_lists
from cinefold.plans.rejects import find_all_rejects, rejected_documents
from cinefold.sources.catalogue import read_catalogue
from tests.catalogues import write_source
from tests.comparing import assert_same_rows, collect_records


def collect_by_id(documents):
    return {document.pop("id"): document for document in collect_records(documents)}


def films(*entries):
    return [{"id": film_id, "title": title} for film_id, title in entries]


def test_movie_documents(spark, small):
    empty_credits = {
        "director": None,
        "actors_names": [],
        "writers_names": [],
        "actors": [],
        "writers": [],
    }
    drama_defaults = {"genre": ["Drama"], **empty_credits}
    assert collect_by_id(movie_documents(spark, small)) == {
        "f1": {
            "imdb_rating": 8.5,
            "genre": ["Comedy", "Drama"],
            "title": "Alpha",
            "description": "First",
            "director": "Яна Ким",
            "actors_names": ["Ann Lee"],
            "writers_names": ["Doe, Jr."],
            "actors": [
                {"id": "p1", "name": "Ann Lee"},
                {"id": "p2", "name": "Ann Lee"},
            ],
            "writers": [{"id": "p3", "name": "Doe, Jr."}],
        },
        "f2": {
            "imdb_rating": None,
            "title": "Beta, Again",
            "description": None,
            **drama_defaults,
        },
        "f4": {
            "imdb_rating": 0.0,
            "title": "No Cast",
            "description": "Fourth",
            **drama_defaults,
        },
    }


def test_person_documents(spark, small):
    alpha, beta, untitled = films(("f1", "Alpha"), ("f2", "Beta, Again"), ("f5", ""))
    assert collect_by_id(person_documents(spark, small)) == {
        "p1": {"full_name": "Ann Lee", "roles": ["actor", "writer"], "films": [alpha]},
        "p2": {
            "full_name": "Ann Lee",
            "roles": ["actor", "producer"],
            "films": [alpha, beta],
        },
        "p3": {
            "full_name": "Doe, Jr.",
            "roles": ["director", "writer"],
            "films": [alpha],
        },
        "p4": {
            "full_name": "Яна Ким",
            "roles": ["actor", "director"],
            "films": [alpha, untitled],
        },
    }


def test_genre_documents(spark, small):
    dramas = films(
        ("f1", "Alpha"), ("f2", "Beta, Again"), ("f4", "No Cast"), ("f5", "")
    )
    comedies = films(("f1", "Alpha"), ("f6", "Nameless Cast"))
    assert collect_by_id(genre_documents(spark, small)) == {
        "g1": {"name": "Drama", "description": "Serious", "films": dramas},
        "g2": {"name": "Comedy", "description": None, "films": comedies},
        "g3": {"name": "Unused", "description": "No films", "films": []},
    }


def test_rejected_documents_list_invalid_fields(spark, small):
    assert sorted(map(tuple, rejected_documents(spark, small).collect())) == [
        ("genres", "g4", ["name"]),
        ("movies", "f3", ["genre"]),
        ("movies", "f5", ["title"]),
        ("movies", "f6", ["actors_names"]),
        ("persons", "p5", ["roles"]),
        ("persons", "p6", ["full_name"]),
    ]


def test_rejects_from_source_rows_match_document_validation(spark, awkward):
    catalogue = read_catalogue(spark, awkward)
    invalid_df = build_all_actions(catalogue).where(~is_valid()).drop("_source")
    assert_same_rows(find_all_rejects(catalogue), invalid_df)


def test_duplicate_links_and_row_order_do_not_affect_documents(spark, awkward):
    catalogue = read_catalogue(spark, awkward)
    duplicated_links = {
        link: catalogue[link].union(catalogue[link]).repartition(7)
        for link in (CREDIT, TAG)
    }
    assert_same_rows(
        build_all_actions(catalogue.replacing(duplicated_links)),
        build_all_actions(catalogue),
    )


def test_json_is_compact_and_round_trips(spark, tmp_path):
    title = 'a "b" \\ /\n\t\x01\u2028 é \U0001f3ac'
    ratings = {
        "nan": float("nan"),
        "low": float("-inf"),
        "whole": 8.0,
        "long": 0.1 + 0.2,
    }
    tables = {
        "film_work": [
            (film_id, title, None, rating, None) for film_id, rating in ratings.items()
        ],
        "genre": [("g", "", None, None)],
        "genre_film_work": [(film_id, "g") for film_id in ratings],
    }
    source = write_source(tmp_path, tables)
    actions = build_actions(read_catalogue(spark, source), FILM)
    json_by_id = dict(actions.select("_id", "_source").collect())

    assert json_by_id["whole"] == (
        '{"id":"whole","imdb_rating":8.0,"genre":[""],'
        '"title":"a \\"b\\" \\\\ /\\n\\t\\u0001\u2028 é \U0001f3ac","description":null,'
        '"director":null,"actors_names":[],"writers_names":[],"actors":[],"writers":[]}'
    )
    parsed_ratings = {
        film_id: json.loads(json_by_id[film_id])["imdb_rating"] for film_id in ratings
    }
    assert parsed_ratings == {**ratings, "nan": "NaN", "low": "-Infinity"}
    assert_same_rows(
        parse_typed_documents(actions, FILM), movie_documents(spark, source)
    )


def test_concatenated_pages_match_full_film_list(strained, awkward):
    pages = paged_film_lists(strained, awkward, page_size=7).where(
        col("_index") == "genres"
    )
    films_by_genre = {}
    for page in sorted(collect_records(pages), key=lambda page: page["page"]):
        genre_films = films_by_genre.setdefault(page["_id"], [])
        assert len(genre_films) == 7 * (page["page"] - 1)
        genre_films.extend(page["films"])
    full_documents = collect_by_id(genre_documents(strained, awkward))
    assert films_by_genre == {
        genre_id: document["films"] for genre_id, document in full_documents.items()
    }


@pytest.mark.parametrize("count", [0, 4, 40], ids=["none", "listed", "joined"])
@pytest.mark.parametrize("entity", [FILM, PERSON], ids=["movies", "persons"])
def test_restricted_catalogue_produces_same_documents(strained, awkward, entity, count):
    catalogue = read_catalogue(strained, awkward)
    selected_ids = [f"{entity.name[0]}{i}" for i in range(1, count + 1)]
    restricted = catalogue.restricted_to(
        entity, catalogue[entity].where(col("id").isin(selected_ids))
    )
    expected = [
        row
        for row in collect_records(build_actions(catalogue, entity))
        if row["_id"] in selected_ids
    ]
    assert_same_rows(build_actions(restricted, entity), expected)
