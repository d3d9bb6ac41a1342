import math
import statistics
from collections import Counter, defaultdict

import pytest
from cinefold.plans.documents_sql import MOVIE_DOCUMENTS_SQL
from cinefold.plans.learning import HOLDOUT_ID_SUFFIXES, predict_ratings, suggest_genres
from tests.catalogues import generate_edge_case_tables, write_source
from tests.comparing import run_query


def held_out(film_id):
    return film_id is not None and film_id.endswith(HOLDOUT_ID_SUFFIXES)


def get_linked_ids_by_film(source, table):
    """Map each film ID to its linked IDs in ``table``, ignoring orphaned links."""
    sql = f"FROM {table}_film_work JOIN {table} ON id = {table}_id"
    ids_by_film = defaultdict(set)
    for link in run_query(
        source, f"{sql} WHERE film_work_id IN (SELECT id FROM film_work)"
    ):
        ids_by_film[link["film_work_id"]].add(link["id"])
    return ids_by_film


def get_film_ratings(source):
    rated_films = run_query(source, "FROM film_work WHERE rating BETWEEN 0 AND 10")
    return {film["id"]: film["rating"] for film in rated_films}


def assert_covers_unlabelled_and_held_out(predictions, source, labels):
    films = [film["id"] for film in run_query(source, "FROM film_work")]
    expected = [
        (film, film in labels) for film in films if film not in labels or held_out(film)
    ]
    assert sorted((row.id, row.held_out) for row in predictions) == sorted(expected)


def test_suggested_genres_beat_most_frequent_genre_baseline(spark, supplied):
    genres = get_linked_ids_by_film(supplied, "genre")
    rows = suggest_genres(spark, supplied).collect()
    assert_covers_unlabelled_and_held_out(rows, supplied, genres)
    train_counts = Counter(
        genre for film in genres if not held_out(film) for genre in genres[film]
    )
    assert {row.genre_id for row in rows} <= train_counts.keys()

    holdout_rows = [row for row in rows if row.held_out]
    top_genre = max(train_counts, key=train_counts.get)
    hit_rate = statistics.fmean(row.genre_id in genres[row.id] for row in holdout_rows)
    baseline = statistics.fmean(top_genre in genres[row.id] for row in holdout_rows)
    assert hit_rate > baseline + 0.4


def test_predicted_ratings_beat_mean_rating_baseline(spark, supplied):
    ratings = get_film_ratings(supplied)
    rows = predict_ratings(spark, supplied).collect()
    assert_covers_unlabelled_and_held_out(rows, supplied, ratings)
    assert all(0 <= row.predicted_rating <= 10 for row in rows)

    holdout_rows = [row for row in rows if row.held_out]
    actual = [ratings[row.id] for row in holdout_rows]
    train_mean = statistics.fmean(
        rating for film, rating in ratings.items() if not held_out(film)
    )
    error = math.dist(actual, [row.predicted_rating for row in holdout_rows])
    assert error < 0.87 * math.dist(actual, [train_mean] * len(holdout_rows))


def test_holdout_labels_do_not_leak_into_training(strained, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    source = write_source(tmp_path / "as_made", tables)
    genres = get_linked_ids_by_film(source, "genre")
    ratings = get_film_ratings(source)
    modified_tags = tables["genre_film_work"] + [
        (film, "g5") for film in genres if held_out(film)
    ]
    modified_films = [
        (
            film,
            title,
            description,
            10 - rating if held_out(film) and film in ratings else rating,
            updated_at,
        )
        for film, title, description, rating, updated_at in tables["film_work"]
    ]
    for job, labels, overrides in (
        (suggest_genres, genres, {"genre_film_work": modified_tags}),
        (predict_ratings, ratings, {"film_work": modified_films}),
    ):
        relabelled = write_source(tmp_path / job.__name__, {**tables, **overrides})
        before, after = (job(strained, path).collect() for path in (source, relabelled))
        assert_covers_unlabelled_and_held_out(before, source, labels)
        assert {row.id: row[2] for row in after} == pytest.approx(
            {row.id: row[2] for row in before}
        )


@pytest.mark.parametrize(
    ("label", "genre", "rating"), [("f0", None, None), ("f9", "g", 7.0)]
)
def test_models_handle_zero_or_one_training_example(
    spark, tmp_path, label, genre, rating
):
    tables = {
        "film_work": [
            (label, None, None, 7.0, None),
            ("blank", None, None, None, None),
        ],
        "genre": [("g", None, None, None)],
        "genre_film_work": [(label, "g")],
    }
    source = write_source(tmp_path, tables)
    assert {row.genre_id for row in suggest_genres(spark, source).collect()} == {genre}
    assert {
        row.predicted_rating for row in predict_ratings(spark, source).collect()
    } == {rating}
