"""The toxic texts in this module are synthetic test data."""

import random
import zlib

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from cinefold.llm.queries import toxicity_scores
from cinefold.llm.toxicity import ToxicityModel, drop_toxic
from cinefold.llm.toxicity_features import FEATURES, Lexicon, toxicity_features
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    bag,
    create_df,
    get_executed_plan,
    random_words,
    read_supplied_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
SLURS = ["grobnak", "zilfy", "wumpus"]


def make_text(seed, toxic):
    rng = random.Random(seed)
    words = random_words(rng, rng.randrange(20, 200), vocabulary=800)
    words += rng.choices(SLURS, k=toxic * (2 + len(words) // 40))
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    docs = [(i, make_text(i, i % 5 == 0)) for i in range(400)]
    labels = [(i, int(i % 5 == 0)) for i in range(400)]
    edge_case_docs = [(None, "no id"), (900, None), docs[0]]
    edge_case_labels = [(None, 1), (900, 0), (901, 1), (1, None), (0, 0)]
    return ToxicityModel.fit(
        with_conflicting_columns(
            create_df(spark, docs + edge_case_docs), "label", "toxic"
        ),
        with_conflicting_columns(
            create_df(spark, labels + edge_case_labels, LABELS_SCHEMA), "text", "label"
        ),
    )


def features(spark, lexicon, *texts, label=None):
    docs = create_df(spark, enumerate(texts)).coalesce(1).sortWithinPartitions("doc_id")
    feature_rows = docs.select(toxicity_features("text", lexicon, label)).collect()
    return [dict(zip(FEATURES, values, strict=True)) for (values,) in feature_rows]


def test_features_match_hand_computed_values(spark, model):
    toxic, insult_only, _, null_text = features(
        spark, model.lexicon, "You stup1d FOOL, “idiot” zilfy!?", "moron", "you", None
    )
    assert toxic["insult_density"] == 3 / 5 and toxic["learned_0.8_density"] == 1 / 5
    assert (toxic["abuse_density"], toxic["abuse_variety"], toxic["abuse_peak"]) == (
        4 / 5,
        4,
        4,
    )
    assert (toxic["second_person_density"], toxic["second_person_proximity"]) == (
        1 / 5,
        1,
    )
    assert (toxic["capital_rate"], toxic["punctuation_rate"]) == (5 / 36, 2 / 36)
    assert toxic["shouting_density"] == toxic["obfuscation_density"] == 1 / 5
    assert insult_only["second_person_proximity"] == 0 and not any(null_text.values())


def test_training_features_use_leave_one_out_word_scores(spark):
    rows = [("rare one", 1), ("rare two", 1), *((f"one two {i}", 0) for i in range(18))]
    lexicon = Lexicon.learn(
        create_df(spark, rows, "text string, label int"), max_words=10
    )
    assert lexicon.words == pa.array(["rare"])
    assert features(spark, lexicon, "rare one")[0]["learned_0.3_density"] == 0.5
    assert (
        features(spark, lexicon, "rare one", label=lit(1))[0]["learned_0.3_density"]
        == 0
    )


def test_drop_toxic_filters_unseen_texts_using_learned_words(spark, model):
    conflicting_columns = ("toxicity", "features", "row", "whole", "vote")
    clean = [(None, make_text(seed, False)) for seed in range(1000, 1100)] + [
        *enumerate(EDGE_CASE_TEXTS)
    ]
    toxic = [(7, make_text(seed, True)) for seed in range(2000, 2100)]
    long_toxic_doc = (8, " ".join(text for _, text in 20 * toxic))
    docs = with_conflicting_columns(
        create_df(spark, [*clean, *clean[:3], *toxic, long_toxic_doc]),
        *conflicting_columns,
    )
    filtered_df = drop_toxic(docs, model)
    assert get_executed_plan(filtered_df).count("EvalPython") == 1
    assert filtered_df.columns == docs.columns
    assert bag(filtered_df) == bag(
        row + conflicting_columns for row in [*clean, *clean[:3]]
    )


def test_scores_are_probabilities_that_depend_only_on_text(spark, model):
    scored = model.score(
        with_conflicting_columns(
            create_df(spark, enumerate(2 * EDGE_CASE_TEXTS)), "toxicity"
        )
    ).collect()
    assert all(0 <= row.toxicity <= 1 for row in scored)
    assert (
        len({(row.text or "", row.toxicity) for row in scored})
        == len(EDGE_CASE_TEXTS) - 1
    )
    assert model.score(create_df(spark, [])).collect() == []


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, work):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(seed, seed % 2) for seed in range(3000, 3040)),
    ]
    docs = create_df(spark, enumerate(texts))
    model.save(spark, work)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        model.save(spark, work)
    assert bag(ToxicityModel.load(spark, work).score(docs)) == bag(model.score(docs))


def test_model_fit_without_labels_predicts_non_toxic(spark):
    docs = create_df(spark, [(1, "you idiot"), (2, None)])
    untrained_model = ToxicityModel.fit(docs, create_df(spark, [], LABELS_SCHEMA))
    assert all(row.toxicity < 0.05 for row in untrained_model.score(docs).collect())


def test_held_out_accuracy_without_label_leakage(spark, supplied, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    larger_source = f"{supplied}/../sf0.1"
    true_labels = dict(read_supplied_rows(larger_source, "labels", "doc_id", "toxic"))
    flipped_labels = [
        (doc_id, toxic ^ is_held_out(doc_id)) for doc_id, toxic in true_labels.items()
    ]
    create_df(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{larger_source}/documents.parquet")

    rows = toxicity_scores(spark, larger_source).collect()
    assert bag(toxicity_scores(spark, str(tmp_path))) == bag(rows)
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    confusion_matrix = bag(
        (true_labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in true_labels
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
