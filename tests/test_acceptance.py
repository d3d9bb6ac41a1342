import copy

import pytest
from pyspark.sql.functions import lit, replace

from cinefold.folders import materialize
from cinefold.model import FILM
from cinefold.operators.validate import is_valid
from cinefold.plans.acceptance import acceptance_report, index_acceptance_checks
from cinefold.plans.documents import build_actions
from cinefold.sinks.mappings import MAPPINGS
from cinefold.sources.catalogue import read_catalogue


def test_freshly_loaded_index_passes_all_checks(strained, awkward):
    checks = index_acceptance_checks(strained, awkward).collect()
    assert len(checks) == 14
    assert all(
        check.passed and check.checked > 0 and check.failed == 0 for check in checks
    )


# String replacements that simulate corruption of the stored JSON.
@pytest.mark.parametrize(
    ("edits", "failing"),
    [
        (
            {
                '"name":"Doe, Jr."': '"name":"Doe"',
                "Alpha": "Beta",
                '"id":"f4"': '"id":"f5","new":1',
            },
            {
                "nested_writer": "p3 Doe",
                "title_word": "alpha",
                "id_field_is_the_key": "f4",
                "has_exactly_the_mapped_fields": "f4",
            },
        ),
        (
            {
                '["Comedy","Drama"]': '[null,"Drama"]',
                '"director":"Яна Ким"': '"director":null',
            },
            {
                "fields_have_the_mapped_types": "f1",
                "genre_filter": "Comedy",
                "director_name": "Яна Ким",
            },
        ),
    ],
)
def test_corrupted_documents_fail_expected_checks(spark, small, edits, failing):
    catalogue = read_catalogue(spark, small)
    documents = build_actions(catalogue, FILM).where(is_valid())
    for old, new in edits.items():
        documents = documents.withColumn(
            "_source", replace("_source", lit(old), lit(new))
        )
    report = acceptance_report(materialize(documents), catalogue).collect()
    assert {
        check.check_name: check.example for check in report if not check.passed
    } == failing


def test_nested_query_check_fails_when_field_is_mapped_as_object(spark, small):
    catalogue = read_catalogue(spark, small)
    mapping = copy.deepcopy(MAPPINGS["movies"])
    mapping["properties"]["actors"]["type"] = "object"
    documents = materialize(build_actions(catalogue, FILM).where(is_valid()))
    report = acceptance_report(documents, catalogue, mapping).collect()
    assert [check.check_name for check in report if not check.passed] == [
        "nested_actor"
    ]
