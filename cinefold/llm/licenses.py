"""Detect license texts and notices by matching templates with optional and variable parts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from cinefold.llm.license_templates import TEMPLATES, Template
from cinefold.llm.tasks import to_list_array, to_struct_array, make_text_udf
from cinefold.llm.template_automaton import TemplateAutomaton
from cinefold.llm.words import ALPHANUMERIC, Words

_MATCH_TYPE = pa.struct(
    {"label": pa.string(), "kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add ``n_words``, ``licenses`` and ``license_share`` to ``docs`` in one pass with no shuffle.

    ``licenses`` lists every match of a template's required wording in order, with its ``label``,
    ``kind`` and word offsets ``start`` and ``end`` (exclusive). If matches of the same template
    overlap, only the first is kept. ``license_share`` is the fraction of words covered by a match.
    A word is a run of letters, digits and non-ASCII characters, with A-Z lowercased.

    Null or empty texts have no words, no matches and a share of 0. Long texts are not truncated.
    Results depend only on each row's text, so null ids, duplicate rows and empty input need no
    special handling. Other columns pass through, unless they share a name with an output column.
    """
    automaton = TemplateAutomaton([template.markup for template in templates])
    matches_type = from_arrow_type(pa.list_(_MATCH_TYPE)).simpleString()
    result = make_text_udf(
        partial(_scan, automaton=automaton, templates=templates),
        f"n_words bigint, licenses {matches_type}, license_share double",
    )("text")
    return docs.withColumns(
        {name: result[name] for name in ("n_words", "licenses", "license_share")}
    )


def _scan(
    texts: pa.Array, automaton: TemplateAutomaton, templates: Sequence[Template]
) -> pa.Array:
    words = Words.of(texts, ALPHANUMERIC)
    vocabulary = pa.array([f"{word} " for word in automaton.vocabulary], pa.string())
    token_ids = (
        pc.index_in(words.spaced(), vocabulary).fill_null(len(vocabulary)).to_numpy()
    )

    matches, rows = [], []
    covered_counts = np.zeros(len(texts))
    covered_end = 0
    starts = automaton.possible_starts(token_ids)
    row_offsets = np.searchsorted(starts, words.bounds)
    for row in np.flatnonzero(np.diff(row_offsets)):
        doc_start, doc_end = words.bounds[row : row + 2]
        candidate_starts = starts[row_offsets[row] : row_offsets[row + 1]].tolist()
        for template_index, start, end in automaton.matches(
            token_ids, candidate_starts, doc_end
        ):
            label, kind, _ = templates[template_index]
            matches.append((label, kind, start - doc_start, end - doc_start))
            rows.append(row)
            covered_counts[row] += max(0, end - max(start, covered_end))
            covered_end = max(covered_end, end)
    return to_struct_array(
        n_words=words.counts,
        licenses=to_list_array(
            pa.array(matches, _MATCH_TYPE), np.array(rows), len(texts)
        ),
        license_share=covered_counts / np.maximum(words.counts, 1),
    )
