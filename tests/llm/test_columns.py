"""Tests that operators preserve passthrough columns without requiring any."""

from functools import partial

import pytest
from pyspark.sql.functions import create_map, lit

from demandlab.llm.corpus import deduplicate_by_id
from demandlab.llm.dedup.near_texts import drop_near_duplicates
from demandlab.llm.dedup.repeats import remove_repeats
from demandlab.llm.jobs import PIECE_MODEL, WORD_VOCABULARY
from demandlab.llm.tokens.counts import count_tokens
from demandlab.llm.tokens.pieces import encode_pieces
from demandlab.session import create_local_df
from tests.llm.texts import (
    documents,
    generate_prose,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import as_tuples

COUNT_TOKENS = partial(count_tokens, vocabulary=WORD_VOCABULARY, chunk_chars=600)
ENCODE_PIECES = partial(encode_pieces, model_file=PIECE_MODEL, chunk_chars=600)
TEXTS = [generate_prose(1, 10), generate_prose(2, 200)]
EDGE_CASE_COLUMN_NAMES = [
    "doc.text",
    "two words",
    "ROW",
    "order",
    "count",
    "doc",
    "chunk",
    "result",
    "own",
]


@pytest.mark.parametrize(
    "operator", [COUNT_TOKENS, ENCODE_PIECES, drop_near_duplicates, remove_repeats]
)
def test_preserves_edge_case_column_names_and_map_columns(spark, operator):
    docs = add_conflicting_columns(
        make_documents_df(spark, [*enumerate(TEXTS)] * 2), *EDGE_CASE_COLUMN_NAMES
    )
    rows = operator(docs.withColumn("tags", create_map(lit("id"), "doc_id"))).collect()
    assert {row.doc_id for row in rows} == {0, 1}
    assert all(row.tags == {"id": row.doc_id} for row in rows)
    assert {row[name] for row in rows for name in EDGE_CASE_COLUMN_NAMES} == {"own"}


@pytest.mark.parametrize("operator", [COUNT_TOKENS, ENCODE_PIECES])
def test_tokenizes_input_with_only_text_column(spark, operator):
    result = operator(documents(spark, TEXTS).select("text"))
    assert len(result.columns) == 2 and result.count() == len(TEXTS)


@pytest.mark.parametrize("sources", ["acb", "cba"])
def test_deduplicate_by_id_breaks_ties_on_remaining_columns(spark, sources):
    rows = [(1, "same", source) for source in sources] + [(1, None, "z")]
    docs = create_local_df(
        spark, rows, "doc_id bigint, text string, source string"
    ).coalesce(1)
    assert as_tuples(deduplicate_by_id(docs)) == [(1, "same", "c")]
