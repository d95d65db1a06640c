"""Tests that token IDs and counts match the reference tokenizer on unchunked text."""

import json

import pyarrow as pa
import pytest

from demandlab.llm import jobs, words
from demandlab.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from demandlab.llm.tokens import counts, encoder
from demandlab.llm.tokens.counts import count_tokens
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_text,
    reference_token_ids,
    generate_prose,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, read_records

PARAMETRIZE_VOCABULARIES = pytest.mark.parametrize(
    "vocabulary", [WORD_VOCABULARY, BYTE_VOCABULARY]
)


def expected_counts(vocabulary, texts):
    ids = reference_token_ids(vocabulary, texts)
    return [
        (i, len((text or "").encode()), len(ids[i])) for i, text in enumerate(texts)
    ]


@pytest.fixture
def overlaps_tried(monkeypatch):
    calls = []
    original_chunker = counts.overlapping_chunks

    def chunker_spy(texts, chunk_chars, overlap):
        calls.append((overlap, texts.count()))
        return original_chunker(texts, chunk_chars, overlap)

    monkeypatch.setattr(counts, "overlapping_chunks", chunker_spy)
    return calls


@PARAMETRIZE_VOCABULARIES
def test_encoding_with_word_cache_matches_reference(vocabulary, monkeypatch):
    monkeypatch.setattr(encoder, "CACHED_WORDS", 50)
    monkeypatch.setattr(words, "BATCH_BYTES", 257)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 500),
        *(generate_fuzz_text(seed, 40) for seed in range(2000)),
        None,
    ]
    actual = encoder.Encoder(encoder.read_vocabulary(vocabulary)).encode(
        pa.array(texts)
    )
    assert [ids.tolist() for ids in actual.each()] == reference_token_ids(
        vocabulary, texts
    )


@PARAMETRIZE_VOCABULARIES
def test_chunked_counts_match_unchunked_counts(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(2, 3000),
        *(generate_fuzz_text(seed, 400) for seed in range(150)),
    ]
    result_df = count_tokens(
        documents(spark, texts), vocabulary, chunk_chars=100, overlap=40
    )
    assert_same_rows(result_df, expected_counts(vocabulary, texts))


def test_only_misaligned_documents_are_retried_with_wider_overlap(
    spark, overlaps_tried
):
    texts = [
        generate_prose(3, 2000),
        generate_prose(4, 500) + " " + "ab" * 300 + " " + generate_prose(5, 500),
    ]
    result_df = count_tokens(
        documents(spark, texts), WORD_VOCABULARY, chunk_chars=400, overlap=64
    )
    assert_same_rows(result_df, expected_counts(WORD_VOCABULARY, texts))
    assert overlaps_tried == [(64, 2), (512, 1)]


@PARAMETRIZE_VOCABULARIES
def test_only_chunks_at_misaligned_boundary_are_reencoded(
    spark, vocabulary, monkeypatch
):
    encoded_chunks = []
    original_encode = counts._encode_chunks

    def encode_spy(chunks_df, shared_vocabulary):
        encoded_chunks.append(
            sorted(row.chunk for row in chunks_df.select("chunk").collect())
        )
        return original_encode(chunks_df, shared_vocabulary)

    monkeypatch.setattr(counts, "_encode_chunks", encode_spy)
    base_text = generate_prose(9, 5000)[:20_000]
    texts = [base_text[:7900] + "ab" * 100 + base_text[8100:]]
    result_df = count_tokens(
        documents(spark, texts), vocabulary, chunk_chars=4000, overlap=64
    )
    assert_same_rows(result_df, expected_counts(vocabulary, texts))
    assert encoded_chunks == [[0, 1, 2, 3, 4], [1, 2]]


def test_unrecognized_tokenizer_config_skips_word_splitting(spark, tmp_path):
    config = json.loads(encoder.read_vocabulary(BYTE_VOCABULARY))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    texts = [*EDGE_CASE_TEXTS[:8], generate_prose(6, 20), generate_prose(7, 400)]
    result_df = count_tokens(
        documents(spark, texts), str(path), chunk_chars=300, overlap=64
    )
    assert_same_rows(result_df, expected_counts(str(path), texts))


def test_preserves_all_rows_and_passthrough_columns(spark):
    text = generate_prose(8, 12_000)
    docs_df = make_documents_df(
        spark, [(1, text), (1, text), (None, text), (None, None)]
    )
    result_df = count_tokens(
        add_conflicting_columns(docs_df, "row", "others", "n_tokens"), WORD_VOCABULARY
    )
    assert result_df.columns == ["doc_id", "row", "others", "n_bytes", "n_tokens"]
    _, *sizes = expected_counts(WORD_VOCABULARY, [text])[0]
    long_doc_rows = [(doc_id, "own", "own", *sizes) for doc_id in (1, 1, None)]
    assert_same_rows(result_df, [*long_doc_rows, (None, "own", "own", 0, 0)])


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), WORD_VOCABULARY).collect() == []


def test_token_counts_job_flags_documents_exceeding_context_length(spark, medium_dir):
    docs = read_records(medium_dir, "documents")
    sizes = expected_counts(WORD_VOCABULARY, [doc["text"] for doc in docs])
    expected = [
        (docs[i]["doc_id"], n_bytes, n_tokens, n_tokens > 2048)
        for i, n_bytes, n_tokens in sizes
    ]
    assert_same_rows(jobs.token_counts(spark, medium_dir), expected)
