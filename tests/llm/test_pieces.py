"""Tests that chunked SentencePiece encoding and decoding match the reference library."""

import itertools
import random
import struct

import numpy as np
from sentencepiece import SentencePieceProcessor

from demandlab.llm import jobs
from demandlab.llm.jobs import PIECE_MODEL
from demandlab.llm.tokens import pieces
from demandlab.llm.tokens.encoder import read_vocabulary
from demandlab.llm.tokens.lattice import max_plus
from demandlab.llm.tokens.pieces import decode_pieces, encode_pieces
from demandlab.session import create_local_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_text,
    generate_prose,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, read_records


def load_reference_tokenizer(model_file=PIECE_MODEL):
    return SentencePieceProcessor(model_proto=read_vocabulary(model_file))


def assert_matches_unchunked_encoding(spark, texts, model_file, chunk_chars):
    tokenizer = load_reference_tokenizer(model_file)
    inputs = [text or "" for text in texts]
    encoded = enumerate(tokenizer.encode(inputs))
    expected = [
        (i, ids, (tokenizer.decode(ids) or "") == inputs[i]) for i, ids in encoded
    ]
    assert_same_rows(
        encode_pieces(documents(spark, texts), model_file, chunk_chars), expected
    )


def serialize_pieces(entries):
    """Serialize (text, score, type) entries in the SentencePiece model protobuf format."""
    messages = [
        b"\x0a%c%b\x15%b\x18%c"
        % (len(text), text, struct.pack("<f", score), piece_type)
        for text, score, piece_type in entries
    ]
    return b"".join(b"\x0a%c%b" % (len(message), message) for message in messages)


def build_unigram_model(scores):
    """Build a serialized unigram model from ``<unk>`` and the given piece scores."""
    normal_pieces = ((text.encode(), score, 1) for text, score in scores.items())
    return serialize_pieces([(b"<unk>", 0.0, 2), *normal_pieces])


def test_max_plus_is_associative():
    rng = np.random.default_rng(0)
    a, b, c = (
        rng.choice([-np.inf, 1, 2, 5], shape) for shape in ((2, 3), (3, 4), (4, 2))
    )
    assert np.array_equal(max_plus(max_plus(a, b), c), max_plus(a, max_plus(b, c)))


def test_multilevel_merges_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(pieces, "FAN_IN", 5)
    unspaced = "".join(generate_prose(2, 200).split())
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 400),
        unspaced,
        "=" * 333,
        *(generate_fuzz_text(seed, 150) for seed in range(100)),
    ]
    assert_matches_unchunked_encoding(spark, texts, PIECE_MODEL, 37)


def test_overlapping_user_defined_symbols_are_not_split(spark, tmp_path):
    # Synthetic symbols, some of which overlap themselves or each other.
    symbols = ["<|start_of_a_long_turn|>", "\n\n", "\n\n\n", "abab", "babb", "e▁th"]
    extra_pieces = serialize_pieces((symbol.encode(), 0.0, 4) for symbol in symbols)
    (path := tmp_path / "symbols.model").write_bytes(
        read_vocabulary(PIECE_MODEL) + extra_pieces
    )
    fragments = [
        symbols[0],
        symbols[0][:-1],
        "\n",
        "\n\n",
        "ab",
        "b",
        " the",
        "other",
        "🙂",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=80)) for seed in range(100)
    ]
    assert_matches_unchunked_encoding(
        spark, [*texts, "\n" * 200, "ab" * 151], str(path), 50
    )


def test_unigram_segmentation_accounts_for_distant_chunks(spark, tmp_path):
    scores = {
        "▁": -1.0,
        "a": -9.0,
        "b": -7.0,
        "c": -9.0,
        "ab": -1.0,
        "ba": -1.03125,
        "bc": -0.25,
    }
    scores |= {"▁a": -3.0, "d": -0.5}
    (path := tmp_path / "unigram.model").write_bytes(build_unigram_model(scores))
    cases = itertools.product(["c", "d", " ab  ab", "xyz" * 9 + "ab"], range(20, 26))
    assert_matches_unchunked_encoding(
        spark, ["ab" * n + suffix for suffix, n in cases], str(path), 7
    )


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = random.Random(0)
    tokenizer = load_reference_tokenizer()
    id_lists = [tokenizer.encode(text or "") for text in EDGE_CASE_TEXTS]
    id_lists += [
        rng.choices(range(limit), k=n % 9)
        for limit in (300, 32_000)
        for n in range(500)
    ]
    encoded_df = create_local_df(
        spark, [[None], *([ids] for ids in id_lists)], "ids array<int>"
    )
    actual = {
        str(row.ids): row.text
        for row in decode_pieces(encoded_df, PIECE_MODEL).collect()
    }
    assert actual == {"None": ""} | {
        str(ids): tokenizer.decode(ids) or "" for ids in id_lists
    }


def test_preserves_all_rows_and_passthrough_columns(spark):
    text = generate_prose(3, 40_000)
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [(1, text), (1, text), (None, text)]),
        "row",
        "ids",
        "chunk",
    )
    expected = [
        (doc_id, "own", "own", load_reference_tokenizer().encode(text), True)
        for doc_id in (1, 1, None)
    ]
    assert_same_rows(encode_pieces(docs_df, PIECE_MODEL), expected)


def test_empty_input_returns_no_rows(spark):
    encoded_df = encode_pieces(documents(spark, []), PIECE_MODEL)
    assert decode_pieces(encoded_df, PIECE_MODEL).collect() == []


def test_sentence_pieces_job_round_trips_sample_data(spark, small_dir):
    docs = read_records(small_dir, "documents")
    encoded = load_reference_tokenizer().encode([doc["text"] for doc in docs])
    expected = [(doc["doc_id"], len(ids), ids, True) for doc, ids in zip(docs, encoded)]
    assert_same_rows(jobs.sentence_pieces(spark, small_dir), expected)
