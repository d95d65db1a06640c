"""Tests that repeated passage detection matches a brute-force sliding-window search."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from demandlab.llm import jobs, scratch
from demandlab.llm.dedup import anchors, repeats
from demandlab.llm.dedup.repeats import mark_repeated_spans, remove_repeats
from demandlab.llm.dedup.suffixes import longest_previous_factors, sort_suffixes
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan, read_records


def find_repeats_brute_force(docs, width, keep_first):
    docs = [(doc_id, (text or "").encode()) for doc_id, text in sorted(docs)]
    windows = [
        [text[i : i + width] for i in range(len(text) - width + 1)] for _, text in docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    for (doc_id, text), doc_windows in zip(docs, windows):
        is_repeated = np.zeros(len(text), bool)
        for i, window in enumerate(doc_windows):
            if window in seen or (counts[window] > 1 and not keep_first):
                is_repeated[i : i + width] = True
            seen.add(window)
        bounds = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in bounds.tolist()]
        yield doc_id, spans, np.frombuffer(text, np.uint8)[~is_repeated].tobytes()


def assert_matches_brute_force(spark, texts, width, keep_first):
    marked_df = mark_repeated_spans(documents(spark, texts), width, keep_first).drop(
        "text"
    )
    assert_same_rows(
        marked_df, find_repeats_brute_force(enumerate(texts), width, keep_first)
    )


def test_longest_previous_factors_match_brute_force():
    for seed in range(30):
        text, depth = (
            bytes(random.Random(seed).choices(b"ab\x00\xff"[: 1 + seed % 4], k=80)),
            9,
        )
        windows = [text[i : i + depth] for i in range(len(text) - depth + 1)]
        expected = [
            max(
                (len(os.path.commonprefix([window, prev])) for prev in windows[:i]),
                default=0,
            )
            for i, window in enumerate(windows)
        ]
        suffix_array = sort_suffixes(
            np.frombuffer(text, np.uint8), np.arange(len(windows)), depth
        )
        assert longest_previous_factors(*suffix_array).tolist() == expected


@pytest.mark.parametrize("keep_first", [True, False])
def test_detects_shared_passages_duplicates_and_periodic_text(spark, keep_first):
    passage = generate_prose(0, 60)
    block = "".join(random.Random(1).choices("abcdefgh", k=200))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_prose(seed, 50)} {passage} {generate_prose(100 + seed, seed)}"
            for seed in range(1, 12)
        ),
        *[generate_prose(20, 300)] * 3,
        *(f"<{block}>", f"[{block}]", f"({block[1:]})", block[:100], block[100:]),
        *(
            "word " * 700,
            generate_prose(21, 40) * 5,
            generate_prose(22, 12_000) + generate_prose(22, 9_000),
        ),
    ]
    assert_matches_brute_force(spark, texts, 200, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_skewed_anchors_are_split_without_losing_matches(
    spark, monkeypatch, keep_first
):
    monkeypatch.setattr(repeats, "SORT_BYTES", 24 * 3)
    monkeypatch.setattr(anchors, "_BLOCK_WINDOWS", 150)
    rng = random.Random(2)
    phrases = ["".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(12)]
    texts = ["".join(rng.choices(phrases, k=rng.randint(0, 20))) for _ in range(120)]
    assert_matches_brute_force(spark, [*texts, "a" * 90], 24, keep_first)


def test_remove_repeats_preserves_valid_utf8_and_input_columns(spark):
    # The two accented letters share their first UTF-8 byte, so the repeat ends mid-character.
    rows = [
        (1, "0123456789é"),
        (2, "x0123456789èy"),
        (3, " 0123456789"),
        (4, None),
        (5, ""),
    ]
    docs_df = make_documents_df(spark, [*rows, rows[0], (None, "0123456789")])
    docs_df = add_conflicting_columns(
        docs_df, "doc", "kept", "removed", "start", "row", "a.b"
    )
    result_df = remove_repeats(docs_df, 10)
    assert result_df.columns == docs_df.columns
    expected = [rows[0], (2, "xy"), (4, None), (5, "")]
    assert_same_rows(result_df, [(*row, *["own"] * 6) for row in expected])


def test_empty_input_returns_no_rows(spark):
    marked_df = mark_repeated_spans(
        add_conflicting_columns(documents(spark, []), "kept")
    )
    assert (
        marked_df.columns == ["doc_id", "text", "removed", "kept"]
        and marked_df.collect() == []
    )


def test_repeated_passages_job_removes_all_occurrences(spark, small_dir):
    docs = {doc["doc_id"]: doc["text"] for doc in read_records(small_dir, "documents")}
    expected = []
    for doc_id, spans, retained in find_repeats_brute_force(
        docs.items(), 200, keep_first=False
    ):
        n_bytes = len(docs[doc_id].encode())
        digest = hashlib.sha256(retained).hexdigest()
        expected.append((doc_id, n_bytes, n_bytes - len(retained), len(spans), digest))
    assert_same_rows(jobs.repeated_passages(spark, small_dir), expected)


def test_corpus_sized_tables_are_not_broadcast(spark, monkeypatch):
    plans, original_write = [], scratch._write

    def write_spy(df, path):
        plans.append(get_final_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_write", write_spy)
    docs_df = spark.range(3).selectExpr(
        "id doc_id", "concat(id, sha2('made up', 512)) text"
    )
    marked_df = mark_repeated_spans(docs_df, min_bytes=50)
    assert sorted(len(row.kept) for row in marked_df.collect()) == [1, 1, 129]
    assert not any(
        "BroadcastHashJoin" in plan for plan in [*plans, get_final_plan(marked_df)]
    )
