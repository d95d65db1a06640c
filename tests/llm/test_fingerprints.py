"""Tests for Merkle tree fingerprints, similarity and paragraph diffs."""

import hashlib

from pyspark.sql.functions import col

from demandlab.llm import jobs
from demandlab.llm.fingerprints import merkle_similarity, diff_paragraphs, merkle_tree
from demandlab.session import create_local_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import as_tuples, assert_same_rows, get_final_plan, read_records


def digest(*parts):
    return hashlib.sha256(":".join(parts).encode()).hexdigest()


def root_of(text):
    sections = [[]]
    for line in (text or "").split("\n"):
        sections[-1].append(digest("paragraph", line))
        if not line or sections[-1][-1][0] in "01":
            sections.append([])
    return digest(
        "text", *(digest("section", *section) for section in sections if section)
    )


def test_root_hashes_match_reference_without_python_udfs(spark):
    many_lines = "\n".join(map(str, range(60_000)))
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\nb",
        generate_prose(1, 2000),
        many_lines,
    ]
    roots = documents(spark, texts).select("doc_id", merkle_tree()["root"])
    assert_same_rows(roots, enumerate(map(root_of, texts)))
    assert len(set(map(root_of, texts))) == len({text or "" for text in texts})
    assert "Python" not in get_final_plan(roots)


def test_inserting_paragraph_preserves_other_section_hashes(spark):
    lines = generate_prose(2, 4000).split("\n")
    docs = documents(
        spark, ["\n".join(lines), "\n".join([*lines[:9], "new", *lines[9:]])]
    )
    old_hashes, new_hashes = (
        set(row[0]) for row in docs.select(merkle_tree()["sections"]["hash"]).collect()
    )
    assert len(old_hashes) > 20 and len(old_hashes ^ new_hashes) <= 3


def test_similarity_measures_paragraph_overlap(spark):
    cases = [
        ("a\nbbb", "a\nccc", 0.2),
        ("a", "b", 0.0),
        (None, "", 1.0),
        ("a\na\nb", "a", 0.5),
    ]
    pairs = create_local_df(spark, cases, "left string, right string, expected double")
    actual = pairs.withColumn(
        "expected", merkle_similarity(merkle_tree("left"), merkle_tree("right"))
    )
    assert_same_rows(actual, cases)


def test_diff_reports_line_numbers_of_edits(spark):
    lines = [f"line {number}" for number in range(300)]
    edited_lines = [*lines[:10], "inserted", *lines[10:200], "replaced", *lines[201:]]
    before = [
        (1, "\n".join(lines)),
        (2, "same"),
        (2, "same"),
        (3, "a\nb"),
        (4, "x"),
        (5, None),
    ]
    after = [
        (1, "\n".join(edited_lines)),
        (2, "same"),
        (3, "b\na"),
        (4, "x\nx"),
        (5, ""),
        (6, "new"),
    ]
    versions = (
        make_documents_df(spark, [*rows, (None, str(rows))]) for rows in (before, after)
    )
    edits = diff_paragraphs(
        *(add_conflicting_columns(docs, "added", "line") for docs in versions)
    )
    expected = [
        (1, "added", 10),
        (1, "removed", 200),
        (1, "added", 201),
        (3, "reordered", None),
    ]
    assert_same_rows(
        edits.drop("section"), [*expected, (4, "added", 1), (6, "added", 0)]
    )
    assert as_tuples(edits.where(col("doc_id") == 6).select("section")) == [(0,)]


def test_empty_input_returns_no_edits(spark):
    assert diff_paragraphs(documents(spark, []), documents(spark, [])).collect() == []


def test_job_matches_reference_on_sample_data(spark, small_dir):
    expected = [
        (doc["doc_id"], root_of(doc["text"]))
        for doc in read_records(small_dir, "documents")
    ]
    trees = jobs.document_fingerprints(spark, small_dir)
    assert_same_rows(trees.select("doc_id", "tree.root"), expected)
