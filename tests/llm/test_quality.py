"""Tests for quality model accuracy and calibration on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from demandlab.llm import jobs
from demandlab.llm.quality import classifier
from demandlab.llm.quality.classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from demandlab.llm.quality.network import fit_network, fit_temperature
from demandlab.llm.quality.word_vectors import fit_word_vectors, build_word_hasher
from demandlab.session import create_local_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import as_tuples, read_pandas, to_pandas


def make_labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


def test_word_vectors_capture_context_similarity_regardless_of_partitioning(spark):
    texts = [
        "a small cat sleeps here",
        "a small dog sleeps here",
        "we sell cheap pills now",
    ] * 20
    vectors, repartitioned = (
        fit_word_vectors(documents(spark, texts).repartition(n)) for n in (1, 5)
    )
    cat, dog, cheap = vectors[
        build_word_hasher().encode(pa.array(["cat dog cheap"])).values
    ]
    assert np.array_equal(vectors, repartitioned) and cat @ dog > cat @ cheap + 0.2


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = points[:, 0] * points[:, 1] > 0
    network = fit_network(points[:2000], labels[:2000], seed=1)
    assert np.mean((network.probabilities(points[2000:]) >= 0.5) == labels[2000:]) > 0.9


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_edge_case_rows_are_scored_by_text_only(spark, monkeypatch):
    n_examples = []

    def fit_network_spy(features, *args):
        n_examples.append(len(features))
        return fit_network(features, *args)

    monkeypatch.setattr(classifier, "fit_network", fit_network_spy)
    texts = [
        generate_prose(n, 80) if n % 2 else generate_prose(n, 80).replace(" ", "$$$ ")
        for n in range(60)
    ]
    labels_df = make_labels(
        spark, [(n, n % 2) for n in range(60)] * 2 + [(None, 1), (0, None), (2, 7)]
    )
    model = fit_quality_model(
        make_documents_df(spark, list(enumerate(texts)) * 2), labels_df, max_examples=40
    )
    assert n_examples == [40]

    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 50_000)]),
        (None, texts[1]),
        *[(99, texts[1])] * 2,
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*rows, (100, texts[0])]), "score", "features"
    )
    scored = score_quality(docs_df, QualityModel.from_bytes(model.to_bytes())).collect()
    scores = {row.text: row.score for row in scored}
    assert len(scored) == len(rows) + 1 and all(
        0 <= r.score == scores[r.text] <= 1 for r in scored
    )
    assert (
        scores[None] == scores[""] == scores[" "]
        and scores[texts[0]] < 0.5 < scores[texts[1]]
    )


def test_model_trained_on_empty_input_rejects_no_documents(spark):
    model = fit_quality_model(documents(spark, []), make_labels(spark, []))
    assert as_tuples(score_quality(documents(spark, ["a"]), model)) == [
        (0, "a", 0.5, 1)
    ]
    assert score_quality(documents(spark, []), model).collect() == []


def test_quality_scores_job_is_accurate_on_held_out_labels(spark, medium_dir):
    scores = to_pandas(jobs.quality_scores(spark, medium_dir))
    assert sorted(scores.doc_id) == sorted(read_pandas(medium_dir, "documents").doc_id)
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(read_pandas(medium_dir, "labels"))
    assert np.mean(held_out.predicted == held_out.quality) >= 0.97
    assert np.mean(np.square(held_out.score - held_out.quality)) <= 0.03
