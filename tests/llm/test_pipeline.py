"""End-to-end tests that each pipeline stage's output propagates to the packed sequences."""

import numpy as np
from pyspark.sql.functions import length

import corpus_pipeline
from demandlab.llm.jobs import BYTE_VOCABULARY
from demandlab.llm.scratch import materialize_table
from demandlab.session import create_local_df
from tests.llm.texts import (
    documents,
    reference_token_ids,
    generate_prose,
    add_conflicting_columns,
)


def write_corpus(spark, data_dir, texts, labels):
    docs_df = documents(spark, texts).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    add_conflicting_columns(docs_df, "score", "kept", "piece").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_filters_deduplicates_and_packs_documents(spark, tmp_path):
    passage = generate_prose(1000, 60)
    clean = [generate_prose(seed, 100 + 10 * seed) for seed in range(40)]
    with_passage = [
        f"{generate_prose(seed, 150)} <{passage}> {generate_prose(seed + 1, 150)}"
        for seed in (200, 300)
    ]
    duplicates = [clean[5], f"{clean[6]} and more"]
    low_quality = [
        generate_prose(seed, 200).replace(" ", "$$$ ") for seed in range(50, 70)
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in (*range(30), *range(44, 60))]
    data_dir = write_corpus(
        spark, tmp_path, [*clean, *with_passage, *duplicates, *low_quality], labels
    )

    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_table(stage(spark, results[-1], data_dir)))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    filtered, deduped, trimmed = (
        {r.doc_id: r for r in df.collect()} for df in results[1:-1]
    )
    assert sorted(filtered) == list(range(44)) and sorted(deduped) == sorted(
        trimmed
    ) == list(range(42))
    assert all(trimmed[doc_id] == filtered[doc_id] for doc_id in range(41))
    assert (
        passage[20:80] not in trimmed[41].text
        and trimmed[41].n_chars == len(trimmed[41].text) > 1500
    )

    packed = np.frombuffer(b"".join(row.ids for row in results[-1].collect()), "<u4")
    encoded = reference_token_ids(
        BYTE_VOCABULARY, [row.text for row in trimmed.values()]
    )
    assert sorted(packed) == sorted(token for ids in encoded for token in [*ids, 0])


def test_unlabeled_null_and_empty_texts_yield_single_eos_token(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [None, ""], [])
    (sequence,) = corpus_pipeline.run(spark, data_dir).collect()
    assert (sequence.doc_ids, sequence.ids) == ([0], bytes(4))


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
