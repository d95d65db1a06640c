"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last return documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from demandlab.llm.dedup.near_texts import drop_near_duplicates
from demandlab.llm.dedup.repeats import remove_repeats
from demandlab.llm.jobs import BYTE_VOCABULARY, SEQUENCE_TOKENS, read_corpus_table
from demandlab.llm.quality.classifier import fit_quality_model, quality_score
from demandlab.llm.scratch import materialize_table
from demandlab.llm.tokens.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)

END_ID = 0


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop documents scoring below 0.5.

    Null and empty texts are scored like any other. If there are no usable labels, all rows are kept.
    """
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(spark, model) >= 0.5)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Null ids are dropped, and duplicate ids count once.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of 200 bytes or more, and update ``n_chars``.

    Documents left empty are dropped; texts that were already null or empty are kept.
    """
    n_chars = coalesce(length("text"), col("n_chars")).cast("bigint")
    return remove_repeats(docs).withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences; an empty text adds only its end token."""
    pieces = tokenize_and_split(docs, BYTE_VOCABULARY, SEQUENCE_TOKENS, END_ID)
    return assemble_sequences(pack_pieces(pieces, SEQUENCE_TOKENS))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
