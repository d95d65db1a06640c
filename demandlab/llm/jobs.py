"""Jobs that run the corpus operators on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, size

from demandlab.llm.chat import render_speaker_perspectives
from demandlab.llm.corpus import text_or_empty
from demandlab.llm.dedup.near_texts import (
    SimilarityConfig,
    cluster_near_duplicate_texts,
)
from demandlab.llm.dedup.near_vectors import cluster_near_duplicate_vectors
from demandlab.llm.dedup.repeats import mark_repeated_spans
from demandlab.llm.fingerprints import merkle_tree
from demandlab.llm.quality.classifier import (
    MAX_EXAMPLES,
    fit_quality_model,
    score_quality,
)
from demandlab.llm.tokens.counts import count_tokens
from demandlab.llm.tokens.packing import tokenize_and_split, pack_pieces
from demandlab.llm.tokens.pieces import encode_pieces
from demandlab.llm.tokens.records import read_records, write_records
from demandlab.session import new_scratch_path
from demandlab.sources.tables import get_table_path

SEQUENCE_TOKENS = 2048
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``data_dir/<table>.parquet``."""
    return spark.read.parquet(get_table_path(data_dir, table))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary: str = WORD_VOCABULARY,
    max_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return count_tokens(docs, vocabulary).withColumn(
        "over_limit", col("n_tokens") > max_tokens
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, *, model_file: str = PIECE_MODEL
) -> DataFrame:
    """Encode each document with a SentencePiece model and check that the encoding round-trips."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encode_pieces(docs, model_file).select(
        "doc_id", n_tokens, "ids", "round_trip"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary: str = BYTE_VOCABULARY,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Return the sequence packing plan, with the placement and checksum of each document piece."""
    pieces = tokenize_and_split(
        read_corpus_table(spark, data_dir), vocabulary, capacity, end_id
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    vocabulary: str = WORD_VOCABULARY,
    end_id: int = 2,
) -> DataFrame:
    """Write token ids to record files, then read the records back with checksums instead of ids."""
    output_dir = output or new_scratch_path(spark, "records")
    write_records(read_corpus_table(spark, data_dir), output_dir, vocabulary, end_id)
    return (
        read_records(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    *,
    min_bytes: int = 200,
    keep_first: bool = False,
) -> DataFrame:
    """Count the duplicated bytes and spans in each document, and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return mark_repeated_spans(docs, min_bytes, keep_first).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Cluster near-duplicate documents and mark one to keep per cluster."""
    return cluster_near_duplicate_texts(read_corpus_table(spark, data_dir), similarity)


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.93
) -> DataFrame:
    """Cluster each label's embeddings by cosine similarity and mark one to keep per cluster."""
    return cluster_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle tree, to be stored and compared with later versions."""
    return read_corpus_table(spark, data_dir).select(
        "doc_id", merkle_tree().alias("tree")
    )


def chat_perspectives(
    spark: SparkSession, data_dir: str, *, speaker: str = "role"
) -> DataFrame:
    """Render each conversation once per participant, with a mask marking their messages."""
    return render_speaker_perspectives(
        read_corpus_table(spark, data_dir, "conversations"), speaker
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score each document's quality, holding out a third of the labels for model evaluation."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    model = fit_quality_model(docs, train_labels, max_examples)
    return score_quality(docs.withColumn("held_out", _is_held_out()), model).drop(
        "text"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
