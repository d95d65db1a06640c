"""Train a quality model on a labelled subset of documents and use it to score the corpus."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from demandlab.llm.quality.network import Network, fit_network
from demandlab.llm.quality.word_vectors import (
    FEATURE_EMPHASIS,
    N_FEATURES,
    fit_word_vectors,
    pool_word_vectors,
    build_word_hasher,
)
from demandlab.llm.scratch import ScratchSpace
from demandlab.llm.tasks import cache_per_worker, text_batch_slices
from demandlab.operators.blocks import (
    from_matrix,
    serialize_arrays,
    to_vector,
    deserialize_arrays,
)

MAX_EXAMPLES = 50_000


class QualityModel(NamedTuple):
    """Word vectors and the network that classifies text from their pooled features."""

    vectors: np.ndarray
    network: Network

    def to_bytes(self) -> bytes:
        """Serialize the model so that later batches of documents can be scored consistently."""
        center, scale, layers, temperature = self.network
        return serialize_arrays(
            [self.vectors, center, scale, np.array(temperature), *layers]
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "QualityModel":
        """Deserialize a model from the output of :meth:`to_bytes`."""
        vectors, center, scale, temperature, *layers = deserialize_arrays(content)
        return cls(vectors, Network(center, scale, layers, float(temperature)))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 42
) -> QualityModel:
    """Fit word vectors on all ``docs`` and a network on ``labels`` (doc_id, quality 0 or 1).

    The network is trained on a random sample of at most ``max_examples`` labelled documents, about
    0.5 KB each. Labels that are null, out of range or for unknown documents are ignored. Each
    document is used once, with its lowest label. With no labels, every text scores 0.5.
    """
    spark = docs.sparkSession
    vectors = fit_word_vectors(docs)
    valid_labels = labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    hashed_labels = deduped_labels.withColumn("draw", xxhash64("doc_id", lit(seed)))
    sampled_labels = broadcast(
        hashed_labels.orderBy("draw", "doc_id").limit(max_examples)
    )
    features = _apply_to_text_features(
        spark, vectors, from_matrix, "array<float>"
    ).alias("features")
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    featurized = labelled_docs.select(*hashed_labels.columns, features)
    with ScratchSpace(spark) as scratch:
        deduped = featurized.groupBy(hashed_labels.columns).agg(
            F.max("features").alias("features")
        )
        examples = scratch.table(deduped).toArrow().sort_by("draw")
    matrix = to_vector(examples["features"].combine_chunks().flatten()).reshape(
        -1, N_FEATURES
    )
    network = fit_network(
        matrix, to_vector(examples["quality"]), seed, FEATURE_EMPHASIS
    )
    return QualityModel(vectors, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if the score is >= 0.5).

    The score depends only on the row's full text. Null, empty and blank texts are all scored as
    text with no words.
    """
    scored = docs.withColumn("score", quality_score(docs.sparkSession, model))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def quality_score(spark: SparkSession, model: QualityModel) -> Column:
    """Return a column expression for the quality score of the ``text`` column."""
    network = model.network
    return _apply_to_text_features(
        spark,
        model.vectors,
        lambda features: pa.array(network.probabilities(features)),
        "double",
    )


def _apply_to_text_features(
    spark: SparkSession,
    vectors: np.ndarray,
    finish: Callable[[np.ndarray], pa.Array],
    data_type: str,
) -> Column:
    get_worker_state = cache_per_worker(spark, lambda: (build_word_hasher(), vectors))

    @arrow_udf(data_type)
    def transform_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher, word_vectors = get_worker_state()
        for texts in batches:
            for batch_slice in text_batch_slices(texts):
                yield finish(
                    pool_word_vectors(hasher.encode(texts[batch_slice]), word_vectors)
                )

    return transform_texts("text")
