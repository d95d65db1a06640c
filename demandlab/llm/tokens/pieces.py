"""SentencePiece encoding and decoding, using a parallel scan to encode very long documents."""

import operator
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    sha2,
    sort_array,
    struct,
)

from demandlab.llm.corpus import overlapping_chunks, split_by_length
from demandlab.llm.scratch import ScratchSpace, materialize_table
from demandlab.llm.tasks import (
    BATCH_BYTES,
    flat_map_rows,
    cache_per_worker,
    batch_slices,
    split_text_batches,
    text_batch_slices,
)
from demandlab.llm.tokens.encoder import read_vocabulary
from demandlab.llm.tokens.lattice import Lattice, max_plus, find_best_path_states
from demandlab.llm.tokens.piece_model import PieceModel
from demandlab.llm.words import Sequences

FAN_IN = 64
_MATRIX_SCHEMA = "row bigint, chunk int, matrix array<array<double>>"


def encode_pieces(
    docs: DataFrame, model_file: str, chunk_chars: int = 16_384
) -> DataFrame:
    """Replace ``text`` with token ``ids`` and a ``round_trip`` flag, true if they decode back to it.

    No BOS or EOS id is added. Null and empty texts yield no ids, and each row is encoded
    independently. BPE output matches SentencePiece exactly; a unigram model may break ties between
    equally scored paths differently.

    Texts longer than ``chunk_chars`` are split into chunks regardless of word boundaries. Each
    chunk yields a transfer matrix between its boundary states, products of these matrices determine
    the state at every boundary, and each chunk then backtraces its own part of the path.
    """
    spark = docs.sparkSession
    content = read_vocabulary(model_file)
    overlap = 2 * PieceModel(content).longest
    if chunk_chars < overlap:
        raise ValueError(f"chunk_chars must be at least {overlap} for this model")
    model = _broadcast_model(spark, content)

    @arrow_udf("ids array<int>, round_trip boolean")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in text_batch_slices(texts):
                originals = texts[part].to_pylist()
                ids = model().encode_words(list(map(model().normalize, originals)))
                id_lists = pa.ListArray.from_arrays(
                    ids.borders.astype(np.int32), ids.values
                )
                matches = pa.array(
                    map(operator.eq, model().decode(ids), originals), pa.bool_()
                )
                yield pa.StructArray.from_arrays(
                    [id_lists, matches], ["ids", "round_trip"]
                )

    def compute_matrix(row, chunk, text, start, end) -> Iterator[tuple]:
        yield row, chunk, Lattice(model(), text, start, end).transfer_matrix().tolist()

    def backtrace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            chunks = batch.to_pylist()
            lattices = [
                Lattice(model(), c["text"], c["start"], c["end"]) for c in chunks
            ]
            encoded_words = model().encode_words(
                [lattice.whole_words for lattice in lattices]
            )
            ids = [
                lattice.backtrace(c["entry"], c["exit"], word_ids)
                for lattice, c, word_ids in zip(lattices, chunks, encoded_words.each())
            ]
            yield batch.select(["row", "chunk"]).append_column("ids", pa.array(ids))

    short_docs, long_docs = split_by_length(docs.drop("ids", "round_trip"), chunk_chars)
    encoded = short_docs.withColumn("result", encode_texts("text")).select(
        "others.*", "result.*"
    )
    if long_docs.isEmpty():
        return encoded.drop("text")
    with ScratchSpace(spark) as scratch:
        chunked = overlapping_chunks(
            long_docs, chunk_chars, overlap, lambda text: model().normalize(text)
        )
        chunks = scratch.table(chunked.drop("n_chunks", "origin"))
        matrices = scratch.table(flat_map_rows(chunks, compute_matrix, _MATRIX_SCHEMA))
        states = _compute_boundary_states(
            matrices, matrices.agg(F.max("chunk")).first()[0], scratch
        )
        with_states = chunks.join(states, ["row", "chunk"])
        parts = materialize_table(
            with_states.mapInArrow(backtrace, "row bigint, chunk int, ids array<int>")
        )
    ids = flatten(sort_array(collect_list(struct("chunk", "ids")))["ids"]).alias("ids")
    assembled = parts.repartition("row").groupBy("row").agg(ids)
    digests = long_docs.select("row", "others", sha2("text", 256).alias("digest"))
    round_trip = (sha2(_decode_ids(model), 256) == col("digest")).alias("round_trip")
    encoded_long = digests.join(assembled, "row").select("others.*", "ids", round_trip)
    return encoded.unionByName(encoded_long).drop("text")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, matching SentencePiece's output.

    Null and empty lists decode to an empty string. An out-of-range id raises an error.
    """
    model = _broadcast_model(encoded.sparkSession, read_vocabulary(model_file))
    return encoded.withColumn("text", _decode_ids(model))


def _decode_ids(model: Callable[[], PieceModel]) -> Column:
    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            for part in batch_slices(lengths, BATCH_BYTES // 4):
                offsets = np.append(0, np.cumsum(lengths[part]))
                ids = Sequences(id_lists[part].flatten().to_numpy(), offsets)
                yield pa.array(model().decode(ids), pa.string())

    return decode("ids")


def _broadcast_model(spark: SparkSession, content: bytes) -> Callable[[], PieceModel]:
    return cache_per_worker(spark, partial(PieceModel, content))


def _compute_boundary_states(
    matrices: DataFrame, last_chunk: int, scratch: ScratchSpace
) -> DataFrame:
    """Compute each chunk's ``entry`` and ``exit`` state on its document's best path.

    The up-sweep multiplies groups of ``FAN_IN`` matrices, level by level, until each document is a
    single group. The down-sweep then derives each member's states from those of its group.
    """

    def multiply_matrices(row: int, chunk: int, members: list[dict]) -> Iterator[tuple]:
        yield row, chunk, reduce(
            max_plus, (np.array(m["matrix"]) for m in members)
        ).tolist()

    def assign_states(
        row: int, members: list[dict], entry: int, exit: int
    ) -> Iterator[tuple]:
        states = find_best_path_states(
            [np.array(m["matrix"]) for m in members], entry, exit
        )
        for member, state_pair in zip(members, pairwise(states)):
            yield row, member["chunk"], *state_pair

    members = sort_array(collect_list(struct("chunk", "matrix")))
    group_id = expr(f"int(chunk div {FAN_IN})")
    groups = (
        matrices.groupBy("row", group_id).agg(members).toDF("row", "chunk", "members")
    )
    if last_chunk < FAN_IN:
        with_states = groups.withColumns({"entry": lit(0), "exit": lit(0)})
    else:
        products = scratch.table(
            flat_map_rows(groups, multiply_matrices, _MATRIX_SCHEMA)
        )
        group_states = _compute_boundary_states(products, last_chunk // FAN_IN, scratch)
        with_states = groups.join(group_states, ["row", "chunk"])
    schema = "row bigint, chunk int, entry int, exit int"
    return scratch.table(
        flat_map_rows(with_states.drop("chunk"), assign_states, schema)
    )
