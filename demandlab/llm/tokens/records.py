"""Token ids stored as framed binary records, with an offset index for random access.

A dataset is a folder containing:

- ``shards/<name>.rec``: one frame of :mod:`demandlab.llm.tokens.frames` per document. The payload
  is the ``doc_id`` (8 bytes), the bytes per token id (4) and the ids, all little-endian. Shard
  names and records are sorted by ``doc_id``.
- ``index``: a Parquet table of ``doc_id``, ``shard``, ``offset``, ``n_bytes`` and ``n_tokens``.
- ``manifest``: a Parquet table of ``shard``, ``n_records``, ``n_tokens`` and ``n_tokens_before``.
  It is written last, and only the shards that it lists belong to the dataset.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from demandlab.llm.corpus import prepare_documents
from demandlab.llm.tasks import (
    BATCH_BYTES,
    flat_map_rows,
    batch_slices,
    split_text_batches,
)
from demandlab.llm.tokens.encoder import Encoder, broadcast_encoder
from demandlab.llm.tokens.frames import (
    FOOTER_BYTES,
    HEADER_BYTES,
    CorruptRecordError,
    encode_frames,
    decode_frames,
)
from demandlab.operators.blocks import to_vector
from demandlab.operators.ranking import with_running_sums
from demandlab.sources import files

_PAYLOAD_HEADER_FORMAT = "<qI"
_INDEX_SCHEMA = (
    "doc_id bigint, shard string, offset bigint, n_bytes bigint, n_tokens bigint"
)


def write_records(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    shard_bytes: int = 1 << 28,
) -> None:
    """Tokenize each document, append ``end_id``, and write a new dataset in ``doc_id`` order.

    Null or empty text yields a record containing just ``end_id``. Document ids are handled as in
    :func:`deduplicate_by_id`. Empty input produces a dataset with no shards. The write fails if the
    folder already has an index.

    Each task writes one ``doc_id`` range into shards of about ``shard_bytes``. A shard is named
    after its first document and moved into place once complete, so task retries are idempotent.
    """
    spark = docs.sparkSession
    folder, encoder = files.qualify_path(spark, folder), broadcast_encoder(
        spark, vocabulary
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        framed = (
            _to_frames(batch, encoder(), end_id)
            for batch in split_text_batches(batches)
        )
        for first_batch in framed:
            yield from _write_shard(folder, first_batch, framed, shard_bytes)

    ordered = (
        prepare_documents(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(f"{folder}/index")
    shards = read_index(spark, folder).groupBy("shard")
    totals = shards.agg(
        count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens")
    )
    manifest = with_running_sums(totals, [], ["shard"], "n_tokens").drop(
        "n_tokens_overall"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that maps each document to its shard and byte offset."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        f"{files.qualify_path(spark, folder)}/index"
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each shard sequentially, failing on a corrupt or missing record.

    Returns ``doc_id``, ``start`` (total tokens in all earlier documents), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers).
    """
    folder = files.qualify_path(spark, folder)

    def scan_shard(shard: str, n_records: int, n_tokens_before: int) -> Iterator[tuple]:
        start, n_read = n_tokens_before, 0
        for frames in _read_frames(f"{folder}/shards/{shard}"):
            for doc_id, ids in map(_parse_payload, decode_frames(frames, shard)):
                yield doc_id, start, len(ids), ids.tobytes()
                start, n_read = start + len(ids), n_read + 1
        if n_read != n_records:
            raise CorruptRecordError(f"{shard} holds {n_read} of {n_records} records")

    shards = spark.read.parquet(f"{folder}/manifest").drop("n_tokens")
    repartitioned = shards.repartition(max(1, shards.count()))
    return flat_map_rows(
        repartitioned,
        scan_shard,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read ``doc_id`` and ``ids`` in a seeded random order; only the index is sorted."""
    index = read_index(spark, folder)
    return fetch_records(index.orderBy(xxhash64("doc_id", lit(seed)), "doc_id"), folder)


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Read ``doc_id`` and ``ids`` for the given index entries, preserving their order."""
    folder = files.qualify_path(entries.sparkSession, folder)

    def fetch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, shard_dir = files.locate(f"{folder}/shards")
        for batch in batches:
            for part in batch_slices(to_vector(batch["n_bytes"]), BATCH_BYTES):
                locations, records = list(zip(*batch[part].to_pydict().values())), {}
                for shard, group in groupby(
                    sorted(locations), lambda location: location[0]
                ):
                    ranges = list(group)
                    with filesystem.open_input_file(f"{shard_dir}/{shard}") as file:
                        frames = [
                            file.read_at(n_bytes, offset)
                            for _, offset, n_bytes in ranges
                        ]
                    records.update(
                        zip(ranges, map(_parse_payload, decode_frames(frames, shard)))
                    )
                doc_ids, ids = zip(*(records[location] for location in locations))
                yield pa.record_batch(
                    {"doc_id": doc_ids, "ids": [seq.tobytes() for seq in ids]}
                )

    locations = entries.select("shard", "offset", "n_bytes")
    return locations.mapInArrow(fetch_batches, "doc_id bigint, ids binary")


def _to_frames(batch: pa.RecordBatch, encoder: Encoder, end_id: int) -> dict:
    ids = encoder.encode(batch["text"]).ended_by(end_id)
    doc_ids = batch["doc_id"].to_pylist()
    payloads = []
    for doc_id, token_ids in zip(doc_ids, ids.each()):
        width = 2 if token_ids.max() < 1 << 16 else 4
        header = struct.pack(_PAYLOAD_HEADER_FORMAT, doc_id, width)
        payloads.append(header + token_ids.astype(f"<u{width}").tobytes())
    return {
        "doc_id": doc_ids,
        "n_tokens": ids.lengths(),
        "frames": encode_frames(payloads),
    }


def _parse_payload(payload: bytes) -> tuple[int, np.ndarray]:
    doc_id, width = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )
    return doc_id, ids.astype("<u4")


def _write_shard(
    folder: str, first_batch: dict, remaining_batches: Iterator[dict], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write batches of frames until the shard is full, and yield their index rows."""
    filesystem, shard_dir = files.locate(f"{folder}/shards")
    filesystem.create_dir(shard_dir)
    name = f"{first_batch['doc_id'][0] + (1 << 63):016x}.rec"
    staging_path = f"{shard_dir}/.{uuid.uuid4().hex}.staged"
    bytes_written = 0
    with filesystem.open_output_stream(staging_path, compression=None) as stream:
        for batch in chain([first_batch], remaining_batches):
            sizes = np.array([len(frame) for frame in batch["frames"]], np.int64)
            stream.write(b"".join(batch["frames"]))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": [name] * len(sizes),
                    "offset": bytes_written + np.cumsum(sizes) - sizes,
                    "n_bytes": sizes,
                    "n_tokens": batch["n_tokens"],
                }
            )
            bytes_written += sizes.sum()
            if bytes_written >= shard_bytes:
                break
    filesystem.move(staging_path, f"{shard_dir}/{name}")


def _read_frames(uri: str) -> Iterator[list[bytes]]:
    """Read a shard's length-prefixed frames sequentially and yield them in batches."""
    filesystem, path = files.locate(uri)
    remaining_bytes = filesystem.get_file_info(path).size
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=BATCH_BYTES
    ) as stream:
        while remaining_bytes:
            frames, batch_end = [], max(0, remaining_bytes - BATCH_BYTES)
            while remaining_bytes > batch_end:
                header = stream.read(HEADER_BYTES)
                size = (
                    HEADER_BYTES + int.from_bytes(header[:8], "little") + FOOTER_BYTES
                )
                if size > remaining_bytes:
                    raise CorruptRecordError(f"{uri} ends inside a record")
                frames.append(header + stream.read(size - HEADER_BYTES))
                remaining_bytes -= size
            yield frames
