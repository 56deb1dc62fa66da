"""Sharded binary storage for token ids, with a minimal perfect hash index on document id.

Directory layout:

* ``ids/SHARD-ATTEMPT.bin``: raw little-endian token ids, in ascending ``doc_id`` order within and
  across shards. Ids are 16-bit if the vocabulary fits, otherwise 32-bit.
* ``index/PART-ATTEMPT.bin``: the perfect hash pilots, followed by one ``SLOT_DTYPE`` record per
  key. The index is hash-partitioned by ``doc_id``.
* ``shards`` and ``parts``: Parquet manifests of those files. Each task attempt writes its own
  file, and only the attempt that Spark accepted is listed.
* ``store.json``: the token id dtype and the number of index partitions. It is written last.

Fetching a document takes three reads regardless of store size: a pilot, a slot and the token ids.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselake.llm import arrays, perfect_hash
from courselake.llm.batches import chunk_batches, numbers
from courselake.llm.corpus import select_texts_with_id, checkpoint, total_text_bytes
from courselake.llm.tokenizing import Encoder, id_columns
from courselake.operators.joins import lookup_join
from courselake.operators.sizing import (
    get_range_partition_count,
    get_shuffle_partitions,
)
from courselake.sources.files import Folder, to_arrow_uri

SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<u4"),
        ("attempt", "<u4"),
        ("offset", "<u8"),
        ("n_tokens", "<u4"),
        ("start", "<u8"),
    ]
)
_LOCATION_FIELDS = SLOT_DTYPE.names[1:]
_TOKENS_PER_READ = 2**21
_MAX_READ_GAP_BYTES = 2**16


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 2**28,
    keys_per_part: int = 2**18,
) -> "TokenStore":
    """Tokenize each text, append ``end_id``, and write a store to a new or empty directory.

    Each shard covers at most roughly ``shard_bytes`` of input text. Null and empty texts are
    stored as just ``end_id``. Rows with a null id are dropped, and the rest are deduplicated by
    id, keeping the first text in sort order.
    """
    spark = docs.sparkSession
    texts = select_texts_with_id(docs)
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    for name in ("ids", "index"):
        Folder(spark, f"{folder.path}/{name}").create()
    encoder = Encoder(spark, tokenizer_path, end_id)
    root = to_arrow_uri(folder.uri)
    id_type = "<u2" if encoder.largest_id < 2**16 else "<u4"
    shard_count = max(
        get_range_partition_count(texts), total_text_bytes(texts) // shard_bytes
    )
    locations = checkpoint(
        texts.repartitionByRange(shard_count, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_write_shard, root, encoder, id_type),
            "doc_id long, shard long, attempt long, offset long, n_tokens long",
        )
    )
    _list_shards(locations).write.parquet(f"{folder.path}/shards")
    shards = spark.read.parquet(f"{folder.path}/shards").select("shard", "start")
    part_count = max(
        locations.count() // keys_per_part, get_shuffle_partitions(locations)
    )
    (
        lookup_join(locations, shards, ["shard"])
        .withColumns(
            {
                "start": F.col("start") + F.col("offset"),
                "part": _index_partition_id(part_count),
            }
        )
        .groupBy("part")
        .applyInArrow(
            lambda group: _write_index_partition(root, group),
            "part long, attempt long, keys long",
        )
        .write.parquet(f"{folder.path}/parts")
    )
    folder.add_text("store.json", json.dumps({"id_type": id_type, "parts": part_count}))
    return TokenStore(spark, path)


class TokenStore:
    """Reader for a completed store written by :func:`write_token_store`."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        metadata = json.loads(folder.read_text("store.json"))
        self.id_type = np.dtype(metadata["id_type"])
        self._part_count = metadata["parts"]
        self.shards = spark.read.parquet(f"{folder.path}/shards")
        self._parts = spark.read.parquet(f"{folder.path}/parts")
        self._root = to_arrow_uri(folder.uri)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Read the stored document for each distinct ``doc_id`` in ``keys``.

        Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``,
        ``ids_crc32`` and ``ids``. Null and unknown keys are skipped. A slot's fingerprint is a
        bijective hash of its key, so lookups have no false positives.
        """
        root, id_type = self._root, self.id_type
        requested_ids = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
        locations = (
            requested_ids.withColumn("part", _index_partition_id(self._part_count))
            .groupBy("part")
            .cogroup(self._parts.groupBy("part"))
            .applyInArrow(
                lambda requested, manifest: _lookup_locations(
                    root, requested, manifest
                ),
                ", ".join(f"{name} long" for name in ("doc_id", *_LOCATION_FIELDS)),
            )
        )
        return (
            locations.withColumn("stretch", F.floor(F.col("offset") / _TOKENS_PER_READ))
            .repartition(get_shuffle_partitions(keys), "shard", "stretch")
            .groupBy("shard", "stretch")
            .applyInArrow(
                lambda group: _read_documents(root, id_type, group),
                "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>",
            )
        )


def _index_partition_id(part_count: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(part_count))


def _file(root: str, subdir: str, file_id: int, attempt: int) -> tuple[FileSystem, str]:
    fs, path = FileSystem.from_uri(root)
    return fs, f"{path}/{subdir}/{file_id:07d}-{attempt}.bin"


def _write_shard(
    root: str, encoder: Encoder, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    attempt = TaskContext.get().taskAttemptId()
    fs, path = _file(root, "ids", shard, attempt)
    tokens_written, last_doc_id = 0, None
    with fs.open_output_stream(path) as file:
        for chunk in chunk_batches(batches):
            doc_ids = numbers(chunk["doc_id"])
            distinct_indices = arrays.runs(doc_ids)[0][int(doc_ids[0] == last_doc_id) :]
            token_ids, offsets = encoder.encode(chunk["text"].take(distinct_indices))
            file.write(token_ids.astype(id_type))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[distinct_indices],
                    "shard": np.full(len(distinct_indices), shard),
                    "attempt": np.full(len(distinct_indices), attempt),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )
            tokens_written, last_doc_id = tokens_written + len(token_ids), doc_ids[-1]


def _list_shards(locations: DataFrame) -> DataFrame:
    shards = locations.groupBy("shard", "attempt").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    file_path = F.format_string("ids/%07d-%d.bin", "shard", "attempt")
    return shards.withColumns(
        {"start": cumulative_tokens - F.col("n_tokens"), "file": file_path}
    )


def _write_index_partition(root: str, locations: pa.Table) -> pa.Table:
    part = locations["part"][0].as_py()
    attempt = TaskContext.get().taskAttemptId()
    key_count = len(locations)
    keys = arrays.mix64(numbers(locations["doc_id"]))
    pilots = perfect_hash.find_pilots(keys)
    slots = np.empty(key_count, SLOT_DTYPE)
    slot_indices = perfect_hash.slot_indices(
        keys, pilots[perfect_hash.bucket_indices(keys, key_count)], key_count
    )
    slots["fingerprint"][slot_indices] = keys
    for name in _LOCATION_FIELDS:
        slots[name][slot_indices] = numbers(locations[name])
    fs, path = _file(root, "index", part, attempt)
    with fs.open_output_stream(path) as file:
        file.write(pilots.tobytes() + slots.tobytes())
    return pa.table({"part": [part], "attempt": [attempt], "keys": [key_count]})


def _lookup_locations(root: str, requested: pa.Table, manifest: pa.Table) -> pa.Table:
    doc_ids, slots = np.zeros(0, np.int64), np.zeros(0, SLOT_DTYPE)
    if len(requested) and len(manifest):
        (part,) = manifest.to_pylist()
        keys = arrays.mix64(numbers(requested["doc_id"]))
        key_count = part["keys"]
        fs, path = _file(root, "index", part["part"], part["attempt"])
        with fs.open_input_file(path) as file:
            pilots = _read_items(
                file,
                0,
                perfect_hash.PILOT_DTYPE,
                perfect_hash.bucket_indices(keys, key_count),
            )
            slots_offset = perfect_hash.pilot_count(key_count) * pilots.itemsize
            slots = _read_items(
                file,
                slots_offset,
                SLOT_DTYPE,
                perfect_hash.slot_indices(keys, pilots, key_count),
            )
        is_match = slots["fingerprint"] == keys
        doc_ids, slots = numbers(requested["doc_id"])[is_match], slots[is_match]
    return pa.table(
        {"doc_id": doc_ids}
        | {name: slots[name].astype(np.int64) for name in _LOCATION_FIELDS}
    )


def _read_documents(root: str, id_type: np.dtype, locations: pa.Table) -> pa.Table:
    fs, path = _file(
        root, "ids", locations["shard"][0].as_py(), locations["attempt"][0].as_py()
    )
    token_counts = numbers(locations["n_tokens"])
    with fs.open_input_file(path) as file:
        token_ids = _read_items(
            file, 0, id_type, numbers(locations["offset"]), token_counts
        )
    metadata_columns = {
        name: locations[name] for name in ("doc_id", "start", "n_tokens")
    }
    return pa.table(
        metadata_columns
        | id_columns(token_ids, arrays.lengths_to_offsets(token_counts))
    )


def _read_items(
    file: pa.NativeFile,
    base_offset: int,
    dtype: np.dtype,
    indices: np.ndarray,
    counts: np.ndarray | int = 1,
) -> np.ndarray:
    """Read item ranges from the array at byte ``base_offset``, coalescing nearby reads."""
    starts = base_offset + indices * dtype.itemsize
    ends = base_offset + (indices + counts) * dtype.itemsize
    read_starts, padded_ends = arrays.merge_spans(starts, ends + _MAX_READ_GAP_BYTES)
    sizes = padded_ends - _MAX_READ_GAP_BYTES - read_starts
    data = b"".join(
        file.read_at(size, offset)
        for offset, size in zip(read_starts.tolist(), sizes.tolist())
    )
    if len(data) < sizes.sum():
        raise OSError("a file of the token store is shorter than its index says")
    shift = (arrays.lengths_to_offsets(sizes)[:-1] - read_starts)[
        arrays.parent_indices_at(read_starts, starts)
    ]
    spans = zip((starts + shift).tolist(), (ends + shift).tolist())
    return np.frombuffer(b"".join([data[start:end] for start, end in spans]), dtype)
