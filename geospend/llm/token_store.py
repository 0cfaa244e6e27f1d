"""Store token ids in raw binary shards, with constant-time key lookup via a minimal perfect hash.

A store is a folder with this layout:

- ``ids/<shard>-<attempt>.bin``: raw little-endian token ids, two or four bytes each. Read in shard
  order, the files contain all documents sorted by ascending ``doc_id``.
- ``index/<part>-<attempt>.bin``: the perfect hash for one partition of the keys, followed by one
  record per slot with the key's fingerprint and the address of its tokens.
- ``keys``: a Parquet table of the stored keys.
- ``parts``: a Parquet manifest of the index files. It is written last and commits the store.

Each task attempt writes to a unique file name, and only files from attempts that Spark commits are
referenced. Lost executors and speculative tasks therefore leave at most an orphaned file.
"""

import json
import math
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    from_json,
    lit,
    nullif,
    pmod,
    spark_partition_id,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType
from tokenizers import Tokenizer

from geospend.frames import broadcast_if_small, with_group_totals
from geospend.llm.batches import (
    Batches,
    split_batches,
    to_binary_array,
    limit_arrow_batch_size,
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    find_runs,
)
from geospend.llm.byte_bpe import build_text_encoder
from geospend.llm.documents import select_keyed_texts
from geospend.llm.perfect_hash import PerfectHash
from geospend.sinks.tables import writer_with_success_marker
from geospend.sources.files import exists
from geospend.sources.folders import resolve_executor_uri
from geospend.sources.task_files import create_file, open_file
from geospend.workspace import pickle_module_by_value, store

pickle_module_by_value(__name__)

SHARD_TEXT_BYTES = 128 << 20
KEYS_PER_PART = 1_000_000

_ADDRESS_FIELDS = ("shard", "attempt", "offset", "n_tokens", "start")
_SLOT_DTYPE = np.dtype(
    {
        "names": ("fingerprint", *_ADDRESS_FIELDS),
        "formats": ("<i8", "<u4", "<u4", "<i8", "<u4", "<i8"),
    }
)
# Each batch of texts requires one pass over the word cache.
_TEXT_BYTES_PER_BATCH = 3 << 20
_TOKENS_PER_READ = 2 << 20
# Ranges that are at most this many bytes apart are fetched in one request.
_MAX_READ_GAP_BYTES = 16 << 10


@dataclass(frozen=True)
class TokenStore:
    """A committed store. ``attempts`` maps each non-empty index partition to its attempt id."""

    folder: str
    id_bytes: int
    n_shards: int
    n_parts: int
    attempts: dict[int, int]

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return ``doc_id`` and ``twin`` for every stored row.

        ``twin`` disambiguates duplicate ids and is null for the first row of each id.
        """
        return spark.read.parquet(f"{self.folder}/keys")

    def fetch(self, keys_df: DataFrame, raw_as: str | None = None) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each requested row found.

        ``keys_df`` needs a ``doc_id`` column; ``twin`` is optional. ``start`` is the document's
        global token offset. ``ids`` is a list or, if ``raw_as`` is set, the bytes of an array of
        that NumPy dtype. Each lookup reads one index slot and one shard range. Unknown keys are
        dropped by the fingerprint check.
        """
        duplicate_id = col("twin") if "twin" in keys_df.columns else lit(None)
        hashed_df = _with_hash_partition(
            keys_df.select("doc_id", duplicate_id.alias("twin")), self.n_parts
        )
        addresses_df = (
            hashed_df.repartitionByRange(self.n_parts, "part", "hash")
            .sortWithinPartitions("part")
            .mapInArrow(self._locate, _long_schema("doc_id", *_ADDRESS_FIELDS))
        )
        ids_type = "binary" if raw_as else "array<int>"
        return (
            addresses_df.repartitionByRange(self.n_shards, "start")
            .sortWithinPartitions("start")
            .mapInArrow(
                lambda batches: self._read(batches, raw_as),
                f"{_long_schema('doc_id', 'start', 'n_tokens')}, ids {ids_type}",
            )
        )

    def _locate(self, batches: Batches) -> Batches:
        for batch in _split_batches_by_value(batches, "part"):
            partition_id = batch["part"][0].as_py()
            if partition_id not in self.attempts:
                continue
            with open_file(
                _file(self.folder, "index", partition_id, self.attempts[partition_id])
            ) as file:
                slots = PerfectHash.read(file).slots(_key_array(batch))
                rows = np.argsort(slots)[np.count_nonzero(slots < 0) :]
                offsets = file.tell() + slots[rows] * _SLOT_DTYPE.itemsize
                records = np.frombuffer(
                    _read_ranges(file, offsets, offsets + _SLOT_DTYPE.itemsize),
                    _SLOT_DTYPE,
                )
            is_match = records["fingerprint"] == batch["fingerprint"].to_numpy()[rows]
            addresses = {
                name: records[name][is_match].astype(np.int64)
                for name in _ADDRESS_FIELDS
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(rows[is_match]), **addresses}
            )

    def _read(self, batches: Batches, raw_as: str | None) -> Batches:
        for batch in _split_batches_by_value(batches, "shard"):
            shard_id = batch["shard"][0].as_py()
            attempt_id = batch["attempt"][0].as_py()
            path = _file(self.folder, "ids", shard_id, attempt_id)
            starts = batch["offset"].to_numpy()
            sizes = batch["n_tokens"].to_numpy()
            with open_file(path) as file:
                for rows in slice_by_size(sizes, _TOKENS_PER_READ):
                    ends = starts[rows] + sizes[rows]
                    data = _read_ranges(
                        file, starts[rows] * self.id_bytes, ends * self.id_bytes
                    )
                    ids = np.frombuffer(data, f"<u{self.id_bytes}").astype(
                        raw_as or np.int32
                    )
                    offsets = sizes_to_offsets(sizes[rows])
                    if raw_as:
                        ids_per_doc = to_binary_array(ids, offsets * ids.itemsize)
                    else:
                        ids_per_doc = to_list_array(ids, offsets)
                    metadata = batch[rows].select(["doc_id", "start", "n_tokens"])
                    yield metadata.append_column("ids", ids_per_doc)


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize each row's full text, append ``end_id``, and write the ids to a new ``folder``.

    A null or empty text is stored as just ``end_id``. Texts are never truncated or split across
    shards. Null document ids sort first and can be looked up like any other. Rows with duplicate
    ids are all stored, ordered by text hash: a lookup by id returns the first, and
    :meth:`TokenStore.keys` lists the keys of the rest. Empty input produces an empty store. Other
    columns are ignored.

    A shard exceeds ``shard_text_bytes`` by at most its last document plus any duplicates of that
    document in the same input partition.
    """
    spark = docs_df.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists; a token store needs a new folder")
    folder = resolve_executor_uri(spark, folder)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_bytes = 2 if max_token_id < 1 << 16 else 4

    parallelism = spark.sparkContext.defaultParallelism
    sharded_df, n_shards = _partition_by_bytes(docs_df, shard_text_bytes)
    addresses_df = _write_shards(sharded_df, folder, tokenizer_json, end_id, id_bytes)
    catalog_df = store(_with_offsets_and_duplicate_ids(addresses_df), "token-catalog")
    writer_with_success_marker(catalog_df.select("doc_id", "twin")).parquet(
        f"{folder}/keys"
    )

    n_parts = max(math.ceil(catalog_df.count() / keys_per_part), parallelism)
    manifest_df = _write_index(_with_hash_partition(catalog_df, n_parts), folder)
    layout = {"id_bytes": id_bytes, "n_shards": n_shards, "n_parts": n_parts}
    writer_with_success_marker(manifest_df.withMetadata("part", layout)).parquet(
        f"{folder}/parts"
    )
    return open_token_store(spark, folder)


def open_token_store(spark: SparkSession, folder: str) -> TokenStore:
    """Open a previously committed store. Reads one manifest row per million documents."""
    if not exists(spark, f"{folder}/parts/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no finished token store")
    manifest_df = spark.read.parquet(f"{folder}/parts")
    layout = manifest_df.schema["part"].metadata
    return TokenStore(
        resolve_executor_uri(spark, folder),
        attempts=dict(manifest_df.collect()),
        **layout,
    )


def _partition_by_bytes(docs_df: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """Return the sorted texts in partitions of roughly equal byte size, and the partition count.

    Shard boundaries come from cumulative text sizes, computed per range partition. Only one total
    per range and the first key of each shard are collected to the driver.
    """
    sort_key_expr = "struct(bigint(key.doc_id) AS id, key.version, spark_partition_id() AS part) AS place"
    texts_df = select_keyed_texts(docs_df).selectExpr(sort_key_expr, "text")
    sizes_df = store(
        texts_df.selectExpr("place", "octet_length(text) + 1L AS bytes"), "text-sizes"
    )
    ranges_df = sizes_df.repartitionByRange("place").withColumn(
        "range", spark_partition_id()
    )
    ranges_df = store(ranges_df, "text-ranges")
    totals = dict(ranges_df.groupBy("range").sum("bytes").collect())
    offsets = sizes_to_offsets(
        [totals.get(range_id, 0) for range_id in range(max(totals, default=0) + 1)]
    )

    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    shard_bytes = (
        offsets[-1]
        // (parallelism * max(math.ceil(offsets[-1] / max_bytes / parallelism), 1))
        + 1
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_offset = from_json(lit(json.dumps(offsets.tolist())), "array<long>")[
        col("range")
    ]
    byte_offset = range_offset + F.sum("bytes").over(running_window) - col("bytes")
    by_shard = ranges_df.withColumn(
        "shard", floor(byte_offset / int(shard_bytes))
    ).groupBy("shard")
    split_keys = [
        row[1].asDict() for row in sorted(by_shard.agg(F.min("place")).collect())[1:]
    ]

    boundaries = from_json(
        lit(json.dumps(split_keys)), ArrayType(texts_df.schema["place"].dataType)
    )
    steps = lit([1 << bit for bit in reversed(range(len(split_keys).bit_length() + 1))])

    def bisect(index: Column, step: Column) -> Column:
        can_advance = try_element_at(boundaries, index + step) <= col("place")
        return when(can_advance, index + step).otherwise(index)

    sharded_df = texts_df.withColumn("shard", aggregate(steps, lit(0), bisect))
    sorted_df = sharded_df.repartitionById(
        len(split_keys) + 1, "shard"
    ).sortWithinPartitions("place")
    return sorted_df.selectExpr("place.id AS doc_id", "text"), len(split_keys) + 1


def _write_shards(
    texts_df: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_bytes: int
) -> DataFrame:
    """Write one shard per partition and return the address of each document's tokens."""

    def write_shard(batches: Batches) -> Batches:
        context = TaskContext.get()
        encode = build_text_encoder(tokenizer_json)
        tokens_written = 0
        shard_id = context.partitionId()
        attempt_id = context.taskAttemptId()
        with create_file(_file(folder, "ids", shard_id, attempt_id)) as file:
            for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
                encoded = encode(batch["text"])
                ids, offsets = encoded.values.to_numpy(), encoded.offsets.to_numpy()
                file.write(np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id))
                sizes = np.diff(offsets).astype(np.int64) + 1
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), shard_id),
                        "attempt": np.full(len(batch), attempt_id),
                        "offset": tokens_written + sizes_to_offsets(sizes)[:-1],
                        "n_tokens": sizes,
                    }
                )
                tokens_written += int(sizes.sum())

    limit_arrow_batch_size(texts_df.sparkSession)
    return store(
        texts_df.mapInArrow(write_shard, _long_schema("doc_id", *_ADDRESS_FIELDS[:-1])),
        "token-places",
    )


def _with_offsets_and_duplicate_ids(addresses_df: DataFrame) -> DataFrame:
    shard_sizes_df = addresses_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    base_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    offsets_df = addresses_df.join(
        broadcast_if_small(shard_sizes_df.select("shard", base_offset.alias("base"))),
        "shard",
    )
    offsets_df = offsets_df.withColumn("start", col("base") + col("offset"))
    with_first_df = with_group_totals(
        offsets_df, ["doc_id"], salt_by="start", first=("min", "start")
    )
    return with_first_df.select(
        "doc_id", nullif("start", "first").alias("twin"), *_ADDRESS_FIELDS
    )


def _write_index(hashed_df: DataFrame, folder: str) -> DataFrame:
    def write_partition(rows: pa.Table) -> pa.Table:
        partition_id = rows["part"][0].as_py()
        attempt_id = TaskContext.get().taskAttemptId()
        keys = _key_array(rows)
        perfect_hash = PerfectHash.build(keys)
        records = np.empty(len(rows), _SLOT_DTYPE)
        slots = perfect_hash.slots(keys)
        for name in _SLOT_DTYPE.names:
            records[name][slots] = rows[name].to_numpy()
        with create_file(_file(folder, "index", partition_id, attempt_id)) as file:
            file.write(perfect_hash.to_bytes() + records.tobytes())
        return pa.table({"part": [partition_id], "attempt": [attempt_id]})

    return hashed_df.groupBy("part").applyInArrow(
        write_partition, _long_schema("part", "attempt")
    )


def _with_hash_partition(keys_df: DataFrame, n_parts: int) -> DataFrame:
    key_expr = "doc_id IS NULL, bigint(doc_id), bigint(twin)"
    hashed_df = keys_df.selectExpr(
        "*", f"xxhash64(1, {key_expr}) hash", f"xxhash64(2, {key_expr}) fingerprint"
    )
    return hashed_df.drop("twin").withColumn("part", pmod("hash", n_parts))


def _key_array(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    hashes = [rows["hash"].to_numpy(), rows["fingerprint"].to_numpy()]
    return np.column_stack(hashes).view(np.uint64)


def _split_batches_by_value(batches: Batches, column: str) -> Batches:
    for batch in batches:
        for start, size in zip(*find_runs(batch[column].to_numpy())):
            yield batch.slice(start, size)


def _read_ranges(file: pa.NativeFile, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Read and concatenate byte ranges, which must be in ascending order."""
    if not len(starts):
        return b""
    chunks = []
    splits = np.flatnonzero(starts[1:] > ends[:-1] + _MAX_READ_GAP_BYTES) + 1
    for group_starts, group_ends in zip(
        np.split(starts, splits), np.split(ends, splits)
    ):
        block_start = int(group_starts[0])
        block = memoryview(file.read_at(int(group_ends[-1]) - block_start, block_start))
        ranges = zip(
            (group_starts - block_start).tolist(), (group_ends - block_start).tolist()
        )
        chunks += [block[start:end] for start, end in ranges]
    return b"".join(chunks)


def _file(folder: str, subfolder: str, file_id: int, attempt_id: int) -> str:
    return f"{folder}/{subfolder}/{file_id:06d}-{attempt_id}.bin"


def _long_schema(*names: str) -> str:
    return ", ".join(f"`{name}` long" for name in names)
