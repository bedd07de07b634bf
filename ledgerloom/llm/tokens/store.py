"""Store token ids in raw binary shards, indexed by a minimal perfect hash of the document keys.

    store.json     token id dtype and number of index partitions; written last as the completion marker
    tokens/*.bin   raw little-endian token ids, concatenated in ascending `doc_id` order
    index/*.mph    one index partition: its pilots, then one `INDEX_RECORD_DTYPE` record per slot
    shards/        Parquet: each `shard`, its `file`, and `shard_start`, the number of tokens in earlier shards
    parts/         Parquet: each index `part`, its `file` and its `size` in keys
    keys/          Parquet: every `doc_id` and `copy`, for listing; the index stores only their fingerprints

Each task attempt writes uniquely named files, and only files whose names Spark commits are ever read. Failed or
retried tasks therefore cannot corrupt the store, and no renames are needed on an object store.
"""

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    octet_length,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.support.arrays import (
    from_lists,
    sizes_to_offsets,
    split_batches_by_key,
    to_lists,
)
from ledgerloom.llm.support.frames import materialize
from ledgerloom.llm.support.words import sanitize_text, limit_batch_bytes
from ledgerloom.llm.tokens import perfect_hash
from ledgerloom.llm.tokens.encoding import Encoding, compute_checksums
from ledgerloom.plans.ordering import with_running_sum
from ledgerloom.plans.skew import lookup_join
from ledgerloom.storage import Folder

INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
SHARD_TEXT_BYTES = 64 * 2**20
KEYS_PER_INDEX_PART = 100_000
# Documents that start within the same range of this many tokens are fetched in a single read.
TOKENS_PER_READ = 2**20
SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store at a URI accessible to both Spark and `pyarrow.fs`."""

    uri: str
    id_type: str
    parts: int

    @classmethod
    def open(cls, uri: str) -> "TokenStore":
        with _open_input_file(f"{uri}/store.json") as file:
            return cls(uri, **json.loads(file.read()))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the `doc_id` and `copy` of every stored document."""
        return spark.read.parquet(f"{self.uri}/keys")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up documents in the index by `doc_id` and optional `copy` (default 0), and read their token ids.

        Returns `doc_id`, `copy`, `start` (the global token offset), `n_tokens`, `ids_crc32` and `ids`.
        Requested keys are deduplicated, and keys missing from the store are omitted.
        """
        parts, shards = (
            keys.sparkSession.read.parquet(f"{self.uri}/{name}")
            for name in ("parts", "shards")
        )
        copy = coalesce("copy", lit(0)) if "copy" in keys.columns else lit(0)
        requested_keys = keys.select(
            col("doc_id").cast("long"), copy.cast("long").alias("copy")
        ).distinct()
        doc_locations = (
            _with_index_key(requested_keys, self.parts)
            .join(parts, "part")
            .repartitionById(self.parts, "part")
            .sortWithinPartitions("part")
            .mapInArrow(
                self._locate,
                "doc_id long, copy long, offset long, shard int, n_tokens int",
            )
        )
        return (
            doc_locations.join(shards, "shard")
            .withColumn(
                "stretch", xxhash64("shard", expr(f"offset div {TOKENS_PER_READ}"))
            )
            .repartition(max(shards.count(), 1), "stretch")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                self._read,
                "doc_id long, copy long, start long, n_tokens long, ids_crc32 long, ids array<int>",
            )
        )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_part = lru_cache(1)(self._load_part)
        for batch in split_batches_by_key(batches, "part"):
            pilots, records = load_part(
                batch["file"][0].as_py(), batch["size"][0].as_py()
            )
            keys, size = _key_pairs(batch), len(records)
            candidates = records[
                perfect_hash.compute_slots(
                    keys, pilots[perfect_hash.compute_bins(keys, size)], size
                )
            ]
            location_cols = {
                name: candidates[name] for name in INDEX_RECORD_DTYPE.names[1:]
            }
            doc_locations = pa.record_batch(
                {"doc_id": batch["doc_id"], "copy": batch["copy"], **location_cols}
            )
            yield doc_locations.filter(
                candidates["fingerprint"] == perfect_hash.compute_fingerprints(keys)
            )

    def _load_part(self, name: str, size: int) -> tuple[np.ndarray, np.ndarray]:
        with _open_input_file(f"{self.uri}/{name}") as file:
            pilots = _read_array(
                file, perfect_hash.PILOT_DTYPE, 0, perfect_hash.bin_count(size)
            )
            return pilots, _read_array(
                file, INDEX_RECORD_DTYPE, 0, size, skip=pilots.nbytes
            )

    def _read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_key(batches, "stretch"):
            starts, sizes = batch["offset"].to_numpy(), batch[
                "n_tokens"
            ].to_numpy().astype(np.int64)
            with _open_input_file(f"{self.uri}/{batch['file'][0]}") as file:
                token_buffer = _read_array(
                    file,
                    np.dtype(self.id_type),
                    starts[0],
                    starts[-1] + sizes[-1] - starts[0],
                )
            doc_tokens = [
                token_buffer[start : start + size]
                for start, size in zip(starts - starts[0], sizes)
            ]
            ids = np.concatenate(doc_tokens).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "copy": batch["copy"],
                    "start": batch["shard_start"].to_numpy() + starts,
                    "n_tokens": sizes,
                    "ids_crc32": compute_checksums(ids, sizes_to_offsets(sizes)),
                    "ids": to_lists(ids, sizes_to_offsets(sizes)),
                }
            )


class TokenReader:
    """Random-access reader for data loaders, without Spark. Each lookup takes three small reads regardless of store size."""

    def __init__(self, uri: str):
        self._store = TokenStore.open(uri)
        self._parts = {row["part"]: row for row in _read_parquet_rows(f"{uri}/parts")}
        self._shards = {
            row["shard"]: row["file"] for row in _read_parquet_rows(f"{uri}/shards")
        }

    def ids(self, doc_id: int | None, copy: int = 0) -> np.ndarray:
        """Return a document's token ids, or raise `KeyError` if it is not in the store."""
        key = np.array([[0, ~copy] if doc_id is None else [doc_id, copy]], "<i8")
        record = self._record(key)
        if (
            record is None
            or record["fingerprint"] != perfect_hash.compute_fingerprints(key)[0]
        ):
            raise KeyError((doc_id, copy))
        with _open_input_file(
            f"{self._store.uri}/{self._shards[record['shard']]}"
        ) as file:
            return _read_array(
                file,
                np.dtype(self._store.id_type),
                record["offset"],
                record["n_tokens"],
            )

    def _record(self, key: np.ndarray) -> np.void | None:
        key_hash = SPARK_HASH_SEED
        for key_field in key[0]:
            key_hash = xxhash.xxh64_intdigest(key_field.tobytes(), key_hash)
        if not (part := self._parts.get((key_hash >> 1) % self._store.parts)):
            return None
        size = part["size"]
        with _open_input_file(f"{self._store.uri}/{part['file']}") as file:
            pilot = _read_array(
                file,
                perfect_hash.PILOT_DTYPE,
                perfect_hash.compute_bins(key, size)[0],
                1,
            )
            pilot_bytes = (
                perfect_hash.bin_count(size) * perfect_hash.PILOT_DTYPE.itemsize
            )
            return _read_array(
                file,
                INDEX_RECORD_DTYPE,
                perfect_hash.compute_slots(key, pilot, size)[0],
                1,
                skip=pilot_bytes,
            )[0]


def write_token_store(
    docs: DataFrame,
    encoding: Encoding,
    path: str,
    shard_bytes: int = SHARD_TEXT_BYTES,
    part_keys: int = KEYS_PER_INDEX_PART,
) -> TokenStore:
    """Tokenize all documents into a store in the new directory `path`, with one shard per `shard_bytes` of text.

    A null or empty text is stored as just the end-of-document token. Rows with a null `doc_id` sort last. Rows
    that share a `doc_id`, including exact duplicates, are all stored, ordered by text hash and distinguished by
    the zero-based `copy` index. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if folder.exists():
        raise FileExistsError(path)
    doc_count, text_bytes = docs.agg(F.count("*"), F.sum(octet_length("text"))).first()
    store = TokenStore(
        folder.uri(), encoding.id_type(), max(1, math.ceil(doc_count / part_keys))
    )
    for name in ("tokens", "index"):
        Folder(spark, f"{store.uri}/{name}").create()

    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "split"]
    tiebreakers = [
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("split"),
    ]
    doc_locations = materialize(
        docs.select(col("doc_id").cast("long"), "text", *tiebreakers)
        .repartitionByRange(
            max(
                1 + (text_bytes or 0) // shard_bytes,
                spark.sparkContext.defaultParallelism,
            ),
            *sort_keys,
        )
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitize_text("text"))
        .mapInArrow(
            partial(_write_shard, store, encoding),
            "doc_id long, shard int, file string, row_no long, offset long, n_tokens long",
        )
    )
    shards = materialize(_compute_shard_offsets(doc_locations.rows))
    index_entries = materialize(
        _with_duplicate_index(
            lookup_join(doc_locations.rows.drop("file"), shards, ["shard"])
        )
    )
    shards.rows.select("shard", "file", "shard_start").write.parquet(
        f"{store.uri}/shards"
    )
    index_entries.rows.select("doc_id", "copy").write.parquet(f"{store.uri}/keys")

    def write_index_part(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return pa.table(
            {"part": [key[0]], "file": [_write_index(store, rows)], "size": [len(rows)]}
        )

    entries_by_part = (
        _with_index_key(index_entries.rows, store.parts)
        .repartitionById(store.parts, "part")
        .groupBy("part")
    )
    entries_by_part.applyInArrow(
        write_index_part, "part int, file string, size long"
    ).write.parquet(f"{store.uri}/parts")
    with _open_output_stream(f"{store.uri}/store.json") as file:
        file.write(
            json.dumps({"id_type": store.id_type, "parts": store.parts}).encode()
        )
    for table in (doc_locations, shards, index_entries):
        table.discard()
    return store


def _write_shard(
    store: TokenStore, encoding: Encoding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    encode = encoding.load()
    row_count = 0
    token_count = 0
    name = f"tokens/{shard_id:08d}-{uuid.uuid4().hex}.bin"
    with _open_output_stream(f"{store.uri}/{name}") as file:
        for batch in limit_batch_bytes(chain([first_batch], batches)):
            ids, offsets = from_lists(encode(batch["text"]))
            file.write(ids.astype(store.id_type).tobytes())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard_id, np.int32),
                    "file": pa.repeat(name, len(batch)),
                    "row_no": row_count + np.arange(len(batch)),
                    "offset": token_count + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )
            row_count, token_count = row_count + len(batch), token_count + len(ids)


def _compute_shard_offsets(doc_locations: DataFrame) -> DataFrame:
    """Return each `shard` with its `file`, global token offset `shard_start` and global row offset `first_row`."""
    shard_totals = doc_locations.groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")
    )
    running_totals = with_running_sum(
        materialize(shard_totals).rows, "tokens_so_far", "tokens", "shard"
    )
    return with_running_sum(running_totals, "rows_so_far", "rows", "shard").select(
        "shard",
        "file",
        (col("tokens_so_far") - col("tokens")).alias("shard_start"),
        (col("rows_so_far") - col("rows")).alias("first_row"),
    )


def _with_duplicate_index(doc_locations: DataFrame) -> DataFrame:
    """Add the `copy` index. Rows with the same `doc_id` are contiguous, so it is the offset from the first of them."""
    with_positions = doc_locations.withColumns(
        {"id": struct("doc_id"), "position": col("first_row") + col("row_no")}
    )
    position_ranges = with_positions.groupBy("id").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    with_ranges = lookup_join(
        with_positions,
        materialize(position_ranges.filter(col("first") < col("last"))),
        ["id"],
        "left",
    )
    copy = coalesce(col("position") - col("first"), lit(0))
    return with_ranges.select(
        "doc_id", copy.alias("copy"), *INDEX_RECORD_DTYPE.names[1:]
    )


def _with_index_key(rows: DataFrame, parts: int) -> DataFrame:
    """Add the composite key columns and the index partition `part`. A negative `key_copy` encodes a null `doc_id`."""
    key_cols = {
        "key_id": coalesce("doc_id", lit(0)),
        "key_copy": when(isnull("doc_id"), bitwise_not("copy")).otherwise(col("copy")),
    }
    part = shiftrightunsigned(xxhash64(*key_cols), 1) % parts
    return rows.withColumns(key_cols).withColumn("part", part.cast("int"))


def _key_pairs(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([rows["key_id"].to_numpy(), rows["key_copy"].to_numpy()])


def _write_index(store: TokenStore, rows: pa.Table) -> str:
    keys, size = _key_pairs(rows), len(rows)
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_bins(keys, size)], size
    )
    records = np.empty(size, INDEX_RECORD_DTYPE)
    records["fingerprint"][slots] = perfect_hash.compute_fingerprints(keys)
    for field in INDEX_RECORD_DTYPE.names[1:]:
        records[field][slots] = rows[field].to_numpy()
    name = f"index/{uuid.uuid4().hex}.mph"
    with _open_output_stream(f"{store.uri}/{name}") as file:
        file.write(pilots.tobytes() + records.tobytes())
    return name


def _read_array(
    file: pa.NativeFile, kind: np.dtype, first: int, count: int, skip: int = 0
) -> np.ndarray:
    """Read `count` elements of dtype `kind`, starting at index `first` of the array at byte offset `skip`.

    Raises `ValueError` if the file is truncated.
    """
    buffer = file.read_at(int(count) * kind.itemsize, skip + int(first) * kind.itemsize)
    return np.frombuffer(buffer, kind, count)


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def _open_output_stream(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_output_stream(path)


def _read_parquet_rows(uri: str) -> list[dict]:
    filesystem, path = _resolve_uri(uri)
    return pq.read_table(path, filesystem=filesystem).to_pylist()


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a filesystem and path. Spark leaves paths unescaped, but Arrow expects percent-encoding."""
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe="/:@"))
