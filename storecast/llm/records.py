"""Token ids as length-delimited, checksummed binary records, with an index for shuffled reads.

Dataset directory layout:

    shards/*.rec    the records, sorted by doc_id when shards are read in manifest order
    index/          Parquet: each record's doc_id, shard, byte offset, size and token range
    manifest.json   the token id dtype and the shard list; written last as the commit marker

Record format (little-endian):

    uint64 size | uint32 masked CRC-32 of size | payload | uint32 masked CRC-32 of payload
    payload = int64 doc_id | ids as uint16, or as uint32 for a vocabulary larger than 65,536

Each task attempt writes uniquely named files. Only the attempt whose index rows Spark commits is
ever read, so lost executors and speculative tasks cannot corrupt a dataset. Shards are opened
through `pyarrow.fs`, which supports mounted file systems, HDFS, S3 and GCS.
"""

import json
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from storecast.llm.pieces import LibraryEncoder, load_tokenizer
from storecast.llm.tables import WORD_TOKENIZER, read_tokenizer
from storecast.llm.tasks import (
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
    slice_by_size,
    sanitize_text,
)
from storecast.operators.skew import attach
from storecast.sources.files import (
    create_folder,
    create_text_file,
    exists,
    qualify_path,
    read_text,
)
from storecast.sources.tables import create_small_dataframe

SIZE_BYTES, CHECKSUM_BYTES, DOC_ID_BYTES = 8, 4, 8
MASK_DELTA = 0xA282EAD8
NULL_ID = -(2**63)
BUFFER_BYTES = 1 << 20
MAX_OPEN_SHARDS = 256

INDEX_SCHEMA = "doc_id bigint, shard string, offset bigint, size bigint, start bigint, n_tokens bigint"
SHARDS_SCHEMA = "shard string, n_records bigint, shard_start bigint"


class CorruptRecordError(OSError):
    """Raised when a record is truncated or fails checksum verification."""


def masked_checksum(data: bytes) -> bytes:
    """Return the masked CRC-32, since a plain CRC is weak on data that embeds its own CRC."""
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF)


def frame(payload: bytes) -> bytes:
    """Frame a payload as a record with a length prefix and checksums."""
    size = struct.pack("<Q", len(payload))
    return b"".join([size, masked_checksum(size), payload, masked_checksum(payload)])


def read_payload(stream) -> bytes:
    """Read and verify the next record in the stream, and return its payload."""
    (size,) = struct.unpack("<Q", _read_and_verify(stream, SIZE_BYTES))
    return _read_and_verify(stream, size)


def _read_and_verify(stream, size: int) -> bytes:
    data = stream.read(size + CHECKSUM_BYTES)
    if data[size:] != masked_checksum(data[:size]):
        raise CorruptRecordError("a record is cut short or fails its checksum")
    return data[:size]


@dataclass(frozen=True)
class TokenRecords:
    """Reader and writer for the token record dataset in `folder`."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        end_id: int,
        tokenizer_file: str = WORD_TOKENIZER,
        shard_bytes: int = 128 << 20,
    ) -> "TokenRecords":
        """Tokenize each `text`, append `end_id`, and write one record per row, sorted by `doc_id`.

        Each task writes its own shards, rolling over to a new one at about `shard_bytes`. A null
        or empty text produces only `end_id`. Null ids sort first, and duplicate ids are ordered by
        a hash of their text. Empty input produces a dataset with no shards. An existing dataset is
        never overwritten.
        """
        if exists(self.spark, self._manifest_path):
            raise FileExistsError(self.folder)
        tokenizer_json = read_tokenizer(tokenizer_file)
        max_token_id = max(end_id, *load_tokenizer(tokenizer_json).get_vocab().values())
        id_type = "<u2" if max_token_id < 2**16 else "<u4"
        end_token = np.array([end_id], id_type)
        get_encoder = cache_per_worker(self.spark, LibraryEncoder, tokenizer_json)
        folder = self._shard_folder
        create_folder(self.spark, f"{self.folder}/shards")

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoded = (
                (rows["doc_id"], get_encoder().encode(rows["text"]))
                for batch in batches
                for rows in slice_by_size(
                    batch, pc.binary_length(batch["text"]), 2 * SLICE_BYTES
                )
            )
            for shard_idx, first_slice in enumerate(encoded):
                name = f"{TaskContext.get().partitionId():08d}-{shard_idx:06d}-{uuid4().hex}.rec"
                yield from _write_shard(
                    folder, name, chain([first_slice], encoded), end_token, shard_bytes
                )

        sort_keys = ["doc_id", xxhash64("text")]
        texts_df = docs.select(
            col("doc_id").cast("bigint"), sanitize_text().alias("text")
        )
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sorted_df.mapInArrow(write_shards, INDEX_SCHEMA).write.parquet(
            f"{self.folder}/index"
        )

        shard_stats_df = (
            self.index().groupBy("shard").agg(count("*"), F.sum("n_tokens"))
        )
        shards = [
            {"name": name, "n_records": n_records, "n_tokens": n_tokens}
            for name, n_records, n_tokens in sorted(shard_stats_df.collect())
        ]
        manifest = {"id_type": id_type, "end_id": end_id, "shards": shards}
        create_text_file(
            self.spark, self._manifest_path, json.dumps(manifest, indent=2)
        )
        return self

    def index(self) -> DataFrame:
        """Read the record index. `start` is the record's token offset within its shard."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def scan(self, packed: bool = False) -> DataFrame:
        """Read every shard sequentially without the index, verifying all checksums.

        Returns `doc_id`, `start` (the global token offset) and `token_ids`: an array, or if
        `packed` a buffer of little-endian uint32s that can be loaded directly into a tensor.
        """
        id_type, shards_df, n_shards = self._manifest()
        folder = self._shard_folder

        def read_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, bytes]]:
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                fs, path = FileSystem.from_uri(f"{folder}/{shard['shard']}")
                start = shard["shard_start"]
                with fs.open_input_stream(path, None, BUFFER_BYTES) as stream:
                    for _ in range(shard["n_records"]):
                        payload = read_payload(stream)
                        yield start, payload
                        start += (len(payload) - DOC_ID_BYTES) // id_type.itemsize

        return shards_df.repartition(max(n_shards, 1)).mapInArrow(
            lambda batches: _to_record_batches(read_records(batches), id_type, packed),
            _result_schema(packed),
        )

    def shuffled(self, seed: int, packed: bool = False) -> DataFrame:
        """Return the same rows as `scan`, in a random order determined only by `seed`.

        Only the index is shuffled. Each record is then fetched at its byte offset.
        """
        id_type, shards_df, _ = self._manifest()
        folder = self._shard_folder

        def read_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, bytes]]:
            fs, path = FileSystem.from_uri(folder)
            open_shard = lru_cache(MAX_OPEN_SHARDS)(fs.open_input_file)
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                record = open_shard(f"{path}/{entry['shard']}").read_at(
                    entry["size"], entry["offset"]
                )
                yield entry["start"], read_payload(pa.BufferReader(record))

        entries_df = attach(self.index(), shards_df, ["shard"], "inner").select(
            "shard",
            "offset",
            "size",
            (col("shard_start") + col("start")).alias("start"),
        )
        return entries_df.orderBy(xxhash64(lit(seed), "start"), "start").mapInArrow(
            lambda batches: _to_record_batches(read_records(batches), id_type, packed),
            _result_schema(packed),
        )

    @property
    def _manifest_path(self) -> str:
        return f"{self.folder}/manifest.json"

    @property
    def _shard_folder(self) -> str:
        return qualify_path(self.spark, f"{self.folder}/shards")

    def _manifest(self) -> tuple[np.dtype, DataFrame, int]:
        manifest = json.loads(read_text(self.spark, self._manifest_path))
        starts = lengths_to_offsets(
            [shard["n_tokens"] for shard in manifest["shards"]]
        ).tolist()
        shards = [
            (shard["name"], shard["n_records"], start)
            for shard, start in zip(manifest["shards"], starts)
        ]
        return (
            np.dtype(manifest["id_type"]),
            create_small_dataframe(self.spark, shards, SHARDS_SCHEMA),
            len(shards),
        )


def _write_shard(
    folder: str,
    name: str,
    encoded: Iterable[tuple[pa.Array, pa.ListArray]],
    end_token: np.ndarray,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write slices of (doc ids, token ids) until the shard is full, and yield their index rows."""
    fs, path = FileSystem.from_uri(f"{folder}/{name}")
    byte_offset = token_offset = 0
    with fs.open_output_stream(path, None) as stream:
        for doc_ids, token_ids in encoded:
            flat_ids = token_ids.flatten().to_numpy().astype(end_token.dtype)
            doc_offsets = lengths_to_offsets(token_ids.value_lengths())
            keys = doc_ids.fill_null(NULL_ID).to_pylist()
            records = [
                frame(
                    b"".join([struct.pack("<q", key), flat_ids[start:end], end_token])
                )
                for key, (start, end) in zip(keys, pairwise(doc_offsets), strict=True)
            ]
            stream.write(b"".join(records))

            byte_offsets = byte_offset + lengths_to_offsets(list(map(len, records)))
            token_offsets = token_offset + doc_offsets + np.arange(len(doc_offsets))
            byte_offset, token_offset = byte_offsets[-1], token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "shard": pa.repeat(name, len(records)),
                    "offset": byte_offsets[:-1],
                    "size": np.diff(byte_offsets),
                    "start": token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                }
            )
            if byte_offset >= shard_bytes:
                return


def _result_schema(packed: bool) -> str:
    return (
        f"doc_id bigint, start bigint, token_ids {'binary' if packed else 'array<int>'}"
    )


def _to_record_batches(
    records: Iterator[tuple[int, bytes]], id_type: np.dtype, packed: bool
) -> Iterator[pa.RecordBatch]:
    """Decode (start, payload) pairs into record batches, about `SLICE_BYTES` at a time."""
    while True:
        doc_ids, starts, sequences, n_bytes = [], [], [], 0
        for start, payload in records:
            (doc_id,) = struct.unpack_from("<q", payload)
            doc_ids.append(None if doc_id == NULL_ID else doc_id)
            starts.append(start)
            sequences.append(
                np.frombuffer(payload, id_type, offset=DOC_ID_BYTES).astype("<i4")
            )
            n_bytes += len(payload)
            if n_bytes >= SLICE_BYTES:
                break
        if not starts:
            return
        if packed:
            token_ids = pa.array([ids.tobytes() for ids in sequences])
        else:
            token_ids = to_list_array(
                lengths_to_offsets(list(map(len, sequences))), np.concatenate(sequences)
            )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": starts,
                "token_ids": token_ids,
            }
        )
