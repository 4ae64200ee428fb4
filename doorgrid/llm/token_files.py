"""Store token ids in binary shard files as compressed bit or byte planes.

A shard's token ids are split into fixed-size chunks. Each chunk is transposed into planes to group
bits of equal significance, and each plane is compressed with zstandard. The shard layout is::

    the planes of chunk 0, least significant first; the planes of chunk 1; ...
    the chunk index: each plane's start offset and the final end offset, as 64-bit integers
    the document index: an Arrow stream of doc_id and n_tokens
    the trailer (see ``TRAILER_FORMAT``)

All numbers are little-endian. Tasks write shards under unique names, then Spark commits the
Parquet table ``manifest``. Readers use only the listed shards, so failed tasks' files are ignored.
"""

import json
import math
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from doorgrid.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    to_bytes_and_offsets,
    iter_row_slices,
)
from doorgrid.llm.documents import select_id_and_text
from doorgrid.llm.tokenizing import TOKEN_ID_DTYPE, encode_batches, broadcast_encoder
from doorgrid.storage.files import Folder
from doorgrid.storage.partitioned import estimate_size_bytes

MAGIC = b"PLANES01"
# Token count, tokens per chunk, bits per plane, plane count, offsets of both indexes, and MAGIC.
TRAILER_FORMAT = "<QIHHQQ8s"

_STORED_BYTES_PER_TASK = 128 * 1024 * 1024
_MAX_TASKS = 2**21


@dataclass(frozen=True)
class PlaneLayout:
    """Layout of a chunk of ``chunk_ids`` token ids: ``count`` planes of 1 or 8 ``bits`` each."""

    chunk_ids: int
    bits: int
    count: int

    def split(self, ids: np.ndarray) -> Iterator[np.ndarray]:
        for plane_index in range(self.count):
            values = (ids >> plane_index * self.bits).astype(np.uint8)
            yield values if self.bits == 8 else np.packbits(values & 1)

    def join(self, planes: list[bytes], n_ids: int) -> np.ndarray:
        ids = np.zeros(n_ids, TOKEN_ID_DTYPE)
        for plane_index, plane_bytes in enumerate(planes):
            values = np.frombuffer(plane_bytes, np.uint8)
            values = values if self.bits == 8 else np.unpackbits(values, count=n_ids)
            ids |= values.astype(TOKEN_ID_DTYPE) << plane_index * self.bits
        return ids


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    plane_bits: int = 8,
    chunk_ids: int = 2**16,
    shard_ids: int = 2**26,
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, and write tokens in ascending doc_id order.

    Returns the manifest: one row per ``shard`` with its ``first_id``, ``last_id``, ``n_docs``,
    ``n_tokens`` and ``n_bytes``. Shard names sort in doc_id order. Shards roll over at a document
    boundary soon after ``shard_ids`` tokens. ``path`` must not already contain a manifest.

    A null or empty text produces only ``eos_id``. Null doc_ids sort first, rows with duplicate
    doc_ids are all written in a deterministic order, and other columns are ignored. Empty input
    produces no shards.
    """
    if plane_bits not in (1, 8):
        raise ValueError("a plane has 1 or 8 bits")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    bit_width = max(eos_id, _get_max_token_id(tokenizer_file)).bit_length()
    layout = PlaneLayout(chunk_ids, plane_bits, math.ceil(bit_width / plane_bits))
    folder = Folder(docs.sparkSession, path)
    folder.create()
    uri = folder.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_file_system(uri)
        encoded = encode_batches(batches, get_encoder, eos_id)
        for shard_index, first_batch in enumerate(encoded):
            name = f"{TaskContext.get().partitionId():07}-{shard_index:05}-{uuid.uuid4().hex}.planes"
            with fs.open_output_stream(f"{root}/{name}") as stream:
                writer = ShardWriter(stream, layout)
                for doc_ids, packed_ids in chain([first_batch], encoded):
                    writer.add(doc_ids, packed_ids)
                    if writer.n_ids >= shard_ids:
                        break
                entry = writer.finish()
            yield pa.record_batch({"shard": [name], **entry})

    texts = select_id_and_text(docs, id_col, text_col)
    sort_keys = ("doc_id", xxhash64("text"))
    id_type = texts.dtypes[0][1]
    schema = f"shard string, first_id {id_type}, last_id {id_type}"
    (
        texts.repartitionByRange(_estimate_write_tasks(docs), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition, f"{schema}, n_docs long, n_tokens long, n_bytes long"
        )
        .write.parquet(folder.path("manifest"))
    )
    return docs.sparkSession.read.parquet(folder.path("manifest"))


def read_tokens(
    spark: SparkSession, path: str, between: tuple | None = None
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` is a binary value of
    little-endian unsigned 32-bit integers. If ``between`` gives an inclusive doc_id range,
    only the shards and chunks that contain those documents are read.
    """
    folder = Folder(spark, path)
    uri = folder.uri()
    manifest = spark.read.parquet(folder.path("manifest"))
    shard_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards = manifest.withColumn("start", shard_offset)
    if between:
        shards = shards.filter(
            (col("last_id") >= between[0]) & (col("first_id") <= between[1])
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_file_system(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['shard']}") as file:
                yield from ShardReader(file).documents(entry["start"], between)

    schema = f"doc_id {dict(manifest.dtypes)['first_id']}, start long, n_tokens long, ids binary"
    tasks = shards.select("shard", "start").repartitionByRange(
        max(manifest.count(), 1), "shard"
    )
    return tasks.mapInArrow(read_partition, schema)


class ShardWriter:
    """Streams documents into one shard, buffering less than a chunk of token ids between calls."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout):
        self._stream, self._planes = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._waiting = np.empty(0, TOKEN_ID_DTYPE)
        self._plane_borders = [0]
        self._documents: list[pa.RecordBatch] = []
        self.n_ids = 0

    def add(self, doc_ids: pa.Array, packed_ids: pa.BinaryArray) -> None:
        data, offsets = to_bytes_and_offsets(packed_ids)
        lengths = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
        # Copy the doc_ids, because a slice would keep the whole text batch in memory.
        doc_ids_copy = pa.concat_arrays([doc_ids])
        self._documents.append(
            pa.record_batch({"doc_id": doc_ids_copy, "n_tokens": lengths})
        )
        self.n_ids += int(lengths.sum())
        self._waiting = np.concatenate([self._waiting, data.view(TOKEN_ID_DTYPE)])
        while len(self._waiting) >= self._planes.chunk_ids:
            self._write_chunk()

    def finish(self) -> dict[str, pa.Array | list]:
        """Flush the last chunk, write the indexes and trailer, and return the manifest entry."""
        if len(self._waiting):
            self._write_chunk()
        self._stream.write(np.array(self._plane_borders, "<u8").tobytes())
        documents = pa.concat_batches(self._documents)
        doc_index_offset = self._stream.tell()
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, documents.schema, options=options) as writer:
            writer.write_batch(documents)
        self._stream.write(sink.getvalue())
        layout = self._planes.chunk_ids, self._planes.bits, self._planes.count
        index_offsets = self._plane_borders[-1], doc_index_offset
        self._stream.write(
            struct.pack(TRAILER_FORMAT, self.n_ids, *layout, *index_offsets, MAGIC)
        )
        id_range = pc.min_max(documents["doc_id"])
        return {
            "first_id": pa.repeat(id_range["min"], 1),
            "last_id": pa.repeat(id_range["max"], 1),
            "n_docs": [documents.num_rows],
            "n_tokens": [self.n_ids],
            "n_bytes": [self._stream.tell()],
        }

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._planes.chunk_ids])
        for plane in self._planes.split(chunk):
            self._stream.write(self._compressor.compress(plane))
            self._plane_borders.append(self._stream.tell())


class ShardReader:
    """Reads any range of a shard's token ids, decompressing only the overlapping chunks."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - struct.calcsize(TRAILER_FORMAT)
        trailer = (
            self._read(trailer_offset, file.size()) if trailer_offset >= 0 else b""
        )
        if not trailer.endswith(MAGIC):
            raise ValueError("this is not a complete token shard")
        self.n_ids, *layout, chunk_index_offset, doc_index_offset, _ = struct.unpack(
            TRAILER_FORMAT, trailer
        )
        self._planes = PlaneLayout(*layout)
        self._plane_borders = np.frombuffer(
            self._read(chunk_index_offset, doc_index_offset), "<u8"
        ).tolist()
        self._documents = pa.ipc.open_stream(
            self._read(doc_index_offset, trailer_offset)
        ).read_next_batch()
        self._decompressor = zstandard.ZstdDecompressor()

    def ids(self, start: int, end: int) -> np.ndarray:
        size = self._planes.chunk_ids
        chunks = [self._chunk(n) for n in range(start // size, math.ceil(end / size))]
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *chunks])[start % size :][
            : end - start
        ]

    def documents(
        self, shard_offset: int, between: tuple | None
    ) -> Iterator[pa.RecordBatch]:
        lengths = self._documents["n_tokens"].to_numpy()
        doc_index = self._documents.add_column(
            1, "start", shard_offset + np.cumsum(lengths) - lengths
        )
        if between:
            doc_id = doc_index["doc_id"]
            doc_index = doc_index.filter(
                pc.and_(
                    pc.greater_equal(doc_id, between[0]),
                    pc.less_equal(doc_id, between[1]),
                )
            )
        offsets = np.append(0, np.cumsum(doc_index["n_tokens"].to_numpy()))
        for span in iter_row_slices(offsets, SLICE_BYTES):
            batch = doc_index[span]
            batch_offsets = offsets[span.start : span.stop + 1] - offsets[span.start]
            start = batch["start"][0].as_py() - shard_offset
            ids = self.ids(start, start + int(batch_offsets[-1]))
            yield batch.append_column(
                "ids", to_binary_array(ids, batch_offsets * TOKEN_ID_DTYPE.itemsize)
            )

    def _chunk(self, index: int) -> np.ndarray:
        size = self._planes.chunk_ids
        n_planes = self._planes.count
        offsets = self._plane_borders[index * n_planes : (index + 1) * n_planes + 1]
        planes = [
            self._decompressor.decompress(self._read(*p))
            for p in zip(offsets, offsets[1:])
        ]
        return self._planes.join(planes, min(size, self.n_ids - index * size))

    def _read(self, start: int, end: int) -> bytes:
        return self._file.read_at(end - start, start)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _estimate_write_tasks(docs: DataFrame) -> int:
    """Return the shuffle partition count, or more if the input size is known and requires it."""
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required_tasks = estimate_size_bytes(docs) // _STORED_BYTES_PER_TASK
    return (
        max(shuffle_partitions, required_tasks)
        if required_tasks < _MAX_TASKS
        else shuffle_partitions
    )


def _get_max_token_id(tokenizer_file: str) -> int:
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    vocabulary = config["model"]["vocab"]
    ids = vocabulary.values() if isinstance(vocabulary, dict) else [len(vocabulary) - 1]
    return max([*ids, *(token["id"] for token in config["added_tokens"])])
