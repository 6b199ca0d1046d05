"""Read and write bit-packed token ids, using the minimum bit width for the vocabulary.

A directory contains shards in ascending ``doc_id`` order, and a Parquet ``manifest`` that is written
last and records where each shard starts. A shard is little-endian throughout:

    header  the magic ``TLTOKEN1``, bits per id (uint32), ids per block (uint32)
    blocks  ids packed least significant bit first; blocks are byte-aligned, and only the last may be partial
    index   the file offset of each block and of the index, each document's id, and the position of
            each document's first token followed by the end position (all int64)
    footer  the block count and the document count (int64)

Executors write and read the shards through ``pyarrow.fs``, so the directory must be on a file system
that it supports: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, make_valid_utf8, xxhash64

from threatlens.llm.arrays import to_binary_array, lengths_to_offsets, run_starts
from threatlens.llm.tasks import Columns, frugally, map_batches, text_slices
from threatlens.llm.tokens import encoder_for, broadcast_tokenizer
from threatlens.sources.locations import Location, PathLike

MAGIC = b"TLTOKEN1"
IDS_PER_BLOCK, IDS_PER_READ = 2**16, 2**20
MANIFEST = "manifest"

_HEADER = struct.Struct("<8sII")
_FOOTER = struct.Struct("<qq")
_SHARDS_SCHEMA = (
    "shard string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ``ids``. Eight ids fill exactly ``bits`` bytes, so each of eight lanes has a fixed offset and shift."""
    lanes = (
        np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8).T.astype(np.uint64, order="C")
    )
    packed = np.zeros((bits, lanes.shape[1]), np.uint8)
    for lane, values in enumerate(lanes):
        first_byte, shift = divmod(lane * bits, 8)
        for byte in range((shift + bits + 7) // 8):
            packed[first_byte + byte] |= (values << shift >> 8 * byte).astype(np.uint8)
    return packed.T.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_bits(data: bytes, bits: int, first_bit: int, count: int) -> np.ndarray:
    """Unpack ``count`` ids starting at ``first_bit``, extracting each from the 64-bit word at its first byte."""
    bit_offsets = np.arange(first_bit, first_bit + count * bits, bits)
    int64_view = np.ndarray(len(data), "<i8", data + bytes(8), strides=(1,))
    return (int64_view[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << bits) - 1).astype(
        "<u4"
    )


class Shard:
    """Random-access reader for an open shard. The index is loaded up front; token ids are read on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, self.bits, self._ids_per_block = _HEADER.unpack(
            file.read_at(_HEADER.size, 0)
        )
        if magic != MAGIC:
            raise ValueError("not a shard of token ids")
        index_end = file.size() - _FOOTER.size
        n_blocks, n_documents = _FOOTER.unpack(file.read_at(_FOOTER.size, index_end))
        index_size = 8 * (n_blocks + 1 + 2 * n_documents + 1)
        index = np.frombuffer(file.read_at(index_size, index_end - index_size), "<i8")
        self._offsets, self.doc_ids, self.bounds = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_documents]
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return this shard's token ids at positions ``[start, end)``."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"the shard has {self.bounds[-1]} ids")
        chunks = [np.zeros(0, "<u4")]
        while start < end:
            block, index_in_block = divmod(start, self._ids_per_block)
            count = min(end - start, self._ids_per_block - index_in_block)
            byte_offset, bit_offset = divmod(index_in_block * self.bits, 8)
            data = self._file.read_at(
                (bit_offset + count * self.bits + 7) // 8,
                self._offsets[block] + byte_offset,
            )
            chunks.append(unpack_bits(data, self.bits, bit_offset, count))
            start += count
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this ``doc_id``."""
        doc_index = np.searchsorted(self.doc_ids, doc_id)
        if doc_id not in self.doc_ids[doc_index : doc_index + 1]:
            raise KeyError(doc_id)
        return self.ids(self.bounds[doc_index], self.bounds[doc_index + 1])


@contextmanager
def open_shard(uri: str) -> Iterator[Shard]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        yield Shard(file)


def write_token_files(
    documents: DataFrame, path: PathLike, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new directory in ``doc_id`` order.

    A null or empty text produces only ``end_id``. Rows with duplicate ids are all written, in a deterministic
    order; rows with a null id are dropped. Other columns are ignored. An empty table produces an empty
    manifest. Each shard is renamed into place only once it is complete, so tasks are safe to retry.
    """
    spark = documents.sparkSession
    directory = Location(spark, path)
    if directory.names():
        raise FileExistsError(f"{directory.path} isn't empty")
    if not 0 <= end_id < 2**32:
        raise ValueError("end_id must fit 32 bits without a sign")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    bits = max(encoder_for(tokenizer.value).largest_id, end_id, 1).bit_length()
    texts = documents.select(col("doc_id").cast("long"), "text").filter(
        isnotnull("doc_id")
    )
    sorted_texts = texts.orderBy("doc_id", xxhash64("text")).withColumn(
        "text", make_valid_utf8("text")
    )
    write_partition = partial(
        _write_shard, directory.make_folder().uri(), tokenizer, end_id, bits
    )
    shards = map_batches(sorted_texts, write_partition, _SHARDS_SCHEMA)
    # The unpartitioned window sees only one row per task, regardless of corpus size.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    with frugally(spark):
        shards.withColumn("start", start).write.parquet((directory / MANIFEST).path)


def read_token_files(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    directory = Location(spark, path)
    shards = spark.read.parquet((directory / MANIFEST).path).select("shard", "start")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        shards.repartition(max(shards.count(), 1)),
        partial(_read_shards, directory.uri()),
        schema,
    )


def read_document(spark: SparkSession, path: PathLike, doc_id: int) -> np.ndarray:
    """Return one document's token ids, reading only the manifest, one shard index and the document's bytes."""
    directory = Location(spark, path)
    candidate_shards = spark.read.parquet((directory / MANIFEST).path).filter(
        col("last_doc_id") >= doc_id
    )
    shard_name = candidate_shards.agg(F.min("shard")).first()[0]
    if shard_name is None:
        raise KeyError(doc_id)
    with open_shard((directory / shard_name).uri()) as shard:
        return shard.document(doc_id)


def _write_shard(
    uri: str,
    tokenizer: Broadcast,
    end_id: int,
    bits: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    slices = text_slices(batches)
    if (first_slice := next(slices, None)) is None:
        return
    fs, directory = FileSystem.from_uri(uri)
    shard_name = f"shard-{TaskContext.get().partitionId():09d}.bin"
    temp_path = f"{directory}/.{uuid4().hex}.tmp"
    block_offsets = [_HEADER.size]
    doc_ids = []
    lengths = []
    buffer = np.zeros(0, np.uint32)
    with fs.open_output_stream(temp_path) as out:
        out.write(_HEADER.pack(MAGIC, bits, IDS_PER_BLOCK))
        for rows in chain([first_slice], slices):
            ids, doc_offsets = encoder_for(tokenizer.value).encode(rows["text"])
            doc_ids.append(rows["doc_id"].to_numpy().copy())
            lengths.append(np.diff(doc_offsets) + 1)
            buffer = np.concatenate([buffer, np.insert(ids, doc_offsets[1:], end_id)])
            while len(buffer) > IDS_PER_BLOCK:
                block_offsets.append(
                    block_offsets[-1]
                    + out.write(pack_bits(buffer[:IDS_PER_BLOCK], bits))
                )
                buffer = buffer[IDS_PER_BLOCK:]
        block_offsets.append(block_offsets[-1] + out.write(pack_bits(buffer, bits)))
        doc_ids, doc_offsets = np.concatenate(doc_ids), lengths_to_offsets(
            np.concatenate(lengths)
        )
        out.write(
            np.concatenate([block_offsets, doc_ids, doc_offsets])
            .astype("<i8")
            .tobytes()
        )
        out.write(_FOOTER.pack(len(block_offsets) - 1, len(doc_ids)))
    fs.move(temp_path, f"{directory}/{shard_name}")
    yield {
        "shard": [shard_name],
        "first_doc_id": doc_ids[:1],
        "last_doc_id": doc_ids[-1:],
        "n_documents": [len(doc_ids)],
        "n_tokens": doc_offsets[-1:],
    }


def _read_shards(uri: str, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_shard(f"{uri}/{entry['shard']}") as shard:
            batch_starts = np.flatnonzero(run_starts(shard.bounds[1:] // IDS_PER_READ))
            for start, end in pairwise([*batch_starts, len(shard.doc_ids)]):
                doc_offsets = shard.bounds[start : end + 1]
                yield {
                    "doc_id": shard.doc_ids[start:end],
                    "start": entry["start"] + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": to_binary_array(
                        shard.ids(doc_offsets[0], doc_offsets[-1]),
                        doc_offsets - doc_offsets[0],
                    ),
                }
