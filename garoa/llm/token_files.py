"""Store a corpus as compact binary files of token ids, sorted by ascending ``doc_id``.

Token ids are replaced by their corpus-wide frequency rank, so the 256 most frequent take one
byte, and the ranks are encoded with ``stream_vbyte``. Each file is self-contained.
All numbers are little-endian:

    file   "GTOK0001", uint32 vocabulary size, that many uint32 token ids in rank order, blocks
    block  uint32 document count, uint32 data byte count, uint32 CRC-32 of the rest of the block;
           per document int64 doc_id, uint32 token count, uint8 flag for a non-null doc_id;
           control bytes; data bytes

The Parquet table ``manifest`` in the same directory lists each file and its starting token offset.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import ArrayType

from garoa.llm import stream_vbyte
from garoa.llm.arrays import (
    unpack_list_array,
    build_list_array,
    lengths_to_offsets,
    build_string_array,
)
from garoa.llm.corpus import (
    WorkerCachedTokenizer,
    build_record_batch,
    scratch_dir,
    text_slices,
    select_texts,
)
from garoa.llm.files import create, create_output_dir, open_seekable, task_file_name
from garoa.llm.text_encoder import TextEncoder
from garoa.schemas import BYTES, INT, LONG, TEXT, build_schema
from garoa.session import materialize
from garoa.sources.storage import qualify_path

_MAGIC = b"GTOK0001"
_FILE_HEAD, _BLOCK_HEAD = "<8sI", "<III"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "?")])
# Larger blocks have a smaller fraction of distinct words to tokenize.
_BLOCK_TEXT_BYTES = 6 << 20

# Ids are staged in compressed Arrow files until ranks are known. Each file yields a row of counts.
_STAGING_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
_STAGED_FILES_SCHEMA = build_schema(file=TEXT, counts=ArrayType(LONG))
_WRITTEN_FILES_SCHEMA = build_schema(
    file=TEXT, n_docs=LONG, n_tokens=LONG, n_bytes=LONG
)
_MANIFEST_SCHEMA = build_schema(_WRITTEN_FILES_SCHEMA, start=LONG)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, write the files and return their manifest.

    A file is closed once it reaches ``file_tokens`` tokens. A null or empty text produces only
    ``end_id``. Every row is written: null ``doc_id`` values sort first, and duplicates are ordered
    by text. Empty input produces no token files.
    """
    spark = docs.sparkSession
    output_dir = create_output_dir(spark, path)
    encoder = WorkerCachedTokenizer(
        spark, lambda file: TextEncoder(file, end_id), tokenizer_path
    )
    with scratch_dir(spark) as staging_path:
        staging_dir = qualify_path(spark, staging_path)
        staged_files = _write_staging_files(
            select_texts(docs), staging_dir, encoder, file_tokens
        )
        written_files = _write_rank_encoded_files(
            staged_files, staging_dir, output_dir, _rank_by_frequency(staged_files)
        )
        # There is only one row per file, so the unpartitioned window fits in one task.
        start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
        written_files.withColumn("start", start).write.parquet(f"{output_dir}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read ``n_docs``, ``n_tokens``, ``n_bytes`` and the ``start`` token offset per ``file``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and ``ids``.

    With ``packed``, ``ids`` holds little-endian uint32 bytes, the layout a training loop
    memory-maps, instead of an array. A corrupt or truncated file fails the job.
    """
    input_dir = qualify_path(spark, path)
    ids_type = BYTES if packed else ArrayType(INT)
    schema = build_schema(doc_id=LONG, start=LONG, n_tokens=LONG, ids=ids_type)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_row in (row for batch in batches for row in batch.to_pylist()):
            start = manifest_row["start"]
            for entries, ids in _read_blocks(
                f"{input_dir}/{manifest_row['file']}", manifest_row["n_bytes"]
            ):
                offsets = lengths_to_offsets(entries["n_tokens"])
                if packed:
                    ids_column = build_string_array(
                        ids.view(np.uint8), 4 * offsets
                    ).view(pa.large_binary())
                else:
                    ids_column = build_list_array(ids.view(np.int32), offsets)
                yield build_record_batch(
                    schema,
                    doc_id=pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                    start=start + offsets[:-1],
                    n_tokens=np.diff(offsets),
                    ids=ids_column,
                )
                start += len(ids)

    return _repartition_by_file(read_manifest(spark, path)).mapInArrow(
        read_partition, schema
    )


def _repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition to about one file per task, so task retries are cheap."""
    return files.repartitionByRange(max(files.count(), 1), "file")


def _write_staging_files(
    texts: DataFrame,
    staging_dir: str,
    encoder: WorkerCachedTokenizer[TextEncoder],
    file_tokens: int,
) -> DataFrame:
    """Sort and tokenize the texts, stage their ids and return per-file token frequencies."""

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = text_slices(batches, _BLOCK_TEXT_BYTES)
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
        for file_index, first_slice in enumerate(slices):
            file_name = task_file_name(file_index, "")
            total_counts = np.zeros(0, np.int64)
            with (
                create(f"{staging_dir}/{file_name}") as stream,
                pa.ipc.new_stream(stream, _STAGING_SCHEMA, options=options) as writer,
            ):
                for batch in chain([first_slice], slices):
                    ids, offsets = encoder.get().encode(batch["text"])
                    writer.write(
                        pa.record_batch(
                            [batch["doc_id"], build_list_array(ids, offsets)],
                            _STAGING_SCHEMA,
                        )
                    )
                    counts = np.bincount(ids, minlength=len(total_counts))
                    total_counts = counts + np.pad(
                        total_counts, (0, len(counts) - len(total_counts))
                    )
                    if total_counts.sum() >= file_tokens:
                        break
            yield build_record_batch(
                _STAGED_FILES_SCHEMA, file=[file_name], counts=[total_counts]
            )

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    staging_df = sorted_texts.mapInArrow(write_partition, _STAGED_FILES_SCHEMA)
    staged_files = materialize(staging_df)
    # The sort's shuffle files are as large as the corpus and are not needed after the checkpoint.
    staging_df.rdd.cleanShuffleDependencies(blocking=True)
    return staged_files


def _write_rank_encoded_files(
    staged_files: DataFrame, staging_dir: str, output_dir: str, ranked_ids: np.ndarray
) -> DataFrame:
    """Convert each staging file to a token file, preserving the sort order of the file names."""

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = np.zeros(ranked_ids.max(initial=0) + 1, np.uint32)
        ranks[ranked_ids] = np.arange(len(ranked_ids))
        for staged_name in (
            name for batch in batches for name in batch["file"].to_pylist()
        ):
            file_name = f"{staged_name}-{uuid.uuid4().hex[:8]}.tok"
            n_docs = 0
            n_tokens = 0
            with (
                open_seekable(f"{staging_dir}/{staged_name}") as stream,
                create(f"{output_dir}/{file_name}") as out,
            ):
                out.write(
                    struct.pack(_FILE_HEAD, _MAGIC, len(ranked_ids))
                    + ranked_ids.tobytes()
                )
                for staged_batch in pa.ipc.open_stream(stream):
                    ids, offsets = unpack_list_array(staged_batch["ids"])
                    out.write(
                        _pack_block(
                            staged_batch["doc_id"], np.diff(offsets), ranks.take(ids)
                        )
                    )
                    n_docs, n_tokens = n_docs + len(staged_batch), n_tokens + len(ids)
                n_bytes = out.tell()
            yield build_record_batch(
                _WRITTEN_FILES_SCHEMA,
                file=[file_name],
                n_docs=[n_docs],
                n_tokens=[n_tokens],
                n_bytes=[n_bytes],
            )

    return _repartition_by_file(staged_files.select("file")).mapInArrow(
        write_partition, _WRITTEN_FILES_SCHEMA
    )


def _rank_by_frequency(staged_files: DataFrame) -> np.ndarray:
    """Return observed token ids, most frequent first. The collect is bounded by vocabulary size."""
    counts = staged_files.select(posexplode("counts").alias("id", "count")).filter(
        col("count") > 0
    )
    total_counts = counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    ranked = total_counts.sort_by([("count", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy().astype("<u4")


def _pack_block(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    entries = np.empty(len(doc_ids), _ENTRY_DTYPE)
    entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
    entries["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    entries["n_tokens"] = lengths
    control, data = stream_vbyte.encode(ranks)
    body = entries.tobytes() + control + data
    return struct.pack(_BLOCK_HEAD, len(entries), len(data), zlib.crc32(body)) + body


def _read_blocks(
    uri: str, expected_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document entries and token ids of each block."""
    with open_seekable(uri) as stream:

        def read_header(fmt: str) -> tuple:
            return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))

        magic, vocab_size = read_header(_FILE_HEAD)
        if magic != _MAGIC or stream.size() != expected_size:
            raise ValueError(f"{uri} is not the token file that the manifest lists")
        ranked_ids = np.frombuffer(stream.read(4 * vocab_size), "<u4")
        while stream.tell() < expected_size:
            n_docs, data_bytes, checksum = read_header(_BLOCK_HEAD)
            entries = np.frombuffer(
                stream.read(n_docs * _ENTRY_DTYPE.itemsize), _ENTRY_DTYPE
            )
            n_tokens = int(entries["n_tokens"].sum())
            control, data = stream.read(
                stream_vbyte.control_size(n_tokens)
            ), stream.read(data_bytes)
            if zlib.crc32(entries.tobytes() + control + data) != checksum:
                raise ValueError(f"{uri} is damaged before byte {stream.tell()}")
            yield entries, ranked_ids.take(stream_vbyte.decode(control, data, n_tokens))
