"""Store web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory of ``*.warc.zst`` bundles, each written by one task, and the Parquet table
``index``, which maps every record id to its bundle, frame and offset in that frame. Reading a
record therefore decompresses only one frame. Payloads are deduplicated: a shared payload is stored
once, and the other pages get revisit records that refer to it.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, length, lit, nullif, sha2
from pyspark.sql.pandas.types import to_arrow_schema

from garoa.llm.corpus import stored, text_or_empty, text_slices
from garoa.llm.files import create, create_output_dir, open_seekable, task_file_name
from garoa.llm.seekable_zstd import FrameReader, FrameWriter
from garoa.operators.relational import broadcast_if_small
from garoa.schemas import BYTES, INT, LONG, TEXT, build_schema
from garoa.sources.storage import qualify_path

_INDEX_SCHEMA = build_schema(
    record_id=TEXT, page_id=LONG, bundle=TEXT, frame=INT, offset=INT
)
_RECORDS_SCHEMA = build_schema(
    record_id=TEXT,
    page_id=LONG,
    url=TEXT,
    record_type=TEXT,
    payload=BYTES,
    payload_bytes=LONG,
    payload_digest=TEXT,
    refers_to=LONG,
    refers_to_record=TEXT,
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))
# A bundle's index entries are buffered in memory until it is closed.
_BUNDLE_RECORDS = 200_000


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the index.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id gets the
    response record and the others get revisit records. Null HTML becomes an empty payload, and a
    payload larger than a frame gets its own frame. A null URL is written as ``about:blank``;
    spaces, control characters and non-ASCII characters in a URL are percent-encoded. Duplicate rows
    produce duplicate records. A page with a null id can be a revisit, but never the target of one.
    Empty input produces no bundles.
    """
    spark = pages.sparkSession
    output_dir = create_output_dir(spark, path)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in text_slices(batches, column="payload")
            for row in batch.to_pylist()
        )
        for bundle_index, first_row in enumerate(rows):
            bundle_name = task_file_name(bundle_index, ".warc.zst")
            index_entries = []
            with create(f"{output_dir}/{bundle_name}") as stream:
                writer = FrameWriter(stream, frame_bytes)
                for page in chain([first_row], rows):
                    record_id = _record_id(page["page_id"], page["digest"])
                    location = writer.add(_format_record(record_id, date, **page))
                    index_entries.append(
                        (record_id, page["page_id"], bundle_name, *location)
                    )
                    if (
                        stream.tell() >= bundle_bytes
                        or len(index_entries) == _BUNDLE_RECORDS
                    ):
                        break
                writer.finish()
            yield pa.record_batch(
                list(zip(*index_entries)), schema=to_arrow_schema(_INDEX_SCHEMA)
            )

    pages_with_originals = _with_originals(pages, min_revisit_bytes)
    pages_with_originals.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{output_dir}/index"
    )
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``record_id``, ``page_id``, ``bundle``, ``frame`` and ``offset``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse every record. A large bundle's frames are distributed across tasks.

    ``payload_bytes`` and ``payload_digest`` (SHA-256 in hex) describe the full payload. A revisit
    has a null ``payload``; ``refers_to`` and ``refers_to_record`` hold the page id and record id of
    the original response. A corrupt frame fails the job.
    """
    frames = read_index(spark, path).select("bundle", "frame").distinct()
    return _read_frames(
        frames.withColumn("offsets", lit(None).cast("array<int>")), path
    )


def fetch_records(record_ids: DataFrame, path: str) -> DataFrame:
    """Like ``read_archive``, but read only the frames and records for the given ``record_id``s."""
    index_entries = read_index(record_ids.sparkSession, path).join(
        record_ids, "record_id", "left_semi"
    )
    frames = index_entries.groupBy("bundle", "frame").agg(
        collect_list("offset").alias("offsets")
    )
    return _read_frames(frames, path)


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``, the id of the page each row duplicates. Groups by digest, not payload."""
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    duplicate_digests = stored(
        pages.where(length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    joined = pages.join(broadcast_if_small(duplicate_digests), "digest", "left")
    return joined.withColumn("original", nullif("original", "page_id"))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _format_record(
    record_id: str,
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    is_revisit = original is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _PRINTABLE) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse a WARC or HTTP header and return its fields and end offset."""
    end = data.index(_BLANK_LINE, start)
    lines = data[start:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _parse_record(data: bytes, start: int) -> tuple[dict, int]:
    """Parse the record at ``start`` and return it with the offset of the next record."""
    fields, block_start = _parse_header(data, start)
    http_headers, payload_start = _parse_header(data, block_start)
    end = block_start + int(fields["Content-Length"])
    if not (data.startswith(b"WARC/1.", start) and data.startswith(_BLANK_LINE, end)):
        raise ValueError(f"no whole WARC record at offset {start}")

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    record = {
        "record_id": fields["WARC-Record-ID"],
        "page_id": get_int_field("Page-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload": (
            data[payload_start:end] if fields["WARC-Type"] == "response" else None
        ),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to": get_int_field("Refers-To-Page-ID"),
        "refers_to_record": fields.get("WARC-Refers-To"),
    }
    return record, end + len(_BLANK_LINE)


def _parse_frame(data: bytes, offsets: list[int] | None) -> list[dict]:
    if offsets is not None:
        return [_parse_record(data, offset)[0] for offset in offsets]
    records, offset = [], 0
    while offset < len(data):
        record, offset = _parse_record(data, offset)
        records.append(record)
    return records


def _read_frames(frames: DataFrame, path: str) -> DataFrame:
    """Read the records at each frame's ``offsets``, or the whole frame if ``offsets`` is null."""
    spark = frames.sparkSession
    input_dir = qualify_path(spark, path)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for bundle, bundle_rows in groupby(rows, itemgetter("bundle")):
            with open_seekable(f"{input_dir}/{bundle}") as stream:
                reader = FrameReader(stream)
                for row in bundle_rows:
                    records = _parse_frame(reader.frame(row["frame"]), row["offsets"])
                    yield pa.RecordBatch.from_pylist(
                        records, to_arrow_schema(_RECORDS_SCHEMA)
                    )

    repartitioned = frames.repartition(
        spark.sparkContext.defaultParallelism * 2, "bundle", "frame"
    )
    return repartitioned.sortWithinPartitions("bundle", "frame").mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )
