"""Parallel extraction of ZIP archives of any size.

An archive's central directory gives the offset of each member. Members are grouped into byte
ranges, and each task seeks to its range and decompresses only that. The first pass verifies and
hashes the members, joins on names and checksums find those missing from bronze, and a second pass
extracts them. Whole archives are never loaded into rows, and no broadcast is needed.
"""

import hashlib
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from garoa.operators.relational import last_per_key
from garoa.schemas import INT, LONG, TEXT, build_schema
from garoa.session import materialize
from garoa.sources import archives, bronze
from garoa.sources.archives import (
    DAMAGE,
    EXTRACTED,
    VERSION,
    to_record_batches,
    failure,
    iter_rows,
)
from garoa.sources.storage import exists
from garoa.sources.task_files import can_open, open_seekable

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Compressed bytes per range. Station files decompress to about five times this size.
RANGE_BYTES = 16 << 20

# One row per member, plus an archive-level row (null position) with the central directory checksum.
_ENTRIES = build_schema(
    build_schema(archive_name=TEXT, uri=TEXT, position=INT, member_name=TEXT),
    build_schema(offset=LONG, packed_bytes=LONG, sha256=TEXT, error=TEXT),
)


def list_archive_files(spark: SparkSession, path: str) -> DataFrame | None:
    """Return the name and ``uri`` of each file at ``path``, or ``None`` if tasks cannot open it."""
    files = spark.read.format("binaryFile").load(path)
    name = substring_index("path", "/", -1)
    uri = col("_metadata.file_path")
    listing = files.select(name.alias("archive_name"), uri.alias("uri"))
    return listing if all(can_open(row["uri"]) for row in listing.take(1)) else None


def extract_new_files(
    files: DataFrame, catalog: DataFrame, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return the ``EXTRACTED`` rows that are missing from the bronze table at ``path``.

    ``files`` comes from :func:`list_archive_files`. One corrupt member makes its whole archive
    unreadable. Such archives are retried on every run, because an intact download has the same
    central directory. For archives that are already fully loaded, only that directory is read.
    """
    spark = files.sparkSession
    entries = materialize(_flat_map_rows(files, _read_zip_directory, _ENTRIES))
    checksums = entries.filter(isnull("position")).select("archive_name", "sha256")
    to_extract = bronze.find_archives_to_extract(checksums, catalog, path)
    if exists(spark, path):
        to_extract = to_extract.union(
            archives.unreadable_archives(
                bronze.read_archive_manifest(spark, path)
            ).drop("error")
        )
    entries = materialize(entries.join(to_extract, "archive_name", "left_semi"))

    members = entries.filter(isnotnull("position"))
    members = materialize(
        _flat_map_rows(_group_by_range(members, range_bytes), _hash_members, _ENTRIES)
    )
    candidates = archives.candidate_codes(members)
    codes = candidates.groupBy("archive_name").agg(
        collect_set("station_id").alias("codes")
    )
    archive_status = (
        entries.filter(isnull("position"))
        .union(members.withColumn("sha256", lit(None)))
        .groupBy("archive_name")
        .agg(F.max("sha256").alias("sha256"), F.min("error").alias("error"))
    )
    manifest = archive_status.join(codes, "archive_name", "left").withColumn(
        "codes", when(isnull("error"), sort_array(coalesce("codes", array())))
    )

    matches = candidates.join(archives.file_names(catalog), "station_id")
    first_matches = last_per_key(
        matches, ["archive_name", "station_id"], [-col("position")]
    )
    valid_members = first_matches.join(
        archive_status.filter(isnull("error")), "archive_name", "left_semi"
    )
    new_members = valid_members.join(
        bronze.current_versions(spark, path), list(VERSION), "left_anti"
    )
    extracted = _flat_map_rows(
        _group_by_range(materialize(new_members), range_bytes), _read_members, EXTRACTED
    )
    return extracted.union(manifest.to(EXTRACTED))


def _group_by_range(members: DataFrame, range_bytes: int) -> DataFrame:
    """Group ``members`` by starting byte range, with about one partition per ``range_bytes``."""
    (total_bytes,) = members.agg(F.sum("packed_bytes")).first()
    sorted_members = sort_array(
        collect_list(struct("position", *members.drop("position").columns))
    )
    return (
        members.withColumn("range", floor(col("offset") / range_bytes))
        .repartitionByRange((total_bytes or 0) // range_bytes + 1, "uri", "range")
        .groupBy("uri", "range")
        .agg(sorted_members.alias("members"))
        .drop("range")
    )


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterator[dict]], schema: StructType
) -> DataFrame:
    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            (record for row in iter_rows(batches) for record in func(**row)), schema
        )

    return df.mapInArrow(map_batches, schema)


class ArchiveIOError(Exception):
    """Raised when a file system error occurs while reading an archive."""


class _ArchiveReader(io.RawIOBase):
    """File wrapper for ``zipfile`` whose read errors fail the task, not count as corruption."""

    def __init__(self, uri: str) -> None:
        self._uri, self._stream = uri, open_seekable(uri)
        self.tell, self.close = self._stream.tell, self._stream.close

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self.tell(), self._stream.size())[whence]
        if position < 0:
            raise OSError("cannot seek before the start")
        return self._stream.seek(position)

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._stream.read(size)
        except OSError as error:
            raise ArchiveIOError(f"cannot read {self._uri}") from error


def _read_zip_directory(archive_name: str, uri: str) -> Iterator[dict]:
    with _ArchiveReader(uri) as source:
        try:
            members = zipfile.ZipFile(source).infolist()
        except DAMAGE as error:
            yield failure(archive_name, error)
            return
    digest = hashlib.sha256()
    for position, member in enumerate(members, start=1):
        digest.update(ascii((member.filename, member.file_size, member.CRC)).encode())
        yield {
            "archive_name": archive_name,
            "uri": uri,
            "position": position,
            "member_name": member.filename,
            "offset": member.header_offset,
            "packed_bytes": member.compress_size,
        }
    yield {"archive_name": archive_name, "sha256": digest.hexdigest()}


def _hash_members(uri: str, members: list[dict]) -> Iterator[dict]:
    with _ArchiveReader(uri) as source:
        archive = zipfile.ZipFile(source)
        for member in members:
            try:
                with archive.open(archive.infolist()[member["position"] - 1]) as stream:
                    result = {
                        "sha256": hashlib.file_digest(stream, "sha256").hexdigest()
                    }
            except DAMAGE as error:
                result = failure(member["archive_name"], error)
            yield member | result


def _read_members(uri: str, members: list[dict]) -> Iterator[dict]:
    with _ArchiveReader(uri) as source:
        archive = zipfile.ZipFile(source)
        for member in members:
            content = archive.read(archive.infolist()[member["position"] - 1])
            if hashlib.sha256(content).hexdigest() != member["sha256"]:
                raise OSError(f"{uri} changed while it was being read")
            yield member | {"size_bytes": len(content), "content": content}
