"""List and extract ZIP archives of station files.

Python is used only to open the archives inside Spark tasks, and an archive's bytes never leave the
task that read them. A single pass verifies every member and extracts those matching the catalog.
All other logic is expressed as joins on names.
"""

import hashlib
import io
import lzma
import math
import re
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat_ws,
    explode,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    sort_array,
    translate,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from garoa.schemas import BYTES, INT, LONG, TEXT, build_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING = build_schema(
    archive_name=TEXT, position=INT, member_name=TEXT, size_bytes=LONG, error=TEXT
)
# Each row is an extracted file or, if station_id is null, an archive's manifest row: its checksum
# and either the codes in its member names or the error that made it unreadable.
EXTRACTED = build_schema(
    build_schema(archive_name=TEXT, station_id=TEXT, member_name=TEXT, file_name=TEXT),
    build_schema(
        size_bytes=LONG, sha256=TEXT, codes=ArrayType(TEXT), error=TEXT, content=BYTES
    ),
)
# Key columns that identify a stored version of a file.
VERSION = ("archive_name", "station_id", "member_name", "file_name", "sha256")

# Limits the broadcast of station codes and file names to tens of megabytes.
STATIONS_PER_PASS = 500_000
# Station codes contain no underscore, so any token between two underscores is a candidate.
_CODE = "_([^_]+)(?=_)"

# Exceptions that zipfile raises for a truncated, corrupt, encrypted or unsupported archive.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_READ_BYTES = 1 << 20
# Matched members are buffered until their archive is verified. Those over this limit are re-read.
_HELD_BYTES = 256 << 20
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 10_000


def bronze_file_name(station_id: Column, municipio: Column) -> Column:
    """``T001_Vila_Alta___Sul_raw.csv``: each space and slash becomes an underscore."""
    return concat_ws("_", station_id, translate(municipio, " /", "__"), lit("raw.csv"))


def list_members(archives: DataFrame) -> DataFrame:
    """Return one row per member of each valid archive and one ``error`` row per unreadable one."""
    return archives.select("archive_name", "content").mapInArrow(
        _list_batches, _LISTING
    )


def unreadable_archives(listing: DataFrame) -> DataFrame:
    """Return the name and error of each unreadable archive in ``listing``."""
    return listing.where(col("error").isNotNull()).select("archive_name", "error")


def candidate_codes(listing: DataFrame) -> DataFrame:
    """Explode each member name into candidate ``station_id`` values (tokens between underscores).

    This makes matching an equi-join instead of a substring test of every name and station pair.
    """
    codes = array_distinct(regexp_extract_all("member_name", lit(_CODE), 1))
    return listing.withColumn("station_id", explode(codes))


def file_names(catalog: DataFrame) -> DataFrame:
    """Return the bronze ``file_name`` for each catalog station."""
    file_name = bronze_file_name(col("station_id"), col("municipio"))
    return catalog.select("station_id", file_name.alias("file_name"))


def member_inventory(listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """List every member with its matching stations and whether it would be extracted."""
    member_key = ["archive_name", "position"]
    matches = candidate_codes(listing).join(catalog, "station_id", "left_semi")
    codes = matches.groupBy(member_key).agg(
        sort_array(collect_set("station_id")).alias("codes")
    )
    first_matches = matches.groupBy("archive_name", "station_id").agg(
        F.min("position").alias("position")
    )
    selected = first_matches.select(*member_key, lit(True).alias("chosen")).distinct()
    return (
        listing.where(col("error").isNull())
        .join(codes, member_key, "left")
        .join(selected, member_key, "left")
        .select(
            *member_key,
            "member_name",
            "size_bytes",
            concat_ws(",", "codes").alias("matched_stations"),
            col("chosen").isNotNull().alias("extracted"),
        )
    )


def version_digest() -> Column:
    """Hash a file's ``VERSION`` columns into a 32-byte SHA-256 digest."""
    return unhex(sha2(concat_ws("\0", *VERSION), 256))


def extract_in_passes(
    archives: DataFrame,
    catalog: DataFrame,
    stations_per_pass: int = STATIONS_PER_PASS,
    held: frozenset[bytes] = frozenset(),
) -> Iterator[DataFrame]:
    """Extract each catalog station's first member from each archive, as ``EXTRACTED`` rows.

    Stations are broadcast to the tasks. A catalog too large for one broadcast is split into passes;
    write each yielded DataFrame before requesting the next. Only the last includes manifest rows.
    ``held`` is a small set of :func:`version_digest` values of stored files, which are skipped.
    """
    num_passes = max(1, math.ceil(catalog.count() / stations_per_pass))
    for pass_index in range(num_passes):
        stations = catalog.where(
            pmod(xxhash64("station_id"), lit(num_passes)) == pass_index
        )
        extracted = _extract(archives, dict(file_names(stations).collect()), held)
        yield (
            extracted
            if pass_index == num_passes - 1
            else extracted.where(isnotnull("station_id"))
        )


def _extract(
    archives: DataFrame, file_name_by_station: dict[str, str], held: frozenset[bytes]
) -> DataFrame:
    lookups = archives.sparkSession.sparkContext.broadcast((file_name_by_station, held))

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for archive in iter_rows(batches)
            for row in _unpack(*lookups.value, **archive)
        )
        return to_record_batches(rows, EXTRACTED)

    return archives.select("archive_name", "content").mapInArrow(
        extract_batches, EXTRACTED
    )


def _list_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (entry for archive in iter_rows(batches) for entry in _entries(**archive))
    return to_record_batches(entries, _LISTING)


def _verify(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> None:
    """Verify a member's CRC by reading it to the end and discarding the data."""
    with archive.open(member) as stream:
        while stream.read(_READ_BYTES):
            pass


def failure(archive_name: str, error: Exception) -> dict:
    """Build the error row for an unreadable archive."""
    return {"archive_name": archive_name, "error": f"{type(error).__name__}: {error}"}


def _entries(archive_name: str, content: bytes) -> list[dict]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = archive.infolist()
            for member in members:
                _verify(archive, member)
    except DAMAGE as error:
        return [failure(archive_name, error)]
    return [
        {
            "archive_name": archive_name,
            "position": position,
            "member_name": member.filename,
            "size_bytes": member.file_size,
        }
        for position, member in enumerate(members, start=1)
    ]


def _unpack(
    file_name_by_station: dict[str, str],
    stored_digests: frozenset[bytes],
    archive_name: str,
    content: bytes,
) -> Iterator[dict]:
    checksum = hashlib.sha256(content or b"").hexdigest()
    seen_codes, matches, matched_bytes = set(), [], 0
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for member in archive.infolist():
            codes = set(re.findall(_CODE, member.filename)) - seen_codes
            seen_codes |= codes
            station_ids = sorted(code for code in codes if code in file_name_by_station)
            matched_bytes += member.file_size if station_ids else 0
            should_buffer = station_ids and matched_bytes <= _HELD_BYTES
            data = archive.read(member) if should_buffer else _verify(archive, member)
            matches += [(station_id, member, data) for station_id in station_ids]
    except DAMAGE as error:
        yield {**failure(archive_name, error), "sha256": checksum}
        return
    for station_id, member, data in matches:
        data = archive.read(member) if data is None else data
        record = {
            "archive_name": archive_name,
            "station_id": station_id,
            "member_name": member.filename,
            "file_name": file_name_by_station[station_id],
            "size_bytes": len(data),
            "sha256": hashlib.sha256(data).hexdigest(),
            "content": data,
        }
        if (
            hashlib.sha256("\0".join(map(record.get, VERSION)).encode()).digest()
            not in stored_digests
        ):
            yield record
    yield {
        "archive_name": archive_name,
        "sha256": checksum,
        "codes": sorted(seen_codes),
    }


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows one by one, so that only one archive is copied out of a batch at a time."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]
        # Workers are reused, and Arrow's pool would retain freed memory that the executor needs.
        pa.default_memory_pool().release_unused()


def to_record_batches(
    rows: Iterable[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of bounded size, regardless of an archive's extracted size."""
    arrow_schema = to_arrow_schema(schema)
    pending, pending_bytes = [], 0
    for row in rows:
        pending.append(row)
        pending_bytes += len(row.get("content", b""))
        if pending_bytes >= _BATCH_BYTES or len(pending) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(pending, arrow_schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, arrow_schema)
