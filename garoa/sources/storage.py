"""Small file operations on whatever file system Spark is configured for: local, HDFS or S3."""

import json
import os
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def first_existing(spark: SparkSession, paths: Sequence[str]) -> str | None:
    """Return the first candidate path that exists, or ``None``."""
    return next((path for path in paths if exists(spark, path)), None)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists, otherwise raise ``FileNotFoundError`` with ``description``."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found at {path}")
    return path


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map a folder's direct children to their sizes in bytes. A missing folder returns ``{}``."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def publish_manifest(
    spark: SparkSession, folder: str, manifest: dict, after: int | None = None
) -> None:
    """Atomically publish ``manifest`` as the next version in a folder of JSON manifests.

    It is written to a temporary file and then renamed; earlier versions are never modified. If
    concurrent writers pass the same ``after``, one succeeds and the rest raise ``FileExistsError``.
    This requires atomic renames (HDFS, local disks); object stores only get an existence check.
    """
    version = 1 + (latest_manifest_version(spark, folder) if after is None else after)
    temp_path = f"{folder}/draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, json.dumps(manifest))
    fs, source = _locate(spark, temp_path)
    _, target = _locate(spark, _manifest_path(folder, version))
    try:
        if fs.getUri().getScheme() == "file":
            local_paths = (
                fs.makeQualified(path).toUri().getPath() for path in (source, target)
            )
            if _try_hard_link(*local_paths):
                return
        if fs.exists(target) or not fs.rename(source, target):
            error_type = FileExistsError if fs.exists(target) else OSError
            raise error_type(f"cannot publish note {version} in {folder}")
    finally:
        fs.delete(source, False)


def _try_hard_link(source: str, target: str) -> bool:
    """Try a hard link, which unlike a local rename cannot overwrite another writer's manifest."""
    try:
        os.link(source, target)
    except OSError:
        return False
    return True


def read_latest_manifest(spark: SparkSession, folder: str) -> dict | None:
    """Return the latest manifest written by :func:`publish_manifest`, or ``None``."""
    return read_latest_manifest_with_version(spark, folder)[1]


def read_latest_manifest_with_version(
    spark: SparkSession, folder: str
) -> tuple[int, dict | None]:
    """Return the latest ``(version, manifest)``, or ``(0, None)`` if there is no manifest."""
    version = latest_manifest_version(spark, folder)
    return version, (
        json.loads(read_text(spark, _manifest_path(folder, version)))
        if version
        else None
    )


def _manifest_path(folder: str, number: int) -> str:
    return f"{folder}/{number:010d}.json"


def latest_manifest_version(spark: SparkSession, folder: str) -> int:
    """Find the latest version. Versions are contiguous, so exponential search avoids a listing."""

    def is_missing(number: int) -> bool:
        return not exists(spark, _manifest_path(folder, number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder under ``parent`` and delete it on exit, unless the block raises."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)
