"""Direct file I/O from Spark tasks, in a directory shared by all executors."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from garoa.sources.storage import exists, qualify_path


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that tasks can open. The path must not exist yet."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    return qualify_path(spark, path)


def task_file_name(file_index: int, suffix: str) -> str:
    """Return a file name that sorts in partition order and is unique to this task attempt.

    Readers use a manifest table committed by Spark, so they never see files from failed attempts.
    """
    return f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}-{uuid.uuid4().hex}{suffix}"


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Open a new file for writing, creating its parent directory if needed."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(path, compression=None) as stream:
        yield stream


def open_seekable(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, location = uri.split(":", 1)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )
