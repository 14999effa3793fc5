"""Random-access file reads from within Spark tasks."""

import sys

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_seekable(uri: str) -> pa.NativeFile:
    """Open a file for random access, given its ``_metadata.file_path`` URI from a scan."""
    filesystem, path = _locate(uri)
    return filesystem.open_input_file(path)


def can_open(uri: str) -> bool:
    """Return whether :func:`open_seekable` can access the file. Spark may read it even if not."""
    try:
        filesystem, path = _locate(uri)
        return filesystem.get_file_info(path).is_file
    except (OSError, pa.ArrowException):
        return False


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, rest = uri.split(":", 1)
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
