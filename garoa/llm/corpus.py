"""Helpers for reading documents, batching text by size and materializing results."""

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path
from typing import Generic, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from garoa.llm.arrays import bounded_slices
from garoa.session import new_scratch_path, ensure_checkpoint_dir
from garoa.sources.storage import scratch_folder

Built = TypeVar("Built")

# Intermediate arrays use tens of bytes per byte of text, or about 100 MB per slice.
SLICE_BYTES = 2 << 20
# Size limit for broadcast tokenizer files. The largest public vocabularies are under 50 MB.
MAX_TOKENIZER_BYTES = 128 << 20


def text_or_empty(column: Column | str = "text") -> Column:
    """Sanitize text for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it per array element."""
    return transform(array(value), func)[0]


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, for operators in which documents reference each other.

    Rows with a null id are dropped. For duplicate ids, the lexicographically greatest text is kept.
    An id-only scan checks for duplicates first, to avoid shuffling the text unnecessarily.
    """
    docs = docs.where(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        return docs
    rows = docs.select("doc_id", struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row").alias("rest")))
    return rows.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def text_slices(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of text. Oversized rows get their own slice."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
        # Workers are reused across tasks, so Arrow would otherwise retain memory the executor needs.
        pa.default_memory_pool().release_unused()


def build_record_batch(schema: StructType, **columns) -> pa.RecordBatch:
    """Build an Arrow record batch from a Spark ``schema``, filling omitted columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrow_schema = to_arrow_schema(schema)
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in arrow_schema
    ]
    return pa.record_batch(arrays, schema=arrow_schema)


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet at ``path`` or a new scratch path, so it survives executor loss.

    Unlike a checkpoint, this provides columnar compression and size statistics for the planner.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def scratch_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a new temporary directory shared by all executors."""
    return scratch_folder(spark, ensure_checkpoint_dir(spark))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class WorkerCachedTokenizer(Generic[Built]):
    """A tokenizer that is built once per Python worker and cached across tasks.

    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[[bytes], Built], path: str
    ) -> None:
        if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer file")
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get(self) -> Built:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["file"])
        return cache["built"]
