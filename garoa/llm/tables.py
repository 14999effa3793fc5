"""Read corpus tables from an input directory, where each is stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from garoa.operators.relational import require_columns
from garoa.sources.tables import table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table and validate its required columns, keeping any extra columns."""
    return require_columns(
        spark.read.parquet(table_path(data_dir, name)), REQUIRED_COLUMNS[name]
    )
