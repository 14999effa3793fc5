"""Backfill the live tables from archives, station files and legacy exports."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, isnull, lit

from garoa.operators.daily import deduplicate_station_days
from garoa.operators.relational import union_all
from garoa.plans import live
from garoa.plans.ingestion import ingest_archives
from garoa.plans.lake import Lake
from garoa.plans.layers import cleaned_files
from garoa.schemas import INT, SILVER, TEXT, build_schema
from garoa.session import cached, create_small_df
from garoa.sources.locale_csv import parse_locale_files

# Tie-break columns for duplicate station-days within a source; the row that sorts last is kept.
_VERSION_SCHEMA = build_schema(archive_name=TEXT, file_name=TEXT, line_no=INT)
_CANDIDATES_SCHEMA = build_schema(_VERSION_SCHEMA, live.SOURCED_SILVER)


def backfill_history(
    catalog: DataFrame,
    lake: Lake,
    archives: DataFrame | str | None = None,
    files: DataFrame | None = None,
    exports: DataFrame | None = None,
) -> DataFrame:
    """Backfill missing days into live silver, recompute affected gold rows and return live gold.

    Each station-day comes from a single source and is never summed across sources. Archives take
    precedence over standalone files, and those over exports, regardless of backfill order. History
    rows and days from hourly sources are left unchanged. Unreadable archives, invalid files and
    export rows without a station or date are recorded as rejected.
    """
    spark = catalog.sparkSession
    candidates = [create_small_df(spark, [], _CANDIDATES_SCHEMA)]

    def add_candidates(days: DataFrame, source: str) -> None:
        candidates.append(days.withColumn("source", lit(source)).to(_CANDIDATES_SCHEMA))

    bronze = None if archives is None else ingest_archives(archives, catalog, lake)
    with ExitStack() as stack:
        for source, raw_files, kind in (
            ("archive", bronze, "archived"),
            ("file", files, "station"),
        ):
            if raw_files is not None:
                cleaned = stack.enter_context(cleaned_files(raw_files, catalog))
                lake.list_rejected(f"{kind}_files", cleaned.rejected)
                add_candidates(cleaned.silver, source)
        if exports is not None:
            export_rows = stack.enter_context(
                cached(parse_locale_files(exports, SILVER))
            )
            has_null_key = isnull("station_id") | isnull("date")
            lake.list_rejected("export_rows", export_rows.filter(has_null_key))
            add_candidates(export_rows.filter(~has_null_key), "export")

        ranked = union_all(candidates).withColumn("rank", _source_priority("source"))
        is_backfilled = col("stored_source").isin(*live.RECORDED_SOURCES[1:])
        should_replace = is_backfilled & (
            _source_priority("source") >= _source_priority("stored_source")
        )
        live.change_silver(
            deduplicate_station_days(ranked, ["rank", *_VERSION_SCHEMA.names]),
            lake,
            should_replace,
        )
    return live.get_or_build_live_gold(spark, lake)


def _source_priority(source_col: str) -> Column:
    return -array_position(lit(list(live.RECORDED_SOURCES)), col(source_col))
