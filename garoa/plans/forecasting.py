"""Next-day rain forecasting jobs. They fail if no model bundle has been saved."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, date_sub, lit, struct, to_json, when

from garoa.functions.weather import is_wet
from garoa.models.bundle import load_bundle
from garoa.models.classifiers import RainModel
from garoa.operators.lookup import lookup_observations, prefilter_requested_days
from garoa.plans import live
from garoa.plans.lake import Lake, get_tie_break_columns
from garoa.plans.refresh import fold_hours
from garoa.schemas import STATION_DAY_KEY

# Maps gold columns to the published field names of a forecast record's observed conditions.
OBSERVED_FIELDS = {
    "temp_avg": "temperatura_media_c",
    "temp_max": "temperatura_max_c",
    "humidity_avg": "umidade_media_pct",
    "pressure_avg": "pressao_hpa",
    "pressure_change_24h": "variacao_pressao_24h",
    "precip_mm": "chuva_hoje_mm",
}
_BULLETIN_CONDITION_COLUMNS = (
    "codigo_ibge",
    "precip_mm",
    "pressure_change_24h",
    "dry_days",
)
_BULLETIN_FORECAST_COLUMNS = ("probability", "will_rain", "status")


def build_forecast_records(
    requests: DataFrame, gold: DataFrame, lake: Lake
) -> DataFrame:
    """Build the nested client response for each request. Result fields are null on error."""
    model = load_bundle(requests.sparkSession, lake.bundle)
    results = lookup_observations(
        requests, gold, get_tie_break_columns(gold), model.score
    )
    is_success = col("error").isNull()
    observed = struct(
        *(col(name).alias(field) for name, field in OBSERVED_FIELDS.items())
    )
    inference = struct(
        lit(f"Random Forest Classifier ({model.classifier.getNumTrees} trees)").alias(
            "modelo"
        ),
        col("shown_probability").alias("probabilidade_chuva_d1"),
        lit(model.threshold).alias("threshold_decisao"),
        col("will_rain").alias("previsao_chuva_d1"),
        "status",
    )
    return results.select(
        "request_id",
        "error",
        "station_id",
        "codigo_ibge",
        "municipio",
        col("date").alias("data_observacao"),
        when(is_success, observed).alias("condicoes_observadas"),
        when(is_success, inference).alias("inferencia_modelo_ao_vivo"),
    )


def as_json() -> Column:
    """Serialize the row to a JSON ``record`` column, including null fields."""
    return to_json(struct("*"), {"ignoreNullFields": "false"}).alias("record")


def write_forecast_responses(
    requests: DataFrame, gold: DataFrame, lake: Lake
) -> DataFrame:
    """Write the output of :func:`build_forecast_records` as JSON Lines and read it back."""
    records = build_forecast_records(
        requests, prefilter_requested_days(gold, requests), lake
    )
    path = lake.forecasts("answers.json")
    records.write.json(path, mode="overwrite", ignoreNullFields=False)
    return requests.sparkSession.read.schema(records.schema).json(path)


def run_daily_forecast(
    feed: DataFrame, catalog: DataFrame, lake: Lake, *, known_altitudes: bool = False
) -> DataFrame:
    """Merge new, late and corrected readings, then forecast from each station's latest gold row.

    Only affected stations are recomputed. Overwrites the previous bulletin and returns the
    written rows.
    """
    spark = feed.sparkSession
    model = load_bundle(spark, lake.bundle)
    with lake.writing(spark):
        fold_hours(catalog, lake, feed, known_altitudes=known_altitudes)
        return write_bulletin(spark, lake, model).drop("source")


def write_bulletin(
    spark: SparkSession, lake: Lake, model: RainModel | None = None
) -> DataFrame:
    """Score each station's latest gold row and overwrite the bulletin, including ``source``."""
    scored = (model or load_bundle(spark, lake.bundle)).score(
        live.get_or_build_latest_observations(spark, lake)
    )
    bulletin = scored.select(
        *STATION_DAY_KEY,
        *_BULLETIN_CONDITION_COLUMNS,
        *_BULLETIN_FORECAST_COLUMNS,
        "source",
    )
    return _replace(bulletin, lake.forecasts("daily.parquet"))


def verify_forecasts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Score each non-history row of live gold and verify it against the next day's rainfall.

    Uses the next calendar day because gold's own label can span a gap in the data. Overwrites the
    previous outcomes and returns the written rows.
    """
    model = load_bundle(spark, lake.bundle)
    silver = live.live_silver(spark, lake)
    non_history = live.get_or_build_live_gold(spark, lake).filter(
        col("source") != live.HISTORY
    )
    next_day_keys = non_history.select("station_id", date_add("date", 1).alias("date"))
    observed = col("observed_mm")
    will_rain = col("will_rain")
    next_day_precip = silver.read_around(next_day_keys).select(
        "station_id",
        date_sub("date", 1).alias("date"),
        col("precip_mm").alias("observed_mm"),
    )
    outcome = (
        when(observed.isNull(), "unverified")
        .when(is_wet(observed), when(will_rain, "hit").otherwise("miss"))
        .otherwise(when(will_rain, "false_alarm").otherwise("correct_dry"))
    )
    forecasts = model.score(non_history).select(
        *STATION_DAY_KEY, "source", "probability", will_rain
    )
    verified = forecasts.join(
        next_day_precip, list(STATION_DAY_KEY), "left"
    ).withColumn("outcome", outcome)
    return _replace(verified, lake.forecasts("verified.parquet"))


def _replace(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
