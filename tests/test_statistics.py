"""Tests for quantiles, rankings, distributions and gold table reports."""

import math
import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, spark_partition_id

from garoa.operators import climate, distributions, profiling
from garoa.operators.features import build_gold
from garoa.operators.ordering import with_global_row_number
from garoa.operators.quantiles import exact_quantiles, extent
from garoa.queries import gold as gold_queries
from garoa.queries import models, reports
from garoa.schemas import CROPS, DOUBLE, INT, LABEL, TEXT, double_schema, build_schema
from garoa.session import create_small_df
from tests.builders import history, silver_rows, table
from tests.compare import records, tuples

PROBABILITIES = [0, 0.25, 0.5, 0.75, 1]
LABELLED = build_schema(rain_tomorrow=INT, x=DOUBLE)


def compute_quantiles(spark, groups: dict, **options):
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = create_small_df(spark, rows, build_schema(group=INT, value=DOUBLE))
    extents = df.groupBy("group").agg(*extent()).collect()
    return exact_quantiles(df, extents, PROBABILITIES, **options)


@settings(max_examples=6, deadline=None)
@example([0.0, -0.0, 5e-324, 1e-300, 0.1 + 0.2, 0.3, 1e290])
@given(
    st.lists(
        st.floats(-1e6, 1e6) | st.sampled_from([0.0, 1.0]), min_size=1, max_size=40
    )
)
def test_exact_quantiles_match_numpy(spark, values):
    actual = compute_quantiles(spark, {0: [*values, None], 1: [None]})
    assert actual == {
        0: pytest.approx(np.quantile(values, PROBABILITIES), rel=1e-12, abs=1e-9)
    }


def test_quantiles_are_exact_across_multiple_passes(spark):
    rng = random.Random(5)
    mostly_zero = [0.0] * 700 + [float(i) for i in range(301)]
    groups = {0: [rng.gauss(0, 1) for _ in range(2001)], 1: mostly_zero}
    expected = {
        group: list(np.quantile(values, PROBABILITIES))
        for group, values in groups.items()
    }
    assert compute_quantiles(spark, groups, cells=8) == expected


def test_quantiles_reject_non_finite_values(spark):
    with pytest.raises(ValueError, match="cannot take quantiles"):
        compute_quantiles(spark, {0: [1.0, math.nan]})


def test_row_numbers_are_global_across_range_partitions(spark, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).withColumn("odd", col("id") % 2)
    ranked = with_global_row_number(df, [desc("odd"), "id"])
    assert ranked.select(spark_partition_id()).distinct().count() > 1
    expected = [*range(1, 5000, 2), *range(0, 5000, 2)]
    assert tuples(ranked, "position", "id") == list(enumerate(expected, start=1))


def test_box_plot_statistics(spark):
    rows = [(1, x) for x in (10, 60, 62, 64, 66, 68, 70, 99, None)] + [(0, None)]
    stats = distributions.compute_box_stats_by_label(
        create_small_df(spark, rows, LABELLED), "x"
    )
    assert tuples(stats) == [(1, 8, 61.5, 65.0, 68.5, 60.0, 70.0, 2)]


def test_density_matches_untruncated_gaussian_kde(spark):
    values = np.append(np.random.default_rng(1).normal(size=3000).round(1), 500.0)
    rows = [(1, value) for value in values.tolist()] + [(0, 4.0)] * 5
    curve = distributions.compute_density_by_label(
        create_small_df(spark, rows, LABELLED), "x"
    )
    labels, points, _, grid, densities = zip(*tuples(curve))

    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    assert set(labels) == {1} and points == tuple(range(200))
    assert grid == pytest.approx(
        np.linspace(values.min() - 3 * bandwidth, 500 + 3 * bandwidth, 200)
    )
    kernels = np.exp(-((np.subtract.outer(grid, values) / bandwidth) ** 2) / 2)
    expected = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    assert densities == pytest.approx(
        np.where(expected < 1e-12, 0, expected), rel=1e-9, abs=0
    )
    assert 0.0 in densities


@pytest.fixture(scope="module")
def gold(spark, data_dir):
    return (
        gold_queries.gold_rows(spark, data_dir)
        .toArrow()
        .to_pandas(date_as_object=False)
    )


def assert_near_rank(values, estimate, probability, slack):
    assert (values < estimate).sum() <= (probability + slack) * len(values) + 1
    assert (values > estimate).sum() <= (1 - probability + slack) * len(values) + 1


def test_approx_medians_are_within_rank_tolerance(spark, data_dir, gold):
    estimates = records(models.approx_feature_medians(spark, data_dir))
    assert len(estimates) == 22
    for row in estimates:
        values = gold.loc[gold.date < "2026-07-01", row["feature"]].dropna()
        assert row["value_count"] == len(values)
        assert_near_rank(values, row["median"], 0.5, slack=0.001)


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir, gold):
    groups = (
        gold.dropna(subset="humidity_avg").groupby(["codigo_ibge", LABEL]).humidity_avg
    )
    estimates = tuples(reports.approx_humidity_quartiles(spark, data_dir))
    for (code, label, count, min_value, *quartiles, max_value), (key, values) in zip(
        estimates, groups, strict=True
    ):
        assert (code, label) == key
        assert (count, min_value, max_value) == (len(values), min(values), max(values))
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_near_rank(values, estimate, probability, slack=0.005)


def test_reports_handle_empty_gold_table(spark):
    empty_df = build_gold(history(spark, silver_rows([1, 2])), ["record_id"])
    assert tuples(profiling.dataset_overview(empty_df)) == [
        (0, 28, *[None] * 3, "0", *[None] * 3)
    ]
    values = [row.value for row in profiling.quality_summary(empty_df).collect()]
    assert values == ["0", "28", "0", "0", None, None, "0", "0"]
    assert profiling.missing_report(empty_df).isEmpty()
    assert climate.precip_ranking(empty_df).isEmpty()
    assert distributions.compute_density_by_label(
        empty_df, "pressure_change_24h"
    ).isEmpty()
    assert distributions.compute_box_stats_by_label(empty_df, "humidity_avg").isEmpty()


def test_precip_ranking_breaks_two_decimal_ties_by_name(spark):
    rows = silver_rows(
        [1] * 4, municipio=["b", "Z", "a", "á"], precip_mm=[1.001, 2.0, 1.002, 1.0]
    )
    ranking = climate.precip_ranking(history(spark, rows))
    assert tuples(ranking, "position", "municipio") == [
        (1, "a"),
        (2, "b"),
        (3, "á"),
        (4, "Z"),
    ]


def test_climate_join_does_not_fan_out_or_deduplicate_crop_rows(spark):
    daily = history(
        spark, silver_rows([0, 1, 1], station_id=["A", "A", "B"], precip_mm=[4, 1, 0.5])
    )
    crop_keys = [
        (4300101, 2026),
        (4300101, 2026),
        (4300101, None),
        (7, 2026),
        (None, 2026),
    ]
    crops = table(
        spark, CROPS, [{"codigo_ibge": code, "year": year} for code, year in crop_keys]
    )
    columns = ("year", "precip_total_mm", "rain_days")
    expected_all_years = [(None, 5.5, 2), (2026, 5.5, 2), (2026, 5.5, 2)]
    assert (
        tuples(climate.join_crops_with_climate(crops, daily), *columns)
        == expected_all_years
    )
    joined_by_year = climate.join_crops_with_climate(crops, daily, by_year=True)
    assert tuples(joined_by_year, *columns) == [(2026, 1.5, 1)] * 2
    with pytest.raises(ValueError, match="crop, year"):
        climate.join_crops_with_climate(crops.drop("year", "crop"), daily)


def test_correlation_skips_invalid_pairs_and_is_null_for_zero_variance(spark):
    schema = build_schema(
        build_schema(crop=TEXT),
        double_schema("yield_kg_ha", *climate.CLIMATE_VARIABLES),
    )
    rows = [
        ("soja", 0.0, 1.0, 0.1, None, None),
        ("soja", 2.0, 2.0, 0.1, 7.0, None),
        ("soja", 1.0, 3.0, 0.1, math.inf, None),
        ("soja", math.nan, 9.0, 9.0, 9.0, 9.0),
        (None, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    assert tuples(
        climate.compute_yield_correlation(create_small_df(spark, rows, schema))
    ) == [
        ("soja", "precip_total_mm", 3, pytest.approx(0.5)),
        ("soja", "rain_days", 3, None),
        ("soja", "solar_rad_avg", 0, None),
        ("soja", "temp_avg", 1, None),
    ]
