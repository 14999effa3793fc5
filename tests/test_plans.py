"""Tests for physical plan properties that affect performance at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from garoa.operators import relational
from garoa.operators.lookup import lookup_observations, filter_by_station
from garoa.operators.relational import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    lookup_join,
    spread,
)
from garoa.queries import climate, gold, ingestion, silver
from garoa.schemas import FORECAST_REQUESTS
from garoa.session import ensure_checkpoint_dir, create_small_df
from garoa.sources.serving import ServedGold
from tests.builders import day, history, silver_rows
from tests.compare import tuples

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_all_gold_windows_share_one_shuffle_and_one_sort(spark, data_dir, plan_of):
    plan = plan_of(gold.latest_observation(spark, data_dir))
    assert (count_nodes(plan, "Exchange"), count_nodes(plan, "Sort")) == (1, 1)


def test_lookup_evaluates_gold_windows_once_for_requested_stations(
    spark, data_dir, capsys
):
    gold.observation_lookup(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("weather_daily") == 1 and plan.count("lag(pressure_avg") == 1
    assert (
        "LeftSemi" in plan[plan.index("lag(pressure_avg") : plan.index("weather_daily")]
    )


def test_small_lookup_prunes_partitions_and_pushes_down_station_filter(
    spark, tmp_path, plan_of
):
    df = history(
        spark, silver_rows([1, 40, 70, 99]) + silver_rows([40, 70], station_id="t002")
    )
    for input_df, version in (
        (df.limit(1), "first"),
        (df, "second"),
        (df.limit(0), "second"),
    ):
        served = ServedGold.prepare(
            input_df, ["record_id"], str(tmp_path / "served"), version
        )
    pruned = served.rows_for(
        create_small_df(spark, [(1, "t001", day(40))], FORECAST_REQUESTS)
    )
    assert tuples(pruned, "station_id", "date") == [
        ("T001", day(40)),
        ("T001", day(99)),
    ]
    assert re.search(
        r"PartitionFilters: .*2026-02.*\nPushedFilters: .*code,T001", plan_of(pruned)
    )

    station_df = filter_by_station(served.rows.where("month != 'latest'"), "T002")
    assert station_df.count() == 2 and "EqualTo(station_id,t002)" in plan_of(station_df)


def test_gold_report_prunes_unused_columns(spark, data_dir, plan_of):
    plan = plan_of(climate.climate_summary(spark, data_dir))
    assert (
        "solar_radiation" in plan
        and "municipio" not in plan
        and "humidity_avg" not in plan
    )


def test_rollup_uses_predicate_pushdown_and_partial_aggregation(
    spark, data_dir, plan_of
):
    plan = plan_of(silver.daily_rollup(spark, data_dir))
    assert "PushedFilters: [IsNotNull(ts)]" in plan
    assert (count_nodes(plan, "HashAggregate"), count_nodes(plan, "Exchange")) == (2, 1)


@pytest.mark.parametrize(
    "query", [ingestion.hourly_parse, ingestion.api_to_hourly, climate.crop_files_load]
)
def test_parsing_stays_in_the_jvm_and_scans_once(spark, data_dir, plan_of, query):
    plan = plan_of(query(spark, data_dir))
    assert not re.search("Python|Arrow|Pandas", plan)
    assert count_nodes(plan, "Scan") == 1 and plan.count("from_json") <= 1


def test_lookup_join_splits_skewed_partition(spark, spark_settings, plan_of):
    spark_settings(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = when(col("id") % 10 > 0, 0).otherwise(col("id")).alias("key")
    facts = spark.range(100_000, numPartitions=8).select("id", skewed_key)
    joined = lookup_join(facts, facts.groupBy("key").count(), ["key"])
    assert joined.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined)


def test_hot_lookup_key_is_distributed_across_partitions(spark, spark_settings):
    spark_settings({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    key_exprs = ("'T001' AS station_id", "date(NULL) AS date")
    requests = spark.range(8_000).selectExpr("id AS request_id", *key_exprs)
    results = lookup_observations(requests, history(spark, silver_rows([1])))
    partition_sizes = [
        size for _, size in results.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 1_500


def test_keys_are_broadcast_only_up_to_threshold(spark, spark_settings, plan_of):
    spark_settings(NO_BROADCAST)
    for size, expected in ((MAX_BROADCAST_KEYS, True), (MAX_BROADCAST_KEYS + 1, False)):
        joined = spark.range(100).join(broadcast_if_small(spark.range(size)), "id")
        assert ("BroadcastExchange" in plan_of(joined)) == expected


@pytest.mark.parametrize(("limit", "kept"), [(3, 3), (2, 100)])
def test_prefilter_is_skipped_if_it_requires_a_shuffle(
    spark, monkeypatch, plan_of, limit, kept
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_HASHES", limit)
    filtered = relational.prefilter_by_keys(spark.range(100), spark.range(3), ["id"])
    assert "SortMergeJoin" not in plan_of(filtered)
    assert sorted(row.id for row in filtered.collect()) == list(range(kept))


def test_repartitions_only_inputs_with_few_partitions(spark):
    partitioned_df = spark.range(1000)
    single_partition_df = spark.range(1000, numPartitions=1)
    assert spread(partitioned_df) is partitioned_df
    num_partitions = (
        spread(single_partition_df).select(spark_partition_id()).distinct().count()
    )
    assert num_partitions == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(spark, master):
    assert ensure_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
