"""Tests for the utilities that prevent skewed keys and large tables from overloading a task."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kopeck import scratch
from kopeck.operators import rows
from kopeck.operators.joins import BROADCAST_LIMIT_SETTING, fits_broadcast, lookup_join
from kopeck.operators.purposes import collect_mask_lists
from kopeck.operators.screening import build_bloom_filter
from kopeck.session import overridden
from tests.support import get_executed_plan, collect_row_counts

TINY_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 11 != 0, F.col("id") % 500)
    return spark.range(20_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


@pytest.fixture
def grouped_table(spark):
    return (
        spark.range(900)
        .groupBy(F.nullif(F.col("id") % 300, F.lit(7)).alias("key"))
        .count()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_for_every_strategy(
    spark, skewed, grouped_table, how
):
    expected = collect_row_counts(skewed.join(grouped_table, "key", how))
    assert (
        collect_row_counts(lookup_join(skewed, grouped_table, "key", how)) == expected
    )
    with overridden(spark, {BROADCAST_LIMIT_SETTING: "100"}):
        assert (
            collect_row_counts(lookup_join(skewed, grouped_table, "key", how))
            == expected
        )
        int_key_lookup = grouped_table.withColumn("key", F.col("key").cast("int"))
        assert (
            collect_row_counts(
                lookup_join(skewed, int_key_lookup, "key", how, census=skewed)
            )
            == expected
        )


def test_salting_distributes_duplicate_rows_without_aqe(
    spark, skewed, grouped_table, without_broadcasts
):
    def get_max_partition_rows(**options):
        joined = lookup_join(
            skewed.select("key"), grouped_table, "key", **options
        ).dropna(subset="count")
        return max(
            row_count
            for _, row_count in joined.groupBy(F.spark_partition_id()).count().collect()
        )

    with overridden(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        assert get_max_partition_rows() >= 10_000
        assert get_max_partition_rows(census=skewed) < 4_000


def test_lookup_join_splits_skewed_partition_when_plain_join_does_not(
    spark, skewed, grouped_table, without_broadcasts
):
    def get_aggregation_plan(joined):
        return get_executed_plan(
            joined.groupBy("key").agg(F.max("value"), F.sum("count"))
        )

    with overridden(spark, TINY_PARTITIONS):
        assert "skew=true" not in get_aggregation_plan(
            skewed.join(grouped_table, "key", "left")
        )
        assert "skew=true" in get_aggregation_plan(
            lookup_join(skewed, grouped_table, "key")
        )


def test_fits_broadcast_checks_row_count_and_string_size_and_rejects_unsupported_types(
    spark,
):
    with overridden(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(spark.range(1000))
        assert not fits_broadcast(spark.range(1), source=spark.range(1000))
        assert not fits_broadcast(
            spark.range(2).select(F.repeat(F.lit("я"), 3000).alias("text"))
        )
        assert not fits_broadcast(spark.range(1).select(F.array("id").alias("ids")))


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_executed_plan(
        rows.top_n_per_group(skewed, ["key"], ["value"], 3)
    )


def test_sliced_ranking_matches_single_window(spark, skewed):
    non_null_df = skewed.dropna().withColumn("amount", F.col("value") % 5)
    window = Window.partitionBy("key")
    row_number = F.row_number().over(window.orderBy(F.desc("amount"), "value"))
    expected = non_null_df.select("*", row_number, F.sum("amount").over(window))
    with overridden(spark, TINY_PARTITIONS):
        ranked = rows.rank_with_total(
            non_null_df, "key", [F.desc("amount"), "value"], "amount"
        )
    assert collect_row_counts(ranked) == collect_row_counts(expected)
    assert (
        spark.read.parquet(*ranked.inputFiles())
        .where("key = 0")
        .select("slice")
        .distinct()
        .count()
        > 2
    )


def test_replicate_rows_splits_large_copy_counts_across_partitions(spark):
    copy_counts = spark.createDataFrame(
        [(1, 1), (2, 250_000), (3, 2_000_001)], "key long, copies long"
    )
    partition_counts = (
        rows.replicate_rows(copy_counts, gather_by=["key"])
        .groupBy("key", F.spark_partition_id())
        .count()
        .collect()
    )
    totals = Counter()
    for key, _, row_count in partition_counts:
        totals[key] += row_count
    assert totals == {1: 1, 2: 250_000, 3: 2_000_001}
    assert sum(row.key == 3 for row in partition_counts) > 2


def test_collect_mask_lists_does_not_truncate_large_table(spark):
    masks = spark.range(150_000).select(
        F.lit("long").alias("list_name"), F.col("id").cast("string").alias("mask_text")
    )
    assert len(collect_mask_lists(masks)["long"]) == 150_000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = build_bloom_filter(spark.range(0, 40_000, 2), "id", scratch.stage)
    hits_by_parity = dict(
        spark.range(40_000)
        .where(bloom_filter.may_hold(F.col("id")))
        .groupBy(F.col("id") % 2)
        .count()
        .collect()
    )
    assert hits_by_parity[0] == 20_000 and hits_by_parity[1] < 600


def test_scratch_run_stages_in_own_directory_and_cleans_up_only_that_directory(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    previously_staged = scratch.stage(spark.range(2))
    paths_before = set(shared_dir.iterdir())
    with scratch.scratch_run(spark):
        assert scratch.stage(scratch.stage(spark.range(3))).count() == 3
        (run_dir,) = set(shared_dir.iterdir()) - paths_before
        assert len(list(run_dir.iterdir())) == 2
    assert set(shared_dir.iterdir()) == paths_before and previously_staged.count() == 2


def test_workspace_is_created_in_shared_directory_and_removed_on_error(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with pytest.raises(ZeroDivisionError), scratch.workspace(spark, "trial") as stage:
        assert stage(spark.range(3)).count() == 3
        assert list(shared_dir.glob("kopeck-trial-*"))
        raise ZeroDivisionError
    assert not list(shared_dir.glob("kopeck-trial-*"))


def test_local_mode_without_checkpoint_dir_falls_back_to_temp_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    assert scratch.get_shared_folder(session) == scratch.get_shared_folder(session)
    assert Path(scratch.get_shared_folder(session).removeprefix("file:")).is_dir()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
