"""Tests that skew-resistant query plans return the same results as naive implementations."""

import random
import statistics
from itertools import accumulate, combinations, groupby
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from binwright.plans import ordering, sizes, skew, staging
from binwright.plans.components import connected_components
from binwright.plans.medians import compute_exact_medians
from binwright.plans.similarity import find_similar_sets
from binwright.plans.staging import create_local_dataframe, stage
from tests.support import (
    assert_same_rows,
    group_values_by_key,
    physical_plan,
    collect_dicts,
    session_options,
    collect_sorted_tuples,
)

SKEWED_ROWS = [
    ("hot" if number % 3 else f"key{number % 7}", number * 37 % 401)
    for number in range(400)
]


@pytest.fixture
def skewed(spark):
    return create_local_dataframe(spark, SKEWED_ROWS, "key string, value bigint")


def test_medians_are_exact_for_close_and_extreme_values(spark):
    rng = random.Random(0)
    groups = {
        "spread": [rng.gauss(0, 100) for _ in range(501)],
        "crowded": [1 + rng.random() * 1e-7 for _ in range(200)],
        "neighbours": [1 + step * 2.0**-52 for step in range(9)],
        "signs": [-1e300, -5e-324, 0.0, 0.0, 5e-324, 1e300, float("inf")],
        "pair": [1.0, 2.0],
        "gaps": [None, 3.0, None],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_dataframe(spark, rows, "k string, v double")
    non_null_values = {
        key: [value for value in values if value is not None]
        for key, values in groups.items()
    }
    expected = {
        key: {"v": statistics.median(values)} for key, values in non_null_values.items()
    }
    assert dict(compute_exact_medians(df, "k", ["v"]).collect()) == expected


def test_row_numbers_are_contiguous_across_partitions(skewed, many_partitions):
    actual = collect_sorted_tuples(
        ordering.with_row_number(skewed, ["key", "value"], "number", start=0)
    )
    assert actual == [(*row, number) for number, row in enumerate(sorted(SKEWED_ROWS))]


def test_running_totals_and_lag_span_partition_boundaries(skewed, many_partitions):
    expected_totals, expected_lags = [], []
    for key, rows in groupby(sorted(SKEWED_ROWS), key=lambda row: row[0]):
        values = [value for _, value in rows]
        expected_totals += [
            (key, *pair) for pair in zip(values, accumulate(values), strict=True)
        ]
        expected_lags += [
            (key, *pair) for pair in zip(values, [None, *values], strict=False)
        ]
    assert (
        collect_sorted_tuples(
            ordering.with_running_totals(skewed, ["value"], {"total": "value"}, ["key"])
        )
        == expected_totals
    )
    assert (
        collect_sorted_tuples(
            ordering.with_lag(skewed, ["key"], ["value"], "value", "previous")
        )
        == expected_lags
    )


def test_top_n_per_group_uses_window_group_limit_and_matches_fallback(
    spark, skewed, many_partitions
):
    top_n_df = ordering.top_n_per_group(skewed, ["key"], ["value"], 25)
    assert "WindowGroupLimit" in physical_plan(top_n_df)
    with session_options(spark, {ordering.GROUP_LIMIT_SETTING: "10"}):
        assert_same_rows(
            ordering.top_n_per_group(skewed, ["key"], ["value"], 25), top_n_df
        )


def test_duplicates_are_removed_within_each_task(spark):
    df = spark.range(3000, numPartitions=3).selectExpr("if(id % 3 = 0, -1, id) AS id")
    deduplicated_ids = [
        row["id"] for row in collect_dicts(skew.deduplicate_within_batches(df, "id"))
    ]
    assert sorted(deduplicated_ids) == [-1] * 3 + [
        number for number in range(3000) if number % 3
    ]


def test_connected_components_for_chain_star_and_pair_graphs(spark):
    chain_edges = [(f"c{number}", f"c{number + 1}") for number in range(40)]
    star_edges = [("hub", f"spoke{number}") for number in range(50)]
    graphs = [chain_edges, star_edges, [("x", "y"), ("y", "x")]]
    edges_df = create_local_dataframe(
        spark, [edge for graph in graphs for edge in graph], "a string, b string"
    )
    actual = group_values_by_key(
        collect_dicts(connected_components(edges_df)), "component", "node"
    ).values()
    assert sorted(map(sorted, actual)) == sorted(
        sorted({node for edge in graph for node in edge}) for graph in graphs
    )


def test_find_similar_sets_returns_all_matches_at_low_threshold(spark):
    rng = random.Random(1)
    sets = {
        f"o{number:02}": {0, *rng.sample(range(12), rng.randint(1, 9))}
        for number in range(40)
    }
    members_df = create_local_dataframe(
        spark,
        [(owner, item) for owner, items in sets.items() for item in items],
        "owner string, item int",
    )
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]), similarity)
        for a, b in combinations(sets, 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= 0.5
    ]
    assert collect_sorted_tuples(find_similar_sets(members_df, 0.5)) == expected


def session_with_shared_dir(spark, checkpoint_dir: str):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(staging.CHECKPOINT_DIR_SETTING, checkpoint_dir)
    return session


def test_staging_uses_configured_checkpoint_dir(spark, tmp_path):
    staged_df = stage(session_with_shared_dir(spark, str(tmp_path)).range(3))
    assert all(str(tmp_path) in path for path in staged_df.inputFiles())


def test_staging_falls_back_to_temp_dir_in_local_mode(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    staged_df = stage(session_with_shared_dir(spark, "").range(3))
    assert all(str(tmp_path) in path for path in staged_df.inputFiles())


def test_staging_on_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(staging, "is_local", lambda session: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match=staging.CHECKPOINT_DIR_SETTING):
        stage(session_with_shared_dir(spark, "").range(3))


def test_staging_scope_deletes_only_its_own_tables(spark):
    outer_df = stage(spark.range(3))
    with staging.staging_scope(spark):
        (scoped_files,) = staging.run_concurrently(
            spark, lambda: stage(spark.range(3)).inputFiles()
        )
    assert not any(Path(urlparse(path).path).exists() for path in scoped_files)
    assert outer_df.count() == 3


def test_stage_small_writes_all_rows_when_inline_limit_is_exceeded(spark):
    staged_df = staging.stage_small(spark.range(staging.MAX_INLINE_ROWS + 7))
    assert staged_df.inputFiles()
    assert staged_df.count() == staging.MAX_INLINE_ROWS + 7


def exists(frame) -> bool:
    return all(Path(urlparse(path).path).exists() for path in frame.inputFiles())


def test_decorated_function_retains_only_staged_tables_referenced_by_result(spark):
    tables = {}

    @staging.frees_its_tables
    def compute(session):
        tables.update(
            {
                name: stage(session.range(3))
                for name in ("joined", "in_subquery", "unused", "released")
            }
        )
        staging.release_staged(tables["released"])
        assert not exists(tables["released"])
        return tables["joined"].withColumn(
            "count", tables["in_subquery"].agg(F.count("*")).scalar()
        )

    with staging.staging_scope(spark):
        assert collect_sorted_tuples(compute(spark)) == [(0, 3), (1, 3), (2, 3)]
        assert [name for name, table in tables.items() if exists(table)] == [
            "joined",
            "in_subquery",
        ]
    assert not any(map(exists, tables.values()))


@pytest.mark.parametrize("staged", [True, False])
def test_lookup_with_long_compressible_keys_is_not_broadcast(spark, tmp_path, staged):
    names_df = spark.range(50_000).select(
        F.concat(F.repeat(F.lit("TOP."), 250), "id").alias("key"), "id"
    )
    if not staged:
        names_df.write.parquet(str(tmp_path / "names"))
    lookup_df = (
        stage(names_df) if staged else spark.read.parquet(str(tmp_path / "names"))
    )
    assert sizes.estimate_stored_bytes(lookup_df) < skew.BROADCAST_THRESHOLD_BYTES
    facts_df = spark.range(10**7).selectExpr("string(id) AS key")
    assert "Broadcast" not in physical_plan(
        skew.lookup_join(facts_df, lookup_df.select("key"), ["key"], rows=F.lit(1))
    )
    assert "Broadcast" in physical_plan(
        skew.lookup_join(facts_df, stage(lookup_df.filter("id < 9")), ["key"])
    )


def test_staged_size_includes_nested_values(spark):
    text = F.repeat(F.lit("é"), 500)
    nested_df = spark.range(2).select(
        F.array(F.struct(text.alias("s"))).alias("a.b"),
        F.create_map(text, "id").alias("m"),
    )
    row_count, size_bytes = staging.get_staged_size(stage(nested_df))
    assert row_count == 2 and 4000 < size_bytes < 4200
