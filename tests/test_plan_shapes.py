"""Tests that jobs avoid unnecessary reads and shuffles."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from binwright.jobs import analysis, modelling
from binwright.operators.features import build_candidate_features, build_feature_table
from binwright.operators.statistics import run_metrics
from binwright.plans.staging import new_scratch_path
from tests.support import physical_plan


def get_scanned_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+)#\d+",
            " ".join(re.findall(r"FileScan parquet \[(.*?)\]", physical_plan(df))),
        )
    )


def test_ranking_prunes_columns_and_avoids_global_sort(spark, odd_data):
    ranking_df = analysis.top_pairs(spark, odd_data)
    assert not {"hits", "total", "bin_weight", "times_executed"} & get_scanned_columns(
        ranking_df
    )
    assert "TakeOrderedAndProject" in physical_plan(ranking_df)
    assert "rangepartitioning" not in physical_plan(ranking_df)


def test_feature_table_uses_zstd_compression(spark, odd_data, tmp_path):
    modelling.feature_table(spark, odd_data, tmp_path)
    file_metadata = [
        pq.read_metadata(path) for path in tmp_path.glob("feature_table/*/part-*")
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_job_retains_only_staged_tables_referenced_by_result(spark, odd_data):
    scratch_dir = Path(urlparse(new_scratch_path(spark, "unused")).path).parent
    existing_paths = set(scratch_dir.iterdir())
    result_df = modelling.adjusted_seed_effects(spark, odd_data)
    assert set(scratch_dir.iterdir()) - existing_paths == {
        Path(urlparse(path).path).parent for path in result_df.inputFiles()
    }
