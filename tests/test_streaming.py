"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import statistics
import threading
from pathlib import Path

import pytest

from binwright.jobs import sql
from binwright.operators.validation import UnusableRunsError
from binwright.sources import tables
from binwright.streaming import aggregates
from binwright.streaming.feed import FeedStream
from tests import samples
from tests.samples import make_feed_row

STREAM_SQL_NAMES = [name for name in sql.names() if name.startswith("stream_")]


def write_feed_file(data_dir: Path, file_index: int, rows: list[tuple]) -> str:
    """Add a Parquet file to the ``run_feed`` table in ``data_dir``."""
    samples.write(
        data_dir / "run_feed.parquet",
        f"file{file_index}",
        samples.table(rows, samples.FEED_SCHEMA),
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stop_after_next_write():
    """Yield a set of output directories for fault injection.

    Adding a directory makes its stream fail once, right after the next batch is committed under it.
    """
    dirs_to_fail = set()
    lock = threading.Lock()
    original_commit = tables.mark_finished

    def commit_and_fail(spark, path):
        original_commit(spark, path)
        with lock:
            if matched_dirs := {
                directory
                for directory in set(dirs_to_fail)
                if path.startswith(directory)
            }:
                dirs_to_fail.difference_update(matched_dirs)
                raise RuntimeError("The test stops the stream here.")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "mark_finished", commit_and_fail)
        yield dirs_to_fail


def test_backlog_is_processed_in_micro_batches(spark, tmp_path):
    for file_index in range(3):
        write_feed_file(
            tmp_path, file_index, [make_feed_row(file_index, 0), make_feed_row(9, 0)]
        )
    stream = FeedStream(
        spark, f"{tmp_path}/run_feed.parquet", f"{tmp_path}/out", files_per_batch=1
    )
    assert aggregates.build_bin_report(stream).first().record_count == 4
    assert len(tables.list_commits(spark, f"{tmp_path}/out/table")) == 3
