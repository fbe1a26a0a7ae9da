"""Streaming source for the run feed, with exactly-once sinks for derived tables."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from binwright.operators.feed import FEED_COLUMNS, cast_feed_columns
from binwright.operators.validation import require_columns
from binwright.plans.skew import SPLIT_BYTES, deduplicate_within_batches
from binwright.plans.staging import staging_scope
from binwright.schema import MEASURE_COLUMNS
from binwright.session import is_local
from binwright.sources import filesystem
from binwright.sources.tables import AppendTable, UpsertTable

FEED_SCHEMA = (
    "run_id bigint, finished_at timestamp, received_at timestamp, seed string, bin_name string, "
    + ", ".join(f"{name} double" for name in MEASURE_COLUMNS)
)

# By default, Spark skips files that are more than a week older than the newest one.
MAX_FILE_AGE = "36500d"

# State grows with the feed, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class FeedStream:
    """A consumer of the Parquet files at ``source`` that stores its checkpoint and tables in ``folder``.

    Each call processes the files that arrived since the previous call and then returns. Micro-batches contain
    ``files_per_batch`` files, or one split per core by default. Repeat an interrupted call to resume it.
    """

    spark: SparkSession
    source: str
    folder: str
    files_per_batch: int | None = None

    def deliveries(self) -> DataFrame:
        """Stream all delivered rows, cast to the feed types. Fails fast if existing files lack a required column."""
        pattern = filesystem.escape_glob(self.source)
        if filesystem.is_directory(self.spark, self.source):
            path, file_glob = self.source, f"{pattern}/[!_.]*"
        else:
            # The file source rejects a path to a single file, but accepts a glob that matches only that file.
            parent, _, name = pattern.rpartition("/")
            path = file_glob = f"{parent or '.'}/{{{name}}}"
        if filesystem.glob_paths(self.spark, file_glob):
            require_columns(self.spark.read.parquet(self.source), FEED_COLUMNS)
        reader = self.spark.readStream.schema(FEED_SCHEMA).option(
            "maxFileAge", MAX_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option(
                "maxBytesPerTrigger",
                SPLIT_BYTES * self.spark.sparkContext.defaultParallelism,
            )
        return cast_feed_columns(reader.parquet(path))

    def runs(self) -> DataFrame:
        """Stream runs deduplicated by ``run_id``. No watermark is set, because it would drop very late runs."""
        return deduplicate_within_batches(self.deliveries(), "run_id").dropDuplicates(
            ["run_id"]
        )

    def append(
        self, stream_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to each micro-batch, append the result to a table, and return the table's contents."""
        schema = transform(
            self.spark.createDataFrame([], stream_df.schema).limit(0)
        ).schema
        table = AppendTable(self.spark, f"{self.folder}/table", schema)

        def write_batch(batch_id: int, batch_df: DataFrame) -> None:
            batch_df.persist()
            try:
                table.apply(batch_id, transform(batch_df))
            finally:
                batch_df.unpersist()

        self.for_each_batch(stream_df, "append", table.has, write_batch)
        return table.read()

    def upsert(self, aggregate_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert a streaming aggregate into a table, writing only changed keys, and return the table's contents."""
        table = UpsertTable(
            self.spark, f"{self.folder}/table", aggregate_df.schema, keys
        )
        self.for_each_batch(aggregate_df, "update", table.has, table.apply)
        return table.read()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        output_mode: str,
        is_committed: Callable[[int], bool],
        write_batch: Callable[[int, DataFrame], None],
    ) -> None:
        """Write each micro-batch exactly once. Replays of committed batches are only evaluated, to rebuild streaming state."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if is_committed(batch_id):
                batch_df.write.format("noop").mode("append").save()
            else:
                with staging_scope(self.spark):
                    write_batch(batch_id, batch_df)

        self.drain(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def drain(self, writer: DataStreamWriter) -> None:
        """Run a streaming query until it has processed all currently available files."""
        with _query_start_lock, _temporary_defaults(self.spark, self._state_settings()):
            query = (
                writer.option("checkpointLocation", f"{self.folder}/progress")
                .trigger(availableNow=True)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _state_settings(self) -> dict[str, str]:
        """Return state store defaults for options the session leaves unset. Local mode needs one partition per core."""
        settings = dict(STATE_STORE_SETTINGS)
        if is_local(self.spark):
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        return settings


@contextmanager
def _temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset session options, so that a query can copy them at startup."""
    session_conf = spark.conf.getAll
    unset_options = [name for name in defaults if name not in session_conf]
    for name in unset_options:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_options:
            spark.conf.unset(name)
