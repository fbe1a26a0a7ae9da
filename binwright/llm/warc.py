"""Write WARC archives, and read them in parallel by verifying the chain of record boundaries.

A task that starts in the middle of an archive cannot distinguish a real record from one embedded in a payload, so
each task only reports candidates: offsets that look like a record, each with the offset of its successor. The real
records are those reachable from the start of the file. Pointer jumping finds them in a logarithmic number of steps,
first within each split and then with joins across splits.
"""

import math
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from binwright.llm.batches import SLICE_BYTES, Batches, slice_batch
from binwright.llm.warc_records import (
    NoRecordError,
    Split,
    compress_record,
    build_page_record,
    parse_record,
)
from binwright.llm.workers import (
    create_output_folder,
    open_file,
    prepare_workers,
    task_file,
)
from binwright.plans.skew import lookup_join
from binwright.plans.staging import (
    frees_its_tables,
    stage,
    stage_with_metrics,
    staging_scope,
)

SPLIT_BYTES = 8 * 2**20
TASK_BYTES = 128 * 2**20

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "revisited_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 3,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder, and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written
    as a response record and the rest as revisit records that refer to it. Each record is a gzip member, or
    uncompressed if ``gzip_level`` is None.

    A null ``html`` is treated as empty, a null ``url`` becomes ``about:blank``, and spaces and control characters in
    URLs are escaped. Null ids sort last. Rows with the same id and HTML are all written, with the same record type
    and record id. Empty input produces an empty folder. Other columns are ignored.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    uri = create_output_folder(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_archive(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():06d}.{'warc' if gzip_level is None else 'warc.gz'}"
        with task_file(uri, name) as stream:
            for batch in chain([first_batch], batches):
                for rows in slice_batch(batch, pc.binary_length(batch["payload"])):
                    for record in (
                        build_page_record(page, date) for page in rows.to_pylist()
                    ):
                        stream.write(
                            record
                            if gzip_level is None
                            else compress_record(record, gzip_level)
                        )
                yield pa.record_batch({"records": [len(batch)]})

    page_id = F.col("page_id")
    first_id = F.col("first_id")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    payloads_df = pages.select(
        page_id.cast("long"), F.col("url").cast("string"), payload
    )
    payloads_df = payloads_df.withColumn("sha1", F.unhex(F.sha1("payload")))
    revisitable_id = F.when(F.length("payload") >= min_revisit_bytes, page_id)
    with staging_scope(spark):
        # Count small payloads too, so that the join's skew handling also covers their duplicates.
        duplicates_df = stage(
            payloads_df.groupBy("sha1")
            .agg(F.min(revisitable_id).alias("first_id"), F.count("*").alias("copies"))
            .where("copies > 1")
        )
        output_df = lookup_join(
            payloads_df, duplicates_df, ["sha1"], rows="copies"
        ).select(
            *payloads_df.columns,
            F.when(~page_id.eqNullSafe(first_id), first_id).alias("refers_to"),
        )
        return (
            output_df.mapInArrow(write_archive, "records long")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


@frees_its_tables
def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files as one row per record, with its main fields and ``payload``.

    Records of any length are read in full, and payloads are never shuffled. Empty files and folders produce no rows.
    If a file's record chain is broken, reading fails with an error that names the file; nothing is silently skipped.
    """
    prepare_workers(spark)
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    files, (max_file_bytes, total_bytes) = stage_with_metrics(
        listing.select(F.col("_metadata.file_path").alias("file"), "length").where(
            "length > 0"
        ),
        F.coalesce(F.max("length"), F.lit(1)),
        F.coalesce(F.sum("length"), F.lit(0)),
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / TASK_BYTES)
    )

    def build_splits(starts: DataFrame) -> DataFrame:
        stop = F.least(
            "length", F.col("offset") - F.col("offset") % split_bytes + split_bytes
        )
        return starts.select("file", "offset", stop.alias("stop")).repartitionByRange(
            num_partitions, "file", "offset"
        )

    starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes).cast("long"))
    )
    splits = build_splits(files.withColumn("offset", starts))
    candidates = stage(
        splits.mapInArrow(
            _find_candidates, "file string, offset long, successor long, exit long"
        )
    )
    entry_offsets = _resolve_split_offsets(
        files, candidates, most_splits=math.ceil(max_file_bytes / split_bytes)
    )
    verified_splits = build_splits(
        entry_offsets.join(files, "file").where("offset < length")
    )
    return verified_splits.mapInArrow(_read_records, from_arrow_schema(_RECORD_SCHEMA))


@frees_its_tables
def archived_pages(records: DataFrame) -> DataFrame:
    """Return each response and revisit with its full payload's size and digest, and the page it ``refers_to``.

    ``payload_bytes`` and ``refers_to`` are null for a revisit that references no response, or whose response is
    missing from ``records``.
    """
    captures = stage(
        records.where("record_type IN ('response', 'revisit')")
        .withColumn("payload_bytes", F.length("payload").cast("long"))
        .withColumn("original", F.coalesce("revisited_record", "record_id"))
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "url",
            "original",
        )
    )
    is_response = F.col("record_type") == "response"
    originals = stage(
        captures.groupBy("original")
        .agg(
            F.min(F.when(is_response, F.col("page_id"))).alias("refers_to"),
            F.min(F.when(is_response, F.col("payload_bytes"))).alias("payload_bytes"),
            F.count_if(~is_response).alias("revisits"),
        )
        .where("revisits > 0")
    )
    revisits = captures.where(~is_response).drop("payload_bytes")
    resolved_revisits = lookup_join(revisits, originals, ["original"], rows="revisits")
    return (
        captures.where(is_response)
        .unionByName(resolved_revisits, allowMissingColumns=True)
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "url",
        )
    )


def _resolve_split_offsets(
    files: DataFrame, candidates: DataFrame, most_splits: int
) -> DataFrame:
    """Return the first ``offset`` in each split that is reachable from the start of its ``file``.

    After n rounds of pointer jumping, ``reachable`` holds the first 2**n entry offsets of each file, and each jump
    advances by 2**n entries.
    """
    join_keys = ["file", "offset"]
    reachable = files.select("file", F.lit(0).cast("long").alias("offset"))
    jump_targets = (
        candidates.select("file", F.col("exit").alias("offset"))
        .union(reachable)
        .distinct()
    )
    jumps = candidates.join(jump_targets, join_keys, "left_semi").select(
        *join_keys, "exit"
    )
    for _ in range((most_splits - 1).bit_length()):
        jumps = stage(jumps)
        reachable = stage(
            reachable.union(reachable.join(jumps, join_keys).select("file", "exit"))
        )
        first_hops = jumps.select(
            "file", F.col("offset").alias("origin"), F.col("exit").alias("offset")
        )
        jumps = first_hops.join(jumps, join_keys).select(
            "file", F.col("origin").alias("offset"), "exit"
        )
    return reachable


def _open_splits(batches: Batches) -> Iterator[tuple[str, Split]]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(split["file"]) as file:
            yield split["file"], Split(file, split["offset"], split["stop"])


def _find_candidates(batches: Batches) -> Batches:
    for file, split in _open_splits(batches):
        if candidates := list(split.candidates()):
            offsets, successors = np.array(candidates).T
            files = [file] * len(candidates)
            exits = _compute_exit_offsets(offsets, successors)
            yield pa.record_batch(
                {
                    "file": files,
                    "offset": offsets,
                    "successor": successors,
                    "exit": exits,
                }
            )


def _compute_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each candidate, return the first offset in its successor chain that is not a candidate in this split."""
    next_idx = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    last_idx = np.where(
        offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        last_idx = last_idx[last_idx]
    return successors[last_idx]


def _read_records(batches: Batches) -> Batches:
    """Read verified splits into record batches of about ``SLICE_BYTES``, regardless of their decompressed size."""
    rows, buffered_bytes = [], 0
    for file, split in _open_splits(batches):
        try:
            for offset, record in split.records():
                rows.append({"file": file, "offset": offset, **parse_record(record)})
                buffered_bytes += len(record)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        except NoRecordError as error:
            raise ValueError(f"{file} is damaged. {error}") from error
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
