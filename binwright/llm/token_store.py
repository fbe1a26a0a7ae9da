"""On-disk token id storage, transposed into byte or bit planes and compressed with zstandard.

Token ids cluster at the low end of a vocabulary, so their high bits vary little. Each chunk of ids is therefore
split into planes, each holding the same byte or bit of every id, and each plane is compressed independently.

A store is a folder of ``part-N.tokens`` files plus a Parquet table, ``documents``, that indexes the location of
each document. File layout (all little-endian):

1. the planes of each chunk, least significant first, as one zstandard frame each;
2. the chunk index: the start offset of every frame and the end offset of the last, as 64-bit integers;
3. the trailer: the id count (64 bits), the ids per chunk and the bits per plane (32 bits each), and ``MAGIC``.
"""

import struct
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from binwright.llm.batches import (
    SLICE_BYTES,
    Batches,
    select_id_and_text,
    map_slices,
    slice_batch,
)
from binwright.llm.tokenization import (
    library_encoder,
    broadcast_tokenizer,
    append_end_id,
)
from binwright.llm.workers import (
    create_output_folder,
    open_file,
    prepare_workers,
    task_file,
    resolve_uri,
)
from binwright.plans.skew import with_join_hint
from binwright.plans.staging import create_local_dataframe, stage, staging_scope

MAGIC = b"IDPLANE1"
CHUNK_IDS = 2**16
ID_BITS = 32

_TRAILER = struct.Struct("<QII8s")
_INDEX_SCHEMA = "doc_id long, start long, n_tokens long, part int, part_start long"


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    chunk_ids: int = CHUNK_IDS,
    plane_bits: int = 8,
    level: int = 1,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the ids to a new folder in ascending ``doc_id`` order.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. Rows are range-partitioned and sorted before tokenizing,
    because texts are smaller than their token ids. Each task then streams one file.

    A null or empty text is stored as just ``end_id``. Null ``doc_id`` values sort first, and rows with a duplicate
    ``doc_id`` are all stored, ordered by a hash of the text. A long text can span multiple chunks. Empty input
    produces an empty store. Other columns are ignored.
    """
    if plane_bits not in (1, 8) or chunk_ids < 1:
        raise ValueError(
            "Planes are 1 or 8 bits wide, and a chunk holds at least one id."
        )
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    uri = create_output_folder(spark, folder)

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        part = TaskContext.get().partitionId()
        encode = library_encoder(tokenizer.value)
        with task_file(uri, _part_filename(part)) as stream:
            writer = PlaneWriter(stream, chunk_ids, plane_bits, level)
            for batch in chain([first_batch], batches):
                ids, offsets = append_end_id(encode(batch["text"]), end_id)
                starts, parts = writer.count + offsets[:-1], np.full(
                    len(batch), part, np.int32
                )
                writer.write(ids)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(offsets),
                        "part": parts,
                        "part_start": starts,
                    }
                )
            writer.finish()

    sort_keys = ("doc_id", F.xxhash64("text"))
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with staging_scope(spark):
        spans = stage(
            map_slices(
                sorted_df,
                write_partition,
                "doc_id long, n_tokens long, part int, part_start long",
            )
        )
        index_df = spans.join(with_join_hint(_compute_part_offsets(spans)), "part")
        start = (F.col("ids_before") + F.col("part_start")).alias("start")
        index_df.select(
            "doc_id", start, "n_tokens", "part", "part_start"
        ).write.parquet(f"{folder}/documents")


def read_token_store(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read a token store as one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian 32-bit integers.
    ``where`` is a filter on the first three columns; only the chunks of matching documents are read.
    """
    prepare_workers(spark)
    uri = resolve_uri(spark, folder)

    def read_documents(batches: Batches) -> Batches:
        for rows in (
            rows
            for batch in batches
            for rows in slice_batch(batch, batch["n_tokens"], SLICE_BYTES // 4)
        ):
            spans = zip(
                *(
                    rows[name].to_pylist()
                    for name in ("part", "part_start", "n_tokens")
                ),
                strict=True,
            )
            ids = []
            for part, part_spans in groupby(spans, key=lambda span: span[0]):
                with open_file(f"{uri}/{_part_filename(part)}") as file:
                    reader = PlaneReader(file)
                    ids += [
                        reader.read(start, count).tobytes()
                        for _, start, count in part_spans
                    ]
            yield rows.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", pa.array(ids, pa.binary())
            )

    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/documents")
    filtered_df = index_df if where is None else index_df.filter(where)
    # Derive the partition count from the token files: Spark would size it from the index, which is far smaller.
    num_partitions = (filtered_df.agg(F.max("part")).first()[0] or 0) + 1
    partitioned_df = filtered_df.repartitionByRange(
        num_partitions, "start"
    ).sortWithinPartitions("start")
    return partitioned_df.mapInArrow(
        read_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


class PlaneWriter:
    """Streams token ids to one file, buffering less than one chunk between writes."""

    def __init__(
        self, stream: pa.NativeFile, chunk_ids: int, plane_bits: int, level: int
    ):
        self.count = 0
        self._stream = stream
        self._chunk_ids = chunk_ids
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = np.empty(0, "<u4")
        self._offsets = [0]

    def write(self, ids: np.ndarray) -> None:
        """Append token ids and flush any full chunks."""
        self.count += len(ids)
        self._pending = np.concatenate([self._pending, ids], dtype="<u4")
        while len(self._pending) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush any partial chunk, then write the chunk index and trailer."""
        if len(self._pending):
            self._write_chunk()
        self._stream.write(np.array(self._offsets, "<u8").tobytes())
        self._stream.write(
            _TRAILER.pack(self.count, self._chunk_ids, self._plane_bits, MAGIC)
        )

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._chunk_ids])
        planes = chunk.view(np.uint8).reshape(len(chunk), -1).T
        if self._plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"),
                axis=1,
                bitorder="little",
            )
        for plane in planes:
            self._offsets.append(
                self._offsets[-1]
                + self._stream.write(self._compressor.compress(plane.tobytes()))
            )


class PlaneReader:
    """Provides random access to the token ids in one file using its chunk index."""

    def __init__(self, file: pa.NativeFile):
        trailer_start = max(file.size() - _TRAILER.size, 0)
        trailer = file.read_at(_TRAILER.size, trailer_start)
        if len(trailer) < _TRAILER.size or not trailer.endswith(MAGIC):
            raise ValueError("This is not a whole token file.")
        self.count, self._chunk_ids, self._plane_bits, _ = _TRAILER.unpack(trailer)
        self._file, self._planes = file, ID_BITS // self._plane_bits
        index_bytes = 8 * (
            len(range(0, self.count, self._chunk_ids)) * self._planes + 1
        )
        self._offsets = np.frombuffer(
            file.read_at(index_bytes, trailer_start - index_bytes), "<u8"
        ).tolist()
        self._decompressor = zstandard.ZstdDecompressor()
        self._held_number, self._held_ids = None, None

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids from token offset ``start``. ``count`` must be at least 1."""
        first_chunk = start // self._chunk_ids
        last_chunk = (start + count - 1) // self._chunk_ids
        slices = []
        for chunk_idx in range(first_chunk, last_chunk + 1):
            relative_start = start - chunk_idx * self._chunk_ids
            slices.append(
                self._chunk(chunk_idx)[max(relative_start, 0) : relative_start + count]
            )
        return np.concatenate(slices)

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        if chunk_idx != self._held_number:
            offsets = self._offsets[
                chunk_idx * self._planes : (chunk_idx + 1) * self._planes + 1
            ]
            compressed = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
            frames = (
                compressed[start - offsets[0] : stop - offsets[0]]
                for start, stop in pairwise(offsets)
            )
            planes = np.stack(
                [
                    np.frombuffer(self._decompressor.decompress(frame), np.uint8)
                    for frame in frames
                ]
            )
            if self._plane_bits == 1:
                count = min(self._chunk_ids, self.count - chunk_idx * self._chunk_ids)
                bits = np.unpackbits(planes, axis=1, count=count, bitorder="little")
                planes = np.packbits(bits, axis=0, bitorder="little")
            self._held_number, self._held_ids = (
                chunk_idx,
                np.stack(planes, axis=1).view("<u4").ravel(),
            )
        return self._held_ids


def _part_filename(part: int) -> str:
    return f"part-{part:06d}.tokens"


def _compute_part_offsets(spans: DataFrame) -> DataFrame:
    """Return the global token offset of each part file, as one row per task that wrote a file."""
    rows, total = [], 0
    for part, count in sorted(spans.groupBy("part").agg(F.sum("n_tokens")).collect()):
        rows.append((part, total))
        total += count
    return create_local_dataframe(spans.sparkSession, rows, "part int, ids_before long")
