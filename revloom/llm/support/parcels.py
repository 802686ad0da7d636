"""Batched shuffle for large numbers of very small records.

Spark's per-row shuffle overhead in bytes and time outweighs a payload as small as a hash or word id. Each task
therefore packs its records for a bucket into one compressed row (a parcel), and Spark shuffles the parcels by bucket.
Records are stored in columnar form, and each field is a non-negative integer or a hash.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revloom.llm.support.arrays import find_runs

Records = Sequence[np.ndarray]
# Maps a partition's batches to records whose first column is the bucket id.
Emitter = Callable[[Iterator[pa.RecordBatch]], Iterator[Records]]

# Maximum number of buckets a task writes to, which avoids tiny parcels. More buckets require extra shuffle stages.
FAN_OUT = 1024
CHUNK_RECORDS = 1_200_000

_SCHEMA = "bucket long, parcel binary"
_HEADER_BYTES = 5


def choose_bucket_count(
    spark: SparkSession, records: int, per_bucket: int = 1_000_000
) -> int:
    """Return a bucket count large enough that each bucket fits in task memory and every core gets several."""
    return max(ceil(records / per_bucket), 4 * spark.sparkContext.defaultParallelism)


def pack_records(records: Records) -> bytes:
    """Split records into byte planes and compress them, omitting high-order planes that are all zero."""
    return _compress_planes(*_to_byte_planes(records))


def unpack_records(parcel: bytes) -> list[np.ndarray]:
    """Decode a parcel into columns of signed 64-bit integers."""
    num_records = int.from_bytes(parcel[:4], "little")
    num_columns = parcel[4]
    widths = parcel[_HEADER_BYTES : _HEADER_BYTES + num_columns]
    body = memoryview(parcel)[_HEADER_BYTES + num_columns :]
    decompressed = np.frombuffer(
        pa.decompress(body, sum(widths) * num_records, "zstd"), np.uint8
    )
    records = []
    for planes in np.split(
        decompressed.reshape(sum(widths), num_records), np.cumsum(list(widths))[:-1]
    ):
        column = planes[-1].astype(np.int64)
        for plane in planes[-2::-1]:
            column <<= 8
            column |= plane
        records.append(column)
    return records


def _to_byte_planes(records: Records) -> tuple[np.ndarray, bytes]:
    unsigned = [np.ascontiguousarray(column, "<i8").view("<u8") for column in records]
    widths = bytes(
        (int(column.max(initial=1)).bit_length() + 7) // 8 for column in unsigned
    )
    planes = [
        column.view(np.uint8)[byte::8]
        for column, width in zip(unsigned, widths)
        for byte in range(width)
    ]
    return np.stack(planes), widths


def _compress_planes(planes: np.ndarray, widths: bytes) -> bytes:
    header = planes.shape[1].to_bytes(4, "little") + bytes([len(widths)]) + widths
    return header + pa.compress(planes.ravel(), "zstd", asbytes=True)


def bucket_records(
    rows: DataFrame, emit: Emitter, buckets: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """Apply `emit` to `rows` and pack its records into (`bucket`, `parcel`) rows, ready to be grouped by bucket.

    If `buckets` exceeds `fan_out`, records are first partitioned by bucket range and then repacked into progressively
    narrower ranges, as in a radix sort.
    """
    span = 1
    while span * fan_out < buckets:
        span *= fan_out
    packed_df = rows.mapInArrow(partial(_pack_by_bucket, emit, span), _SCHEMA)
    while span > 1:
        span //= fan_out
        packed_df = _partition_by_bucket(packed_df, whole_buckets=False).mapInArrow(
            partial(_pack_by_bucket, _forward_records, span), _SCHEMA
        )
    return packed_df


def _pack_by_bucket(
    emit: Emitter, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack one parcel per range of `span` buckets. Records retain their bucket id column until the final stage."""
    for records in emit(batches):
        if not len(records[0]):
            continue
        range_ids = records[0].astype(np.int64) // span
        # Range ids in one pass are within `FAN_OUT` of each other, and NumPy sorts 16-bit keys in linear time.
        order = np.argsort(
            (range_ids - range_ids.min()).astype(np.uint16), kind="stable"
        )
        planes, widths = _to_byte_planes(
            [column[order] for column in (records if span > 1 else records[1:])]
        )
        starts, lengths = find_runs(range_ids[order])
        parcels = [
            _compress_planes(planes[:, start : start + length], widths)
            for start, length in zip(starts, lengths)
        ]
        yield pa.record_batch(
            {
                "bucket": range_ids[order[starts]],
                "parcel": pa.array(parcels, pa.binary()),
            }
        )


def _forward_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
    for _, chunks in _iter_buckets(batches):
        yield from chunks


def shuffle_and_reduce(
    packed_df: DataFrame,
    reduce_fn: Callable[[int, Iterator[Records]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle parcels by bucket and pass each bucket's records, in bounded chunks, to `reduce_fn` to produce rows."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, chunks in _iter_buckets(batches):
            yield from reduce_fn(bucket, chunks)

    return _partition_by_bucket(packed_df, whole_buckets=True).mapInArrow(
        reduce_partition, schema
    )


def shuffle_and_rebucket(
    packed_df: DataFrame,
    transform_fn: Callable[[int, Iterator[Records]], Iterable[Records]],
    buckets: int,
    whole_buckets: bool,
) -> DataFrame:
    """Shuffle parcels, apply `transform_fn` to each bucket's records and repack the output with `bucket_records`.

    If `whole_buckets` is false, Spark may split a large bucket across several tasks.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for bucket, chunks in _iter_buckets(batches):
            yield from transform_fn(bucket, chunks)

    return bucket_records(_partition_by_bucket(packed_df, whole_buckets), emit, buckets)


def _partition_by_bucket(packed_df: DataFrame, whole_buckets: bool) -> DataFrame:
    partitioned_df = (
        packed_df.repartition("bucket")
        if whole_buckets
        else packed_df.hint("rebalance", "bucket")
    )
    return partitioned_df.sortWithinPartitions("bucket")


def _iter_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[Records]]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["parcel"])
    )
    for bucket, group in groupby(rows, itemgetter(0)):
        yield bucket, _iter_chunks(
            unpack_records(parcel.as_py()) for _, parcel in group
        )


def _iter_chunks(parts: Iterator[Records]) -> Iterator[Records]:
    buffer, num_records = [], 0
    for part in parts:
        buffer.append(part)
        num_records += len(part[0])
        if num_records >= CHUNK_RECORDS:
            yield _flush_buffer(buffer)
            num_records = 0
    if buffer:
        yield _flush_buffer(buffer)


def _flush_buffer(buffer: list[Records]) -> Records:
    records = concatenate(buffer)
    buffer.clear()
    return records


def concatenate(parts: Iterable[Records]) -> Records:
    return [np.concatenate(column) for column in zip(*parts)]


def take(records: Records, indexer: np.ndarray) -> Records:
    return [column[indexer] for column in records]
