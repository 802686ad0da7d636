"""Self-join on hashed keys, optimised for high-cardinality keys that mostly have a single owner."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revloom.llm.support import parcels
from revloom.llm.support.arrays import mix64, find_runs, to_list_array
from revloom.llm.support.parcels import Emitter, Records


def find_shared_keys(
    df: DataFrame,
    emit: Emitter,
    buckets: int,
    payload_cols: Sequence[str] = (),
    with_first: bool = False,
) -> DataFrame:
    """Return the records whose key also occurs with a smaller owner id.

    `with_first` also includes the records of each shared key's minimum owner.

    `emit` yields the columns routing hash, key and owner, followed by `payload_cols`. The routing hash is a second
    hash of the key's source value and selects the bucket, so keys only need to be distinct within a bucket,
    regardless of input size.

    Matching records stay packed and are rebucketed by owner. Each output row has an `owner`, an array of `keys` and
    one array per payload column. An owner can span several rows, and `with_first` can produce duplicate records.

    To avoid skew from hot keys, each input slice sends only a key's minimum owner to that key's bucket. The slice's
    other owners are already known to match and are passed through.
    """

    def combine_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for routing_hash, *records in emit(batches):
            first_idx, shared_idx = _flag_key_collisions(
                records[0], records[1], with_first
            )
            selected_idx = np.concatenate([first_idx, shared_idx])
            is_resolved = np.repeat([False, True], [len(first_idx), len(shared_idx)])
            bucket = mix64(
                np.concatenate(
                    [routing_hash[first_idx], records[1][shared_idx].astype(np.uint64)]
                )
            ) % np.uint64(buckets)
            yield [bucket, is_resolved, *parcels.take(records, selected_idx)]

    def resolve_bucket(_: int, chunks: Iterator[Records]) -> Iterator[Records]:
        min_owner_records = []
        for is_resolved, *records in chunks:
            candidates = parcels.concatenate(
                [*min_owner_records, parcels.take(records, is_resolved == 0)]
            )
            first_idx, shared_idx = _flag_key_collisions(
                candidates[0], candidates[1], with_first
            )
            min_owner_records = [parcels.take(candidates, first_idx)]
            matches = parcels.concatenate(
                [
                    parcels.take(records, is_resolved == 1),
                    parcels.take(candidates, shared_idx),
                ]
            )
            yield [mix64(matches[1]) % np.uint64(buckets), *matches]

    schema = ", ".join(
        ["owner long", *[f"{name} array<long>" for name in ("keys", *payload_cols)]]
    )
    # Sort so a task retried after executor loss produces the same slices. Otherwise a record could change buckets.
    bucketed_df = parcels.bucket_records(
        df.sortWithinPartitions(*df.columns), combine_locally, buckets
    )
    matches_df = parcels.shuffle_and_rebucket(
        bucketed_df, resolve_bucket, buckets, whole_buckets=True
    )
    return parcels.shuffle_and_reduce(
        matches_df,
        lambda _, chunks: (_group_by_owner(chunk, payload_cols) for chunk in chunks),
        schema,
    )


def _flag_key_collisions(
    keys: np.ndarray, owners: np.ndarray, with_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one minimum-owner record per key, and the indices of the records to report as shared."""
    order = np.argsort(keys)
    starts, lengths = find_runs(keys[order])
    owners = owners[order]
    is_duplicate = owners > np.repeat(np.minimum.reduceat(owners, starts), lengths)
    min_owner_idx = np.flatnonzero(~is_duplicate)
    first_idx = order[min_owner_idx[np.searchsorted(min_owner_idx, starts)]]
    shared_idx = order[is_duplicate]
    if with_first:
        shared_idx = np.concatenate(
            [shared_idx, first_idx[np.logical_or.reduceat(is_duplicate, starts)]]
        )
    return first_idx, shared_idx


def _group_by_owner(records: Records, payload_cols: Sequence[str]) -> pa.RecordBatch:
    keys, owners, *payload = parcels.take(records, np.argsort(records[1]))
    starts, lengths = find_runs(owners)
    lists = [to_list_array(column, lengths) for column in (keys, *payload)]
    return pa.record_batch([owners[starts], *lists], ["owner", "keys", *payload_cols])
