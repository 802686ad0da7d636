from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from revloom.llm.support import parcels
from revloom.llm.support.arrays import merge_intervals
from revloom.llm.support.batches import iter_text_slices
from revloom.llm.support.collisions import find_shared_keys
from revloom.llm.support.sampling import sample_training_data
from revloom.llm.support.spelling import LetterWords
from revloom.llm.support.words import LOWER_CASE, Words
from tests.llm.corpora import to_multiset, lower_ascii, split_words

HYPOTHESIS_SETTINGS = settings(max_examples=60, deadline=None, database=None)
texts = st.lists(
    st.none() | st.text("aAbé😀 \x00 \t\n\x0b\x1c", max_size=60), min_size=1, max_size=6
)


@HYPOTHESIS_SETTINGS
@given(texts)
def test_tokenization_matches_regex_reference(batch):
    words = Words(pa.array(batch, pa.string()), LOWER_CASE)
    expected = [word for text in batch for word in split_words(lower_ascii(text))]
    vocabulary, word_ids = words.dictionary()
    assert [
        vocabulary[word_id].as_py().decode()[:-1] for word_id in word_ids
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in batch]
    assert (
        len(set(zip(words.hashes().tolist(), expected)))
        == len(set(expected))
        == len(set(words.hashes().tolist()))
    )


def test_word_hash_depends_on_every_byte():
    words = [
        "a" * i + "b" + "a" * (length - i - 1)
        for length in range(1, 50)
        for i in range(length)
    ]
    assert len(set(Words(pa.array([" ".join(words)])).hashes().tolist())) == len(words)


def test_letter_words_split_on_non_letters_and_fold_case():
    words = LetterWords(pa.array(["Été—ÉTÉ,été 42", None, "́ ½ …", "नमस्ते"]))
    assert np.diff(words.first).tolist() == [3, 0, 0, 1]
    assert len(set(words.word_keys()[words.sequence[:3]].tolist())) == 1
    assert len(words.gram_keys(3, words.sequence[:1])[0]) == len([" ét", "été", "té "])


def test_slices_cover_all_rows_without_splitting_texts():
    batch = pa.array(["a" * 30, None, "b" * 500, "", "c" * 40, "d" * 70, "e"])
    slices = list(iter_text_slices(batch, 100))
    assert [i for row_slice in slices for i in range(7)[row_slice]] == list(range(7))
    assert len(slices) == 3


def test_merges_adjacent_and_nested_intervals():
    starts, ends = merge_intervals(
        np.array([10, 0, 3, 11, 30]), np.array([20, 3, 5, 12, 31])
    )
    assert list(zip(starts, ends)) == [(0, 5), (10, 20), (30, 31)]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300)), max_size=40
    )
)
def test_pack_and_unpack_records_round_trip(rows):
    columns = list(np.array(rows, np.int64).reshape(-1, 2).T)
    assert [
        column.tolist()
        for column in parcels.unpack_records(parcels.pack_records(columns))
    ] == [c.tolist() for c in columns]


def test_multi_stage_shuffle_routes_records_to_correct_bucket(spark):
    def emit_records(batches):
        for batch in batches:
            yield [batch["id"].to_numpy() % 50, batch["id"].to_numpy()]

    def sum_bucket(bucket, chunks):
        yield pa.record_batch(
            {"bucket": [bucket], "total": [sum(int(ids.sum()) for (ids,) in chunks)]}
        )

    bucketed = parcels.bucket_records(
        spark.range(1000, numPartitions=3), emit_records, buckets=50, fan_out=4
    )
    expected = [(bucket, sum(range(bucket, 1000, 50))) for bucket in range(50)]
    assert to_multiset(
        parcels.shuffle_and_reduce(bucketed, sum_bucket, "bucket long, total long"),
        "bucket",
        "total",
    ) == to_multiset(expected)


def test_finds_shared_keys_when_bucket_spans_multiple_chunks(spark, monkeypatch):
    def emit_keys(batches):
        for batch in batches:
            for owners in np.array_split(batch["id"].to_numpy()[::-1], 20):
                keys = np.where(owners % 3 == 0, 0, owners % 700).astype(np.uint64)
                yield keys, keys, owners

    monkeypatch.setattr(parcels, "CHUNK_RECORDS", 5)
    actual = find_shared_keys(
        spark.range(1000, numPartitions=3), emit_keys, buckets=4
    ).collect()
    key_by_owner = [0 if owner % 3 == 0 else owner % 700 for owner in range(1000)]
    expected = [
        (owner, key)
        for owner, key in enumerate(key_by_owner)
        if key_by_owner.index(key) < owner
    ]
    assert to_multiset(
        (row.owner, key) for row in actual for key in row["keys"]
    ) == to_multiset(expected)


def test_sampling_respects_size_limits_and_keeps_rare_labels(spark):
    columns = (
        "id AS key",
        "IF(id < 5, 'rare', 'common') AS label",
        "lpad(id, 10, 'x') AS text",
    )
    df = spark.range(3000).selectExpr(*columns)

    def count_sampled_labels(max_rows: int, max_bytes: int) -> Counter:
        sample_df = sample_training_data(
            df.select("key", "label"), df.select("key", "text"), max_rows, max_bytes
        )
        return Counter(row.label for row in sample_df.collect())

    assert count_sampled_labels(100, 10**6) == {"rare": 5, "common": 50}
    assert count_sampled_labels(100, 190) == {"rare": 5, "common": 10}
