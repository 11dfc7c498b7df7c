"""Tests for record files: round trips, parsing without the library, and corruption detection."""

import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from flagfall.llm import queries, record_format
from flagfall.llm.checksums import crc32c
from flagfall.llm.token_records import read_records, write_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 5000),
    *(generate_text(n, n) for n in range(40)),
    "twice",
    "twice",
]
IDS = [None, *range(-5, 3 * len(TEXTS) - 14, 3), 2**62, 2**62]


@pytest.fixture(scope="module")
def ids_of(byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture
def folder(spark, byte_tokenizer, tmp_path):
    docs = with_conflicting_columns(
        make_documents_df(spark, TEXTS, IDS), "shard", "start"
    )
    write_records(docs, str(tmp_path / "a set"), byte_tokenizer, 2, shard_bytes=400)
    return tmp_path / "a set"


def bitwise_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 * (crc & 1))
    return crc ^ 0xFFFFFFFF


def masked_crc(data):
    crc = bitwise_crc32c(data)
    return struct.pack("<I", (((crc >> 15) | (crc << 17)) + 0xA282EAD8) % 2**32)


def test_crc32c_matches_standard():
    assert crc32c([b"123456789", bytes(32), b""]).tolist() == [
        0xE3069283,
        0x8A9136AA,
        0,
    ]
    messages = [
        random.Random(n).randbytes(n) for n in (*range(120, 132), 1, 3, 1000, 9000)
    ]
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))


def test_large_token_ids_round_trip_as_uint32():
    token_bytes = np.array([1, 2**16, 2**32 - 1], "<u4").tobytes()
    assert record_format.deserialize(record_format.serialize(0, token_bytes)) == (
        0,
        token_bytes,
    )


def test_records_round_trip_in_order_and_shuffle_deterministically(
    spark, folder, ids_of
):
    expected = list(map(ids_of, TEXTS))
    rows = read_records(spark, str(folder)).collect()
    assert [np.frombuffer(row.token_bytes, "<u4").tolist() for row in rows] == expected
    offsets = accumulate(map(len, expected), initial=0)
    assert [row[:3] for row in rows] == list(zip(range(len(IDS)), IDS, offsets))

    shuffled, same_seed_rows, other_seed_rows = (
        read_records(spark, str(folder), seed).collect() for seed in (1, 1, 2)
    )
    assert (
        sorted(shuffled) == rows
        and shuffled == same_seed_rows
        and shuffled not in (other_seed_rows, rows)
    )


def test_shards_can_be_parsed_using_only_length_prefixes(folder, ids_of):
    actual = []
    for path in sorted((folder / "shards").glob("*.records")):
        data, offset, offsets = path.read_bytes(), 0, []
        while offset < len(data):
            (length,) = struct.unpack_from("<Q", data, offset)
            payload = data[offset + 12 : offset + 12 + length]
            assert data[offset + 8 : offset + 12] == masked_crc(
                data[offset : offset + 8]
            )
            assert data[offset + 12 + length : offset + 16 + length] == masked_crc(
                payload
            )
            actual.append(np.frombuffer(payload[10:], "<u2").tolist())
            offsets.append(offset)
            offset += 16 + length
        assert np.fromfile(path.with_suffix(".index"), "<i8")[::3].tolist() == offsets
    assert actual == list(map(ids_of, TEXTS))


def test_read_ignores_orphan_files_and_raises_on_corruption(spark, folder):
    # Simulate two faults: a partial file left by a failed task, and a flipped bit.
    path = min((folder / "shards").glob("*.records"))
    path.with_name("00000000-000000-failed.records").write_bytes(path.read_bytes()[:-3])
    assert read_records(spark, str(folder)).count() == len(TEXTS)
    data = bytearray(path.read_bytes())
    data[14] ^= 1
    path.write_bytes(data)
    with pytest.raises(Exception, match="fails its length or checksum"):
        read_records(spark, str(folder)).collect()


def test_empty_dataset_round_trips_and_cannot_be_overwritten(
    spark, byte_tokenizer, tmp_path
):
    empty_df = make_documents_df(spark, [])
    output_dir = str(tmp_path / "set")
    assert write_records(empty_df, output_dir, byte_tokenizer, 2).collect() == []
    assert read_records(spark, output_dir).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_records(empty_df, output_dir, byte_tokenizer, 2)


def test_corpus_records_match_reference_tokenizer(spark, small_dir, ids_of):
    docs = sorted(queries.read_table(spark, small_dir).collect())
    token_ids = [np.array(ids_of(row.text), "<u4") for row in docs]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc.doc_id, offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, token_ids)
    ]
    assert [
        row[:4] for row in queries.token_record_files(spark, small_dir).collect()
    ] == expected
