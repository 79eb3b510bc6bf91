"""Test rank, select and the wavelet matrix against plain arrays, and check that shard files round-trip exactly."""

import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard

from kilnhouse.llm.bit_vector import BitVector
from kilnhouse.llm.queries import (
    SHARD_END_ID,
    load_byte_bpe_tokenizer,
    stored_token_ids,
)
from kilnhouse.llm.token_shards import Shard, TokenShards
from kilnhouse.llm.wavelet_matrix import WaveletMatrix
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, read_sample_rows
from tests.llm.test_tokens import reference_token_ids


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("token shards")


@pytest.fixture(scope="module")
def shards(spark, folder):
    token_shards = TokenShards(spark, str(folder))
    token_shards.write(
        corpus(spark, EDGE_CASE_ROWS), load_byte_bpe_tokenizer(0), shard_tokens=300
    )
    return token_shards


@pytest.fixture(scope="module")
def stored(shards):
    """Return (token_id, doc_id, offset) for each token in the corpus, in storage order."""
    rows = shards.documents().orderBy("start").collect()
    return [
        (token, row.doc_id, offset)
        for row in rows
        for offset, token in enumerate(np.frombuffer(row.ids, "<u4").tolist())
    ]


@pytest.mark.parametrize(
    ("length", "density"),
    [(0, 0.5), (1, 1), (512, 1), (513, 0), (5000, 0.5), (9000, 0.001)],
)
def test_rank_and_select_match_brute_force(length, density):
    bits = np.random.default_rng(0).random(length) < density
    vector = BitVector.of(bits)
    assert vector.rank(np.arange(length + 1)).tolist() == [0, *np.cumsum(bits)]
    for bit in (0, 1):
        positions = np.flatnonzero(bits == bit)
        assert (
            vector.select(bit, np.arange(len(positions))[::-3]).tolist()
            == positions[::-3].tolist()
        )


@pytest.mark.parametrize("alphabet", [1, 2, 3, 255, 256, 257, 70_000])
def test_wavelet_matrix_queries_match_plain_array(alphabet):
    ids = 3 * np.random.default_rng(0).permutation(
        np.arange(max(alphabet, 3000), dtype=np.uint32) % alphabet
    )
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(len(ids))).tolist()
        == ids.tolist()
    )
    for token in (*ids[:10], 1):
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token, 5, 2000) == np.count_nonzero(ids[5:2000] == token)


def test_shards_round_trip_all_rows_in_doc_id_order(shards):
    rows = shards.documents().orderBy("start").collect()
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    )
    assert actual == Counter(
        (doc_id, *reference_token_ids(text, 0)) for doc_id, text in EDGE_CASE_ROWS
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]
    assert shards.manifest().count() > 5


def test_access_counts_and_occurrences_span_shards(shards, stored):
    common_id = reference_token_ids(" the", 0)[0]
    absent_id = 50_000
    assert sorted(shards.tokens(250, 1500).collect()) == [
        (position, stored[position][0]) for position in range(250, 1500)
    ]
    counts = Counter(token for token, _, _ in stored)
    assert dict(shards.counts([common_id, 0, absent_id]).collect()) == {
        common_id: counts[common_id],
        0: counts[0],
        absent_id: 0,
    }
    expected = [
        (position, *location)
        for position, (token, *location) in enumerate(stored)
        if token == common_id
    ]
    assert sorted(shards.occurrences(common_id).collect()) == expected


def test_ignores_orphan_files_and_detects_corruption(shards, folder):
    content = next(folder.glob("*.wm")).read_bytes()
    (folder / "left-by-a-lost-task.wm").write_bytes(content)
    assert shards.documents().count() == len(EDGE_CASE_ROWS)
    with pytest.raises(zstandard.ZstdError):
        # Flip one bit to deliberately corrupt the shard.
        Shard.from_bytes(content[:-9] + bytes([content[-9] ^ 1]) + content[-8:])


def test_existing_shards_are_not_overwritten(spark, shards):
    with pytest.raises(FileExistsError):
        shards.write(corpus(spark, []), load_byte_bpe_tokenizer(0))


def test_stored_token_ids_reports_offset_and_checksum_per_document(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_sample_rows(small_dir)):
        ids = reference_token_ids(text, SHARD_END_ID)
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(stored_token_ids(spark, small_dir).collect()) == expected
