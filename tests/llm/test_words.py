"""Test word tokenization of texts that span multiple chunks."""

import pyarrow as pa

from kilnhouse.llm import words


def test_chunks_share_one_vocabulary(monkeypatch):
    monkeypatch.setattr(words, "CHUNK_BYTES", 4)
    tokens = words.Tokens.of(pa.array(["a B a", "", "c b  d ", "A e"]))
    assert tokens.words.to_pylist() == ["a", "b", "", "c", "d", "e"]
    assert tokens.words.take(tokens.places).to_pylist() == [
        "a",
        "b",
        "a",
        "",
        "",
        "c",
        "b",
        "d",
        "",
        "a",
        "e",
        "",
    ]
    assert tokens.offsets.tolist() == [0, 4, 5, 9, 12]
