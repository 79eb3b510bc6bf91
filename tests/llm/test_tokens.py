"""Test tokenization with cached segments against whole-text tokenization."""

import mmap
import random
import string
from concurrent.futures import ProcessPoolExecutor
from functools import cache
from itertools import pairwise
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kilnhouse.llm import tokens
from kilnhouse.llm.batches import iter_text_chunks
from kilnhouse.llm.queries import BYTE_BPE_FILE
from kilnhouse.llm.segment_memo import SegmentCache
from kilnhouse.llm.tokens import DocumentTokenizer, make_batch_encoder, vocabulary_file
from tests.llm.corpora import EDGE_CASE_TEXTS

# Fragments that affect segment boundaries: all kinds of whitespace, punctuation, contractions and special tokens.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000.,;:!?'-*_|1sé×÷ßÿ漢🙂▁",
    *("  ", "'ll", "the", "In", "<|endoftext|>", "<s>"),
]
TEXTS = st.lists(
    st.text(max_size=20)
    | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    max_size=8,
)


@cache
def library(name=BYTE_BPE_FILE):
    return Tokenizer.from_file(str(vocabulary_file(name)))


@cache
def encoder(name):
    return DocumentTokenizer.from_file(vocabulary_file(name), end_id=7).start()


def reference_token_ids(text, end_id, name=BYTE_BPE_FILE):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end_id]


def encode_segmented(texts, name=BYTE_BPE_FILE):
    ids, offsets = encoder(name)(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(texts=TEXTS)
@example(texts=EDGE_CASE_TEXTS[1:])
@example(texts=["a\n\n", "b"])
@example(texts=["a\n\n", "", "b  ", "c"])
@example(texts=["a\n\n<|endoftext|>b"])
def test_segmented_encoding_matches_whole_text_encoding(name, texts):
    assert encode_segmented(texts, name) == [
        reference_token_ids(text, 7, name) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 0)
    assert [encode_segmented([text])[0] for text in EDGE_CASE_TEXTS[1:]] == [
        reference_token_ids(text, 7) for text in EDGE_CASE_TEXTS[1:]
    ]


@pytest.mark.parametrize("memory", [0, 256, 1 << 20])
def test_cache_handles_slot_collisions_and_shared_prefixes(memory):
    encode = make_batch_encoder(lambda segment: [len(segment), *segment.lstrip(b"x")])
    segments = pa.array(
        [
            prefix * size + suffix
            for prefix in (b"x", b"y")
            for size in range(20)
            for suffix in (b"\0", b"z")
        ]
    )
    segment_cache = SegmentCache(encode, memory)
    assert [segment_cache(segments[start:]) for start in (40, 0, 7, 80)] == [
        encode(segments[start:]) for start in (40, 0, 7, 80)
    ]


def test_cached_segment_is_not_reencoded():
    cache_misses = []
    segment_cache = SegmentCache(
        make_batch_encoder(lambda segment: cache_misses.append(segment) or [1]), 1 << 20
    )
    for segments in ([b" one", b" two"], [b" two", b" three", b" one"]):
        segment_cache(pa.array(segments))
    assert cache_misses == [b" one", b" two", b" three"]


def megabytes_held_after_each(encoders):
    # Generate synthetic words, nearly all of them distinct.
    rng = random.Random(0)
    words = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(160_000)]
    texts = pa.array([" ".join(words[start::100]) for start in range(100)])
    tokenizer = DocumentTokenizer.from_file(vocabulary_file(BYTE_BPE_FILE), end_id=7)
    rss_mb = []
    for _ in range(encoders):
        tokenizer.start()(texts)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        rss_mb.append(
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE >> 20
        )
    return rss_mb


def test_worker_does_not_leak_memory_across_encoders():
    # Use a fresh process, since reusing memory freed by other tests could mask a leak.
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        _, second_rss_mb, _, fourth_rss_mb = executor.submit(
            megabytes_held_after_each, 4
        ).result()
    assert fourth_rss_mb - second_rss_mb < 32


def test_alphabetic_added_token_matches_inside_word():
    tokenizer = Tokenizer.from_str(library().to_str())
    tokenizer.add_tokens(["kiln"])
    ids, _ = DocumentTokenizer(tokenizer.to_str(), end_id=7).start()(
        pa.array(["two kilns burn"])
    )
    assert ids.tolist() == [*tokenizer.encode("two kilns burn").ids, 7]


@pytest.mark.parametrize("added", ["  ", "\nkiln"])
def test_added_token_with_whitespace_is_not_split(added):
    tokenizer = Tokenizer.from_str(library().to_str())
    text = f"two{added}s burn"
    tokenizer.add_tokens([added])
    ids, _ = DocumentTokenizer(tokenizer.to_str(), end_id=7).start()(pa.array([text]))
    assert ids.tolist() == [*tokenizer.encode(text).ids, 7]


def test_chunks_are_bounded_and_keep_all_rows_intact():
    texts = ["", "x" * 500, *["y" * 30] * 20]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_text_chunks([pa.record_batch({"text": texts})], 100)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[1:])) < 100 for chunk in chunks)
