"""Token ids for whole texts, at about the cost of encoding each distinct word once per worker.

A tokenizer never joins characters across certain places, such as the space before a word. Texts
are cut there, only segments that the worker does not remember go through the tokenizer, and the ids
are gathered by array operations. The result is the same as encoding each text whole.
"""

import codecs
import json
import os
import string
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE, Model

from kilnhouse.llm.batches import as_bytes, to_binary_array, flatten, interleave
from kilnhouse.llm.segment_memo import EncodeSegments, SegmentCache

# Token ids travel as binary values of little-endian unsigned 32-bit numbers.
ID_TYPE = "<u4"
# The memory a worker spends on remembered segments.
MEMO_BYTES = 64 << 20
# Encoding takes about 25 times the memory of its text, so it is given little at a time.
ENCODE_BYTES = 512 << 10
# Enough to spread the cost of a call, and few enough to keep the tokenizer's queue of merges short.
WORDS_PER_STRING = 16

# Byte-level vocabularies spell a printable byte as itself, and the others with the characters from U+0100 on.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
# ASCII controls and space, and the first UTF-8 bytes of all other white space.
_MAY_START_WHITE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# An optional space, then either letters of Latin-1 in UTF-8, or ASCII digits, or ASCII punctuation.
_PLAIN_WORD = r"^ ?(?:(?:[A-Za-z]|\xC3[^\x97\xB7])*|[0-9]+|[[:punct:]]+)$"
# No UTF-8 text has this byte, so a vocabulary learned from text merges it with nothing.
_SEPARATOR = 0xFF

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """A file in the folder of tokenizer vocabularies, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class SegmentEncoder:
    """`cuts` says for every byte but the first whether a segment may start there; `encode` gives segments' ids.

    `cuts` gets the joined bytes of all texts and the offsets of the texts in them.
    """

    def __init__(
        self,
        cuts: Callable[[np.ndarray, np.ndarray], np.ndarray],
        encode: EncodeSegments,
    ):
        self._cuts = cuts
        self._encode = SegmentCache(encode, MEMO_BYTES)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the offsets of the texts in it."""
        data, text_offsets = flatten(texts)
        is_bound = np.zeros(len(data) + 1, bool)
        is_bound[1:-1] = self._cuts(data, text_offsets)
        is_bound[text_offsets] = True
        bounds = np.flatnonzero(is_bound)
        segments = to_binary_array(data, bounds).dictionary_encode()
        ids, offsets = flatten(
            self._encode(segments.dictionary).take(segments.indices), ID_TYPE
        )
        return ids, offsets[np.searchsorted(bounds, text_offsets)]


def make_batch_encoder(encode: Callable[[bytes], list[int]]) -> EncodeSegments:
    """Encode segments by a function that takes a single one."""
    return lambda segments: pa.array(
        [array("I", encode(each)).tobytes() for each in as_bytes(segments)], pa.binary()
    )


@dataclass(frozen=True)
class DocumentTokenizer:
    """A `tokenizers` definition and the id that ends each document. Tasks get it from here, not from a file."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> "DocumentTokenizer":
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def start(self) -> Encoder:
        """An encoder for one worker: from texts to their ids, each text's closed by the end id, and offsets."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode_any = make_batch_encoder(
            lambda segment: tokenizer.encode(
                segment.decode(), add_special_tokens=False
            ).ids
        )
        added_starts = [
            token.content.encode()[0]
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        cuts = partial(_byte_level_cuts, added_starts=added_starts)

        if not _is_plain_byte_level(tokenizer):
            encoder = SegmentEncoder(_no_cuts, encode_any)
        else:
            _disable_bpe_cache(tokenizer.model)
            in_bulk = _supports_joined_word_encoding(tokenizer)
            encoder = SegmentEncoder(
                cuts,
                (
                    _make_bulk_word_encoder(tokenizer.model, encode_any)
                    if in_bulk
                    else encode_any
                ),
            )

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids, offsets = encoder(texts)
            return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )

        return encode


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Whether texts are split by the standard byte-level pattern alone, which `_byte_level_cuts` relies on."""
    splitter = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    return (
        tokenizer.normalizer is None
        and splitter.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or _has_internal_cut(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _disable_bpe_cache(model: Model) -> None:
    """Leave remembering to the memo, which is freed with its encoder.

    What a BPE model caches outlives the model. Filled with joined words, which hardly ever come twice,
    it would leave about 65 MB in a worker after every job.
    """
    if isinstance(model, BPE):
        model._resize_cache(0)


def _supports_joined_word_encoding(tokenizer: Tokenizer) -> bool:
    """Whether plain words with the separator between them get the ids that each gets alone."""
    model = tokenizer.model
    separator = _BYTE_LEVEL_ALPHABET[_SEPARATOR]
    added = pa.array(
        [token.content for token in tokenizer.get_added_tokens_decoder().values()],
        pa.binary(),
    )
    return (
        isinstance(model, BPE)
        and not (
            model.dropout
            or model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and [
            token
            for token in tokenizer.get_vocab(with_added_tokens=False)
            if separator in token
        ]
        == [separator]
        and not _are_plain_words(added).any()
    )


def _are_plain_words(segments: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(segments, _PLAIN_WORD).to_numpy(
        zero_copy_only=False
    )


def _make_bulk_word_encoder(model: BPE, encode_any: EncodeSegments) -> EncodeSegments:
    """A plain word needs no splitting, which costs more than its merges. So such words go straight to the model."""
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    merger = Tokenizer(model)
    separator_id = model.token_to_id(_BYTE_LEVEL_ALPHABET[_SEPARATOR])

    def merge(words: pa.Array) -> pa.Array:
        data, offsets = flatten(words)
        letters, _ = codecs.charmap_decode(
            np.insert(data, offsets[:-1], _SEPARATOR), None, _BYTE_LEVEL_ALPHABET
        )
        starts = (offsets[:-1] + np.arange(len(words)))[::WORDS_PER_STRING].tolist()
        strings = [
            letters[start:end] for start, end in pairwise([*starts, len(letters)])
        ]
        merged = array("I")
        for encoding in merger.encode_batch_fast(strings, add_special_tokens=False):
            merged.fromlist(encoding.ids)
        ids = np.asarray(merged, ID_TYPE)
        bounds = np.append(np.flatnonzero(ids == separator_id), len(ids))
        return to_binary_array(
            ids.compress(ids != separator_id), bounds - np.arange(len(bounds))
        )

    def encode(segments: pa.Array) -> pa.Array:
        plain = _are_plain_words(segments)
        return interleave(
            plain, merge(segments.filter(plain)), encode_any(segments.filter(~plain))
        )

    return encode


def _has_internal_cut(characters: str) -> bool:
    """Whether a cut falls inside these characters where they stand between two letters."""
    data = np.frombuffer(f"a{characters}a".encode(), np.uint8)
    return _byte_level_cuts(data, np.array([0, len(data)]))[1:-1].any()


def _no_cuts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    return np.zeros_like(data[1:], bool)


def _byte_level_cuts(
    data: np.ndarray, text_offsets: np.ndarray, added_starts: Sequence[int] = ()
) -> np.ndarray:
    """Before the space and around the line break that ends a run of white space, and after the last letter of a word.

    Only digits and common marks count as ending a word, which leaves the usual special tokens whole.
    The tokenizer keeps a run in one piece at the end of a text and before an added token, so a run
    is not cut before one of `text_offsets` or before `added_starts`, the first bytes of those tokens.
    """
    cuts = _no_cuts(data, text_offsets)
    starts_text = np.zeros(len(data) + 1, bool)
    starts_text[text_offsets] = True
    keeps_run = _MAY_START_WHITE_SPACE | np.isin(np.arange(256), added_starts)
    gaps = np.flatnonzero((data[1:-1] == ord(" ")) | (data[1:-1] == ord("\n")))
    gaps = gaps[~(keeps_run[data[gaps + 2]] | starts_text[gaps + 2])]
    cuts[gaps] = True
    cuts[gaps[data[gaps + 1] == ord("\n")] + 1] = True
    marks = np.flatnonzero(
        (data[1:] >= ord("!")) & (data[1:] <= ord(";")) | (data[1:] == ord("?"))
    )
    accented = (data[marks - 1] == 0xC3) & (data[marks] != 0x97) & (data[marks] != 0xB7)
    cuts[marks[_IS_LETTER[data[marks]] | accented]] = True
    return cuts
