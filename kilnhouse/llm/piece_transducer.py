"""A SentencePiece model compiled into weighted finite-state transducers.

Three transducers are composed lazily with the input as the search reaches each state:

- the normaliser escapes spaces and adds the dummy prefix to text preprocessed by `piece_normaliser`;
- the lexicon is a trie that consumes a piece's characters, emits its id and returns to the root,
  where a fallback arc emits the bytes of any out-of-vocabulary character;
- the grammar weights each piece given the previous one.

The encoding is the shortest path in the tropical semiring, where weights are summed along a path and
the minimum is chosen. In a unigram model, a piece's weight is its negative log-probability. BPE merge
ranks are not additive, but the BPE encoding is the only sequence in which every adjacent pair is
reproduced by running the merges on its own characters (Berglund et al., "Constructing a BPE Tokenization
DFA", 2024). The BPE grammar therefore gives all other pairs an infinite weight.
"""

import math
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from kilnhouse.llm.piece_normaliser import BEGIN, SPACE, Normaliser

NO_PIECE = -1
# Unigram score penalty for an unknown character, relative to the least likely piece.
UNKNOWN_PENALTY = 10.0
MAX_CACHED_ARCS = 1 << 20

_Kind = ModelProto.SentencePiece
_INVALID_UTF8_BYTE = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding and decoding settings of a SentencePiece model file."""

    pieces: dict[str, int]
    scores: list[float]
    surfaces: list[bytes]
    byte_ids: list[int]
    is_bpe: bool
    adds_prefix: bool
    collapses_spaces: bool
    character_map: bytes
    decoding_map: bytes


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a BPE or unigram model that has byte fallback and marks spaces at the start of a piece."""
    model = ModelProto.FromString(Path(path).read_bytes())
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    if (
        trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or not (trainer.byte_fallback and normaliser.escape_whitespaces)
        or trainer.treat_whitespace_as_suffix
        or any(
            entry.type in (_Kind.USER_DEFINED, _Kind.UNUSED) for entry in model.pieces
        )
    ):
        raise ValueError(
            f"{path}: only BPE and unigram models with byte fallback, spaces escaped as prefixes "
            "and no user-defined or unused pieces are supported"
        )

    def get_surface_bytes(entry: _Kind) -> bytes:
        if entry.type == _Kind.BYTE:
            return bytes.fromhex(entry.piece[3:5])
        surface_by_type = {
            _Kind.NORMAL: entry.piece.replace(SPACE, " "),
            _Kind.UNKNOWN: trainer.unk_surface,
        }
        return surface_by_type.get(entry.type, "").encode()

    piece_to_id = {entry.piece: piece_id for piece_id, entry in enumerate(model.pieces)}
    return PieceModel(
        pieces={
            entry.piece: piece_to_id[entry.piece]
            for entry in model.pieces
            if entry.type == _Kind.NORMAL
        },
        scores=[entry.score for entry in model.pieces],
        surfaces=[get_surface_bytes(entry) for entry in model.pieces],
        byte_ids=[piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)],
        is_bpe=trainer.model_type == TrainerSpec.BPE,
        adds_prefix=normaliser.add_dummy_prefix,
        collapses_spaces=normaliser.remove_extra_whitespaces,
        character_map=normaliser.precompiled_charsmap,
        decoding_map=model.denormalizer_spec.precompiled_charsmap,
    )


class _MergeGrammar(dict):
    """BPE arc weights keyed by `prev_id * size + piece_id`, computed lazily and cached."""

    def __init__(self, model: PieceModel):
        self.size = len(model.scores)
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in model.pieces.items()
        }
        self._histories = {
            piece_id: self._history(piece) for piece, piece_id in model.pieces.items()
        }

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Run BPE on a piece's characters and return (first symbol, last symbol, merge score) for each step."""
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(symbols[idx] + symbols[idx + 1], -math.inf)
                for idx in range(len(symbols) - 1)
            ]
            if (best_score := max(scores)) == -math.inf:
                return []
            steps.append((symbols[0], symbols[-1], best_score))
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return [*steps, (piece, piece, -math.inf)]

    def _stay_apart(self, left: list, right: list) -> bool:
        """Replay two merge histories and return True if the pair across their boundary is never the best merge."""
        left_step = right_step = 0
        while True:
            (_, left_symbol, left_score), (right_symbol, _, right_score) = (
                left[left_step],
                right[right_step],
            )
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score < right_score:
                right_step += 1
            elif left_score > -math.inf:
                left_step += 1
            else:
                return True

    def __missing__(self, arc: int) -> float:
        if len(self) >= MAX_CACHED_ARCS:
            self.clear()
        prev_id, piece_id = divmod(arc, self.size)
        history = self._histories[piece_id]
        is_allowed = history and (
            prev_id == NO_PIECE or self._stay_apart(self._histories[prev_id], history)
        )
        weight = self[arc] = 1.0 if is_allowed else math.inf
        return weight


class _UnigramGrammar:
    """Unigram arc weights, which are independent of the previous piece."""

    def __init__(self, model: PieceModel):
        self.size = len(model.scores)
        self._scores = model.scores

    def __getitem__(self, arc: int) -> float:
        return -self._scores[arc % self.size]


class EncodingTransducer:
    def __init__(self, model: PieceModel):
        self._prefix = SPACE.encode() * model.adds_prefix
        self._grammar = _MergeGrammar(model) if model.is_bpe else _UnigramGrammar(model)
        self._byte_ids = model.byte_ids
        self._fallback_weight = (
            1.0 if model.is_bpe else UNKNOWN_PENALTY - min(model.scores)
        )
        # Each trie state maps a character to the next state and the id of the piece ending there, if any.
        self._root: dict[str, tuple[dict, int]] = {}
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:] = self._joined[BEGIN[0]] = True
        for piece in model.pieces:
            state = self._root
            for end, character in enumerate(piece, 1):
                state = state.setdefault(
                    character, ({}, model.pieces.get(piece[:end], NO_PIECE))
                )[0]
            for prev_char, next_char in zip(
                piece, piece[1:].replace(SPACE, " "), strict=False
            ):
                for variant in (prev_char, prev_char.replace(SPACE, " ")):
                    self._joined[variant.encode()[-1], next_char.encode()[0]] = True

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: between bytes never adjacent in a piece, all paths are at the root."""
        return ~self._joined.ravel().take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def normalise(self, segment: bytes) -> str:
        """Add the dummy prefix and escape spaces. With one arc per input symbol, composition is just relabelling."""
        return segment.replace(BEGIN, self._prefix).decode().replace(" ", SPACE)

    def shortest_path(self, segment: bytes) -> list[int]:
        """Return the piece ids along the minimum-weight path.

        The composition is acyclic, so a single forward pass finds it. One state per position is enough:
        a unigram grammar ignores the previous piece, and a BPE grammar allows only one path to each position.
        """
        text = self.normalise(segment)
        root = self._root
        grammar = self._grammar
        num_chars = len(text)
        distance = [0.0] + [math.inf] * num_chars
        backpointers = [(0, NO_PIECE)] * (num_chars + 1)
        for start in range(num_chars):
            path_weight = distance[start]
            arc_offset = backpointers[start][1] * grammar.size
            state = root
            if text[start] not in root or root[text[start]][1] == NO_PIECE:
                if (weight := path_weight + self._fallback_weight) < distance[
                    start + 1
                ]:
                    distance[start + 1], backpointers[start + 1] = weight, (
                        start,
                        NO_PIECE,
                    )
            end = start
            while end < num_chars and (arc := state.get(text[end])):
                state, piece_id = arc
                end += 1
                if (
                    piece_id != NO_PIECE
                    and (weight := path_weight + grammar[arc_offset + piece_id])
                    < distance[end]
                ):
                    distance[end], backpointers[end] = weight, (start, piece_id)

        ids, end = [], num_chars
        while end:
            end, piece_id = backpointers[end]
            if piece_id == NO_PIECE:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(text[end].encode())
                )
            else:
                ids.append(piece_id)
        return ids[::-1]


class DecodingTransducer:
    """The inverse transducer, which has exactly one path: each id emits its bytes, and the dummy prefix is removed."""

    def __init__(self, model: PieceModel):
        self._surfaces = np.array(model.surfaces, object)
        self._is_control = np.array([not surface for surface in model.surfaces])
        strip_prefix = model.adds_prefix or model.collapses_spaces
        self._prefixed = {
            piece_id
            for piece, piece_id in model.pieces.items()
            if strip_prefix and piece[0] == SPACE
        }
        # A model that collapses spaces drops all leading standalone space pieces, not just the first.
        self._lone_space = (
            model.pieces.get(SPACE, NO_PIECE) if model.collapses_spaces else NO_PIECE
        )
        self._denormaliser = Normaliser(model.decoding_map)

    def decode(self, ids: np.ndarray) -> str:
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError("an id lies outside the vocabulary")
        content_indices = (
            idx
            for idx, piece_id in enumerate(ids)
            if self._surfaces[piece_id] and piece_id != self._lone_space
        )
        if not len(ids := ids[next(content_indices, len(ids)) :]):
            return ""
        # Control pieces emit nothing, but a multi-byte character cannot span one.
        runs = np.split(ids, np.flatnonzero(self._is_control[ids]))
        text = "".join(
            _decode_utf8_lossy(b"".join(self._surfaces[run].tolist())) for run in runs
        )
        return self._denormaliser.rewrite(text[ids[0] in self._prefixed :])


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_UTF8_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))
