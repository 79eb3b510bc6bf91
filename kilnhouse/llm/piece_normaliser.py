"""Context-dependent SentencePiece normalisation: applying the character map and collapsing spaces.

A rule can match several characters and a run of spaces can have any length, so each text is
normalised in full before it is split into segments.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = "▁"
# Start-of-text marker; this byte never occurs in valid UTF-8.
BEGIN = b"\xff"

_SPACES = re.compile("  +")


def _parse_character_map(character_map: bytes) -> dict[str, str]:
    """Parse a serialised map: a size header, a double-array trie, and the null-terminated strings it points to."""
    if not character_map:
        return {}
    trie_end = 4 + int.from_bytes(character_map[:4], "little")
    units = np.frombuffer(character_map[4:trie_end], "<u4").tolist()
    replacements = character_map[trie_end:]
    targets = [
        idx ^ (unit >> 10 << (8 if unit & 0x200 else 0))
        for idx, unit in enumerate(units)
    ]
    arcs = defaultdict(list)
    for idx, unit in enumerate(units):
        if 0 < (byte := unit & 0x800000FF) < 256:
            arcs[idx ^ byte].append((bytes([byte]), targets[idx], unit & 0x100))

    rules, stack = {}, [(b"", targets[0])]
    while stack:
        prefix, state = stack.pop()
        for byte, target, is_final in arcs[state]:
            if is_final:
                start = units[target] & 0x7FFFFFFF
                rules[(prefix + byte).decode()] = replacements[
                    start : replacements.index(0, start)
                ].decode()
            stack.append((prefix + byte, target))
    return rules


def _build_character_class(characters: Iterable[str]) -> str:
    """Build a regex class for `characters` plus everything above U+FFFF, which `re` would otherwise test one by one."""
    bmp_chars = "".join(
        sorted({character for character in characters if character <= "\uffff"})
    )
    return f"[{re.escape(bmp_chars)}\U00010000-\U0010ffff]"


class Normaliser:
    """Applies the longest matching rule at each position. `collapse_spaces` also trims and collapses spaces."""

    def __init__(self, character_map: bytes, collapse_spaces: bool = False):
        self._rules = _parse_character_map(character_map)
        self._collapses = collapse_spaces
        self._longest = max(map(len, self._rules), default=0)
        continuation_class = _build_character_class(
            character for source in self._rules for character in source[1:]
        )
        single_char_class = _build_character_class(
            source for source in self._rules if len(source) == 1
        )
        # Any text that a rule matches is contained in a single match of this regex.
        self._stretches = re.compile(
            f"(.{continuation_class}+|{single_char_class})", re.DOTALL
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's normalised bytes prefixed with `BEGIN`, or empty bytes if it is or collapses to empty."""
        if self._rules or self._collapses:
            return pa.array(
                [self._marked(text) for text in texts.to_pylist()], pa.binary()
            )
        texts = texts.cast(pa.binary())
        return pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, BEGIN)
        )

    def rewrite(self, text: str) -> str:
        if not self._collapses:
            return "".join(self._outputs(text))
        parts, after_space = [], True
        for output in self._outputs(text):
            if part := output.lstrip(" ") if after_space else output:
                parts.append(part)
                after_space = part.endswith(" ")
        return "".join(parts).rstrip(" " + SPACE)

    def _marked(self, text: str) -> bytes:
        normalised = self.rewrite(text)
        return (
            BEGIN + normalised.encode()
            if (normalised if self._collapses else text)
            else b""
        )

    def _outputs(self, text: str) -> Iterator[str]:
        """Yield rule replacements and the text between them. Spaces within a replacement are never collapsed."""
        for idx, part in enumerate(
            self._stretches.split(text) if self._rules else [text]
        ):
            if idx % 2:
                yield from self._longest_matches(part)
            else:
                yield _SPACES.sub(" ", part) if self._collapses else part

    def _longest_matches(self, text: str) -> Iterator[str]:
        start = 0
        while start < len(text):
            source = text[start : start + self._longest]
            while len(source) > 1 and source not in self._rules:
                source = source[:-1]
            yield self._rules.get(source, source)
            start += len(source)
