"""Byte-pair encoding through a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that byte-pair encoding
produces. It starts with one state and an arc per byte, and every merge adds
one gadget, in order. For the merge of ``a`` and ``b`` to ``c``:

* the state entered by ``a`` is copied without its arc ``b``, as the pair no
  longer occurs side by side;
* every state with an arc ``a`` gets an arc ``c``, into the state that ``b``
  enters.

So a state is named by the token that enters it, and each arc remembers the
gadget that made or cut it. Encoding a word follows the arcs that spell it;
only one path does. Decoding writes out the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tourlake.llm.frames import texts

_WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_SPACE = r"\t\n\x0b\x0c\r \x85\xa0  -     　"
#: Words never cross from text into white space, so these units can be encoded one by one.
_UNITS = regex.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_LETTERS = regex.compile(r"\p{L}+")
_MARKS = (",", ".")
_REMEMBERED = 900_000
_LONG_UNIT = 100
#: The longest arc is looked up by this many first bytes.
_STEM = 4
#: Where white space follows white space, a text is split by the pattern alone.
_WIDE_GAPS = [a + b for a in "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B))) for b in " \n"]
_NEVER = 1 << 40


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenAutomaton:
    """The automaton of a byte-level vocabulary, given as the JSON text of its file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        byte = _byte_alphabet()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: bytes(byte[c] for c in t) for t, i in ids.items() if t not in self.special}
        self.labels |= {i: t.encode() for t, i in self.special.items()}
        self._special_text = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._cut: dict[tuple[int, int], int] = {}
        self._made: dict[int, tuple[int, int, int]] = {}
        self._arcs = {self.labels[ids[c]]: ids[c] for c in byte if c in ids}
        self._open: dict[int, bool] = {}
        self._units: dict[str, bytes] = {}
        for step, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self._add_gadget(step, ids[a], ids[b], ids[a + b])
        self._longest: dict[bytes, int] = {}
        for label in self._arcs:
            if len(label) >= _STEM:
                self._longest[label[:_STEM]] = max(len(label), self._longest.get(label[:_STEM], 0))

    def _add_gadget(self, step: int, a: int, b: int, c: int) -> None:
        if c in self._made or not self._has_arc(a, b, step):
            return
        self._cut[a, b] = step
        if a == b:  # merged from the left, so a single one never stands before a merged pair
            self._cut[a, c] = step
        self._made[c] = (step, a, b)
        self._arcs[self.labels[c]] = c

    def _has_arc(self, state: int, arc: int, step: int = _NEVER) -> bool:
        """Whether the state entered by token ``state`` had the arc before gadget ``step``."""
        while self._cut.get((state, arc), _NEVER) >= step:
            made, entered = self._made.get(arc), self._made.get(state)
            if made is None and entered is None:
                return True
            if entered is None or (made is not None and made[0] > entered[0]):
                step, arc = made[0], made[1]
            else:
                step, state = entered[0], entered[2]
        return False

    def encode_word(self, word: bytes) -> list[int]:
        """Follow the one path that spells the word, trying long arcs first."""
        token = self._arcs.get(word)
        if token is not None:
            return [token]
        path: list[int] = []
        dead: set[int] = set()
        arcs, known, longest = self._arcs.get, self._open, self._longest
        at, last, size, cap = 0, -1, len(word), _NEVER
        while at < size:
            end = min(at + longest.get(word[at : at + _STEM], _STEM - 1), size, cap)
            while end > at:
                token = arcs(word[at:end])
                if token is not None and end not in dead:
                    if last < 0:
                        break
                    pair = last << 32 | token
                    allowed = known.get(pair)
                    if allowed is None:
                        allowed = known[pair] = self._has_arc(last, token)
                    if allowed:
                        break
                end -= 1
            else:
                # The prefix up to here has only one encoding, so no other path can pass this place.
                dead.add(at)
                cap = at - 1
                at -= len(self.labels[path.pop()])
                last = path[-1] if path else -1
                continue
            path.append(token)
            at, last, cap = end, token, _NEVER
        return path

    def _encode_unit(self, unit: str) -> bytes:
        return array("I", [i for word in _WORDS.findall(unit) for i in self.encode_word(word.encode())]).tobytes()

    def _encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens, from the remembered ids of its units."""
        if any(gap in text for gap in _WIDE_GAPS):
            return b"".join(map(self._encode_unit, _UNITS.findall(text)))
        first, *units = text.replace("\n", " \n").split(" ")
        known = self._units
        if len(known) > _REMEMBERED or len(self._open) > _REMEMBERED:
            known.clear()
            self._open.clear()
        for unit in set(units).difference(known):
            word, mark = unit[:-1], unit[-1:]
            if mark in _MARKS and _LETTERS.fullmatch(word):  # the mark is a word of its own
                ids = known.get(word)
                if ids is None:
                    ids = known[word] = self._encode_unit(" " + word)
                known[unit] = ids + self._encode_unit(mark)
            elif unit not in known:
                known[unit] = self._encode_unit(unit if unit[:1] == "\n" else " " + unit)
        ids = b"".join([self._encode_unit(first), *map(known.__getitem__, units)])
        if len(text) > _LONG_UNIT:
            for unit in [u for u in units if len(u) > _LONG_UNIT]:
                known.pop(unit, None)
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the names of special tokens in it become those tokens."""
        parts, at = [], 0
        for found in self._special_text.finditer(text):
            parts += [self._encode_plain(text[at : found.start()]), np.array([self.special[found[0]]], "<u4").tobytes()]
            at = found.end()
        return np.frombuffer(b"".join([*parts, self._encode_plain(text[at:])]), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the arcs, as text; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.labels.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def automaton(vocabulary: str) -> TokenAutomaton:
    """One automaton per worker process and vocabulary."""
    return TokenAutomaton(vocabulary)


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    tokens = automaton(vocabulary)
    for batch in batches:
        ids = pa.array([tokens.encode(t.as_py()).astype(np.int32) for t in batch.column("text")], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of every row; a null text counts as empty and has no ids."""
    return texts(docs).mapInArrow(partial(_encoded, vocabulary=vocabulary), "doc_id long, ids array<int>")


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    tokens = automaton(vocabulary)
    for batch in batches:
        found = [tokens.decode(np.asarray(ids.as_py() or [], np.int64)) for ids in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "text"])


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows of token ``ids``."""
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decoded, vocabulary=vocabulary), "doc_id long, text string")


def _round_trips(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    tokens = automaton(vocabulary)
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            ids = tokens.encode(text.as_py())
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(tokens.decode(ids).encode()).hexdigest()))
        sizes, encoded, decoded = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document, the number of tokens and digests of its ids and of the text decoded from them.

    Two builds of a corpus, or two tokenizers, are compared by these without
    moving the tokens. Null texts count as empty.
    """
    return texts(docs).mapInArrow(
        partial(_round_trips, vocabulary=vocabulary), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
