"""Best-fit packing of tokenised documents into training sequences.

Only the histogram of piece lengths is needed to decide the packing. It has
at most as many entries as a sequence has tokens, whatever the size of the
corpus. The configuration linear program over it (how many sequences to fill
with each combination of lengths) is solved by multiplicative weights; each
round prices combinations with a knapsack recursion. The solution is rounded
down and the rest packed by best fit. Pieces then take the places of their
length in rank order, in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourlake.llm.frames import stored, texts

#: Words held by a worker process; about 200 bytes each.
_REMEMBERED = 600_000
_SHORT_WORD = 8
_LONG_WORD = 60
#: Latin letters in composed form, and a closing run of marks other than apostrophes.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class WordTokenizer:
    """Token ids of texts for tokenizers that drop white space and case.

    Each word then has the same ids in any text, so a word met before is
    looked up. One object serves a worker process.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._any, self._letters = Tokenizer.from_str(vocabulary), Tokenizer.from_str(vocabulary)
        for tokenizer in (self._any, self._letters):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        # Small Latin letters need no normalising, and only white space parts them.
        self._letters.normalizer = None
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), to_bytes])
        tokens, suffix = self._any.get_vocab(), self._any.model.end_of_word_suffix
        self._closes = np.zeros(max(tokens.values()) + 1, bool)
        self._closes[[i for token, i in tokens.items() if token.endswith(suffix)]] = True
        self._known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        known, words = self._known, text.replace("\n", " ").split(" ")
        new = set(words).difference(known)
        if len(known) + len(new) > _REMEMBERED:
            # Short words are the frequent ones.
            short = {word: ids for word, ids in known.items() if len(word) <= _SHORT_WORD}
            known.clear()
            known.update(short if len(short) < _REMEMBERED // 2 else {})
            new = set(words).difference(known)
        if not new:
            return b"".join(map(known.__getitem__, words))
        letters, others, parts = set(), set(), {}
        for word in new:
            # A word is learned once for all its spellings: in small letters, without the marks after it.
            if plain := _PLAIN_WORD.fullmatch(word):
                stem, marks = plain[1].lower(), plain[2]
                letters.add(stem)
                if marks:
                    others.add(marks)
                if marks or stem != word:
                    parts[word] = stem, marks
            else:
                others.add(word)
        learned = [*letters.difference(known)], [*others.difference(known)]
        known.update(zip(learned[0], self._of_letters(learned[0]), strict=True))
        if learned[1]:
            found = self._any.encode_batch_fast(learned[1], add_special_tokens=False)
            known.update((word, np.array(one.ids, "<u4").tobytes()) for word, one in zip(learned[1], found, strict=True))
        for word, (stem, marks) in parts.items():
            known[word] = known[stem] + known[marks] if marks else known[stem]
        ids = b"".join(map(known.__getitem__, words))
        for word in new.union(*learned):
            if len(word) > _LONG_WORD:
                del known[word]
        return ids

    def _of_letters(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each of ``words``, which are encoded as one text and parted after the tokens that close a word."""
        for at in range(0, len(words), 64):
            encoded = self._letters.encode_batch_fast([" ".join(words[at : at + 64])], add_special_tokens=False)[0]
            ids = np.array(encoded.ids, "<u4")
            data, start = ids.tobytes(), 0
            for end in (4 * (np.flatnonzero(self._closes[ids]) + 1)).tolist():
                yield data[start:end]
                start = end


@lru_cache(maxsize=2)
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """One tokenizer, with its remembered words, per worker process and vocabulary."""
    return WordTokenizer(vocabulary)


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int, end: int) -> Iterator[pa.RecordBatch]:
    names = ["file", "row", "doc_id", "piece", "start", "length", "ids_crc32"]
    closing, tokenizer = np.array([end], "<u4").tobytes(), word_tokenizer(vocabulary)
    for batch in batches:
        rows = []
        for file, row, doc_id, text in zip(*(batch.column(c) for c in ("file", "row", "doc_id", "text")), strict=True):
            ids = tokenizer.ids(text.as_py()) + closing
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                rows.append((file.as_py(), row.as_py(), doc_id.as_py(), piece, at // 4, len(part) // 4, zlib.crc32(part)))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


@dataclass(frozen=True)
class Configuration:
    """``copies`` sequences that each hold ``items[length]`` pieces of each length."""

    items: dict[int, int]
    copies: int


def _knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best total price for every capacity, and the length added last to reach it (0: none)."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fitting[room]:
            total = prices[:n] + best[room - lengths[:n]]
            top = total.argmax()
            if total[top] > best[room]:
                best[room], last[room] = total[top], lengths[top]
    return best, last


def _linear_program(counts: np.ndarray, rounds: int, columns: int, step: float) -> list[tuple[Counter, float]]:
    """Fractional numbers of copies of configurations that cover ``counts``, by multiplicative weights.

    A length starts at its share of a sequence and gets cheaper as it is
    covered. Each round takes the ``columns`` best-priced configurations,
    each as often as covers a part ``step`` of one of its lengths.
    """
    capacity = len(counts) - 1
    left, price, solution = counts.astype(float), np.arange(capacity + 1) / capacity, []
    for _ in range(rounds):
        lengths = np.flatnonzero(left >= 1)
        if not len(lengths):
            break
        best, last = _knapsack(lengths, price[lengths], capacity)
        closing = price[lengths] + best[capacity - lengths]
        before = len(solution)
        for length in lengths[np.argsort(-closing, kind="stable")[:columns]]:
            items, room = Counter([int(length)]), capacity - int(length)
            while room > 0:
                if last[room]:
                    items[int(last[room])] += 1
                    room -= int(last[room])
                else:
                    room -= 1
            copies = min(min(left[k], max(1.0, step * counts[k])) / n for k, n in items.items())
            if copies < 1:
                continue
            solution.append((items, copies))
            for k, n in items.items():
                left[k] -= copies * n
                price[k] *= np.exp(-step * copies * n / counts[k])
        if len(solution) == before:
            break
    return solution


def _best_fit(left: np.ndarray) -> list[Configuration]:
    """Fill sequences from the longest piece on, always with the longest one that still fits."""
    capacity, found = len(left) - 1, []
    while len(lengths := np.flatnonzero(left)):
        items, room = Counter(), capacity
        while len(lengths) and (at := np.searchsorted(lengths, room, side="right")):
            length = int(lengths[at - 1])
            n = min(room // length, int(left[length]))
            items[length] += n
            room -= n * length
            lengths = lengths[: at - 1]
        copies = min(int(left[k]) // n for k, n in items.items())
        for k, n in items.items():
            left[k] -= copies * n
        found.append(Configuration(dict(items), copies))
    return found


def plan(counts: np.ndarray, rounds: int = 60, columns: int = 128, step: float = 0.25) -> list[Configuration]:
    """Configurations that hold exactly ``counts[length]`` pieces of every length up to the capacity.

    The later a configuration enters the linear program's solution, the more
    it is lost to rounding. So the solution is taken up to several points,
    the rest packed by best fit each time, and the fewest sequences win.
    Without any of the solution that is plain best fit.
    """
    left, found = counts.astype(np.int64).copy(), []
    solution = _linear_program(left, rounds, columns, step)
    cuts = sorted({len(solution) * part // 8 for part in range(9)})
    plans = []
    for start, end in zip([0, *cuts], cuts):
        for items, copies in solution[start:end]:
            whole = min(int(copies), *(int(left[k]) // n for k, n in items.items()))
            if whole:
                found.append(Configuration(dict(items), whole))
                for k, n in items.items():
                    left[k] -= whole * n
        plans.append(found + _best_fit(left.copy()))
    return min(plans, key=lambda p: sum(c.copies for c in p))


_RANK_BITS = 44


def _places(configurations: list[Configuration], capacity: int) -> dict[str, np.ndarray]:
    """For each configuration and length, the ranks of the pieces it takes and where they go."""
    taken, rows, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for c in configurations:
        offset = 0
        for length, n in c.items.items():
            rows.append((length << _RANK_BITS | int(taken[length]), n, sequence, offset))
            taken[length] += n * c.copies
            offset += n * length
        sequence += c.copies
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("first", "per_sequence", "sequence", "offset"), table.T, strict=True))


def _placed(batches: Iterator[pa.RecordBatch], places: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    for batch in batches:
        length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
        key = length << _RANK_BITS | rank
        at = np.searchsorted(places["first"], key, side="right") - 1
        copy, slot = np.divmod(key - places["first"][at], places["per_sequence"][at])
        columns = [batch.column(c) for c in names]
        columns += [pa.array(places["sequence"][at] + copy), pa.array(places["offset"][at] + slot * length)]
        yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])


def _ranked(pieces: DataFrame, total: int, rows_per_task: int = 20_000) -> DataFrame:
    """``pieces`` with their rank among those of one length, from 0, without gaps.

    One length may hold most pieces, so each is numbered in hashed groups
    that start where the groups before them end.
    """
    group = F.pmod(F.xxhash64("file", "row", "piece"), F.lit(max(16, total // rows_per_task)))
    grouped = pieces.withColumn("part", group)
    sizes = grouped.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("file", "row", "piece"))
    return grouped.withColumn("rank", within - 1).join(starts, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("base"))


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Place every document, closed by token ``end``, in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. Only documents longer than
    a sequence are cut. A null or empty text is the token ``end`` alone; an
    empty table gives no rows. ``vocabulary`` is the JSON text of a tokenizer
    that drops white space.
    """
    cut = partial(_pieces, vocabulary=vocabulary, capacity=capacity, end=end)
    schema = "file long, row long, doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = stored(texts(docs).mapInArrow(cut, schema), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    places = _places(plan(counts), capacity)
    ranked = _ranked(pieces, int(counts.sum())).select("doc_id", "piece", "start", "length", "ids_crc32", "rank")
    return ranked.mapInArrow(
        partial(_placed, places=places),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
