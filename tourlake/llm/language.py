"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language in order of
frequency. A document gets the language whose profile its own ranked n-grams
are least out of place against.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourlake.llm.frames import stored, texts, workers_can_import

UNDETERMINED = "und"
PROFILE_LENGTH = 300
TRAINING_CHARACTERS = 2_000_000


def _letter_table() -> np.ndarray:
    """Lower-case code of every letter in the basic plane; 0 for what is no letter."""
    table = np.zeros(0x10000, np.uint32)
    for c in range(0x10000):
        if chr(c).isalpha():
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


_LETTER = _letter_table()


def ranked_ngrams(text: str, length: int = PROFILE_LENGTH) -> np.ndarray:
    """The most frequent 1- to 3-grams of letters, most frequent first, ties in code order.

    Each gram is one integer of up to three 21-bit letters. Anything but a
    letter is a word boundary; grams may start or end with one boundary.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.where(points < 0x10000, _LETTER[np.minimum(points, 0xFFFF)], 0).astype(np.uint64)
    for c in np.unique(points[points >= 0x10000]):
        letters[points == c] = ord(chr(c).lower()) if chr(c).isalpha() else 0
    inside = letters > 0
    if not inside.any():
        return np.zeros(0, np.uint64)
    # One boundary between words is enough; further ones carry no information.
    letters = np.concatenate([[0], letters[inside | np.concatenate([[False], inside[:-1]])], [0]]).astype(np.uint64)
    two = letters[:-1] << np.uint64(21) | letters[1:]
    three = two[:-1] << np.uint64(21) | letters[2:]
    grams = np.concatenate([letters[letters > 0], two, three[letters[1:-1] > 0]])
    grams.sort()
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    counts = np.diff(np.append(first, len(grams)))
    if len(first) > length:
        least = np.partition(counts, len(counts) - length)[len(counts) - length]
        first, counts = first[counts >= least], counts[counts >= least]
    return grams[first[np.argsort(-counts, kind="stable")[:length]]]


@dataclass(frozen=True)
class Profiles:
    """Ranked n-grams of every language, merged into one lookup table."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    length: int

    @classmethod
    def of(cls, samples: dict[str, str], length: int = PROFILE_LENGTH) -> "Profiles":
        ranked = {k: ranked_ngrams(v, length) for k, v in sorted(samples.items())}
        ranked = {k: v for k, v in ranked.items() if len(v)}
        grams = np.unique(np.concatenate([*ranked.values(), np.zeros(0, np.uint64)]))
        ranks = np.full((len(ranked), len(grams)), -1)
        for i, profile in enumerate(ranked.values()):
            ranks[i, np.searchsorted(grams, profile)] = np.arange(len(profile))
        return cls(tuple(ranked), grams, ranks, length)

    def predict(self, text: str) -> tuple[str, float]:
        """Language and confidence: how much nearer the best profile is than the second."""
        own = ranked_ngrams(text, self.length)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        place = np.where(self.grams[at] == own, self.ranks[:, at], -1)
        distance = np.where(place >= 0, np.abs(place - np.arange(len(own))), self.length).sum(axis=1)
        best, *others = np.argsort(distance, kind="stable")
        second = distance[others[0]] if others else self.length * len(own)
        return self.languages[best], float((second - distance[best]) / max(second, 1))


def training_texts(labelled: DataFrame, characters: int = TRAINING_CHARACTERS) -> DataFrame:
    """``lang`` and ``text`` of the different texts that each language is learned from.

    Texts are taken in the order of a hash until they hold ``characters``
    characters, so every language with a letter in any text has at least one,
    and at most twice that many characters. Copies of a text count once. A
    text of more characters gives that many of its words' letters, wherever
    they stand.
    """
    letters = F.substring(F.regexp_replace("text", r"[^\p{L}]+", " "), 1, characters)
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}")).select(
        F.col("lang").alias("lang"), F.when(F.length("text") > characters, letters).otherwise(F.col("text")).alias("text")
    )
    rows = rows.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    # Half of all texts are on the highest level, a quarter on the next one, and so on.
    level = F.length(F.bin("draw")).alias("level")
    sizes = stored(rows.select("lang", "draw", level, F.length("text").cast("long").alias("size")).distinct(), "text-sizes")
    levels = sizes.groupBy("lang", "level").agg(F.sum("size").alias("size"))

    def before(order: str) -> Column:
        lower = Window.partitionBy("lang").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("size").over(lower), F.lit(0))

    # The lowest levels that hold enough characters are few texts, which can be put in order.
    enough = levels.withColumn("before", before("level")).where(F.col("before") < characters).groupBy("lang").agg(F.max("level").alias("top"))
    few = sizes.join(F.broadcast(enough), "lang").where("level <= top")
    last = few.withColumn("before", before("draw")).where(F.col("before") < characters).groupBy("lang").agg(F.max("draw").alias("last"))
    return rows.join(F.broadcast(last), "lang").where("draw <= last").select("lang", "text").distinct()


def train(labelled: DataFrame, characters: int = TRAINING_CHARACTERS, length: int = PROFILE_LENGTH) -> Profiles:
    """Profiles from rows of ``text`` and ``lang``; rows with a null in either are left out.

    A profile settles after a few hundred thousand letters, so each language
    is learned from a sample of about ``characters`` characters (see
    ``training_texts``).
    """
    found: dict[str, list[str]] = {}
    for row in training_texts(labelled, characters).toLocalIterator():
        found.setdefault(row["lang"], []).append(row["text"])
    return Profiles.of({k: "\n".join(sorted(v)) for k, v in found.items()}, length)


def _predictions(batches: Iterator[pa.RecordBatch], profiles: Profiles) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [profiles.predict(t.as_py()) for t in batch.column("text")]
        columns = [batch.column(c) for c in ("file", "row", "doc_id")]
        columns += [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, ["file", "row", "doc_id", "lang_pred", "score"])


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``file``, ``row``, ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row.

    The whole text counts. Null texts, and texts without a letter, are
    ``und`` with score 0.
    """
    return texts(docs).mapInArrow(
        partial(_predictions, profiles=profiles), "file long, row long, doc_id long, lang_pred string, score double"
    )


def _identified(batches: Iterator[pa.RecordBatch], profiles: Profiles, text: int, lang: int | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([profiles.predict(t or "")[0] for t in batch.column(text).to_pylist()], pa.string())
        if lang is not None:
            field = batch.schema.field(lang)
            batch = batch.set_column(lang, field, found.cast(field.type))
        yield batch.filter(pc.not_equal(found, UNDETERMINED))


def drop_unidentified(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` without the rows that have no language (null texts, texts without letters).

    A column ``lang`` gets the language found in the text.
    """
    workers_can_import(docs.sparkSession)
    lang = docs.columns.index("lang") if "lang" in docs.columns else None
    return docs.mapInArrow(partial(_identified, profiles=profiles, text=docs.columns.index("text"), lang=lang), docs.schema)
