"""Licence notices by a positional index of rare words.

The index lists, for every word of the licence phrases, where it stands in
which phrase. A document is looked up by the rarest words of the phrases
only. Each hit gives the place where the phrase would start; the phrase is
found where enough of its words stand near their relative positions, the
mandatory key phrase without a gap. All steps are Spark expressions on one
row, so nothing but the word frequencies is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake.llm.frames import texts

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MOST_SHIFT = 3
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence notice: its words, the key phrase among them, and the label it gives.

    The share ``agreement`` of the words (by rarity) must be in place. Those
    outside the key phrase may be moved by ``MOST_SHIFT`` words, as others
    before them are dropped or added.
    """

    label: str
    text: str
    key: str
    agreement: float = 0.6

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def mandatory(self) -> range:
        words, key = self.words, self.key.split()
        start = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        return range(start, start + len(key))


#: Phrases that count as a notice by themselves.
BASE_NOTICES = (
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)
#: Short names of licences, found word by word.
SHORT_FORMS = {
    "apache-2.0": ("apache license 2 0", "apache license version 2 0", "apache license v2 0", "apache 2 0 license"),
    "mit": ("mit license",),
    "bsd": ("bsd license",),
    "mpl-2.0": ("mozilla public license 2 0", "mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license v2 0", "mpl 2 0"),
    "cc0": ("cc0 1 0",),
}
#: Longer notices, found with some words changed, and the short forms.
NOTICES = (
    *(Notice(label, form, form) for label, forms in SHORT_FORMS.items() for form in forms),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc0", "released under cc0 1 0 universal public domain dedication", "public domain dedication"),
)


def words_of(text: Column) -> Column:
    """Lower-case words (only A-Z are changed); characters beyond ASCII belong to words."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN_WORDS), "")


def rarity(words: DataFrame, notices: Sequence[Notice]) -> dict[str, float]:
    """Inverse document frequency of every word of the notices, over all rows of ``words``."""
    wanted = sorted({w for n in notices for w in n.words})
    present = [F.count_if(F.array_contains("found", w)).alias(f"n{i}") for i, w in enumerate(wanted)]
    listed = F.array(*map(F.lit, wanted))
    row = words.select(F.array_intersect("words", listed).alias("found")).agg(F.count(F.lit(1)).alias("total"), *present).first()
    return {w: math.log((row["total"] + 1) / (row[f"n{i}"] + 1)) + 1e-3 for i, w in enumerate(wanted)}


def _matches(words: Column, notices: Sequence[Notice], idf: dict[str, float]) -> Column:
    """Where notices stand, as an array of (notice, start, length, score)."""
    anchors: dict[str, list[tuple[int, int]]] = {}
    for i, notice in enumerate(notices):
        # The rarest word of the key phrase is in every match, so looking it up misses none.
        rarest = max(notice.mandatory, key=lambda p: (idf[notice.words[p]], -p))
        anchors.setdefault(notice.words[rarest], []).append((i, rarest))
    hits = F.filter(
        F.transform(words, lambda w, at: F.when(w.isin(*anchors), F.struct(w.alias("word"), at.alias("at")))), lambda h: h.isNotNull()
    )

    def verify(i: int, start: Column) -> Column:
        notice = notices[i]
        total = sum(idf[w] for w in notice.words)

        def near(p: int, word: str) -> Column:
            if p in notice.mandatory:
                return F.coalesce(F.get(words, start + p) == word, F.lit(False))
            low = F.greatest(start + (p - MOST_SHIFT), F.lit(0))
            return F.array_contains(F.slice(words, low + 1, F.greatest(start + (p + MOST_SHIFT + 1) - low, F.lit(0))), word)

        in_place = [near(p, w) for p, w in enumerate(notice.words)]
        score = sum((F.when(ok, idf[w]).otherwise(0.0) for ok, w in zip(in_place, notice.words, strict=True)), F.lit(0.0)) / total
        held = score >= notice.agreement
        for p in notice.mandatory:
            held = in_place[p] & held
        # Words before the first one of the text may be missing.
        first = F.greatest(start, F.lit(0))
        return F.when(held, F.struct(F.lit(i).alias("notice"), first.alias("start"), F.least(score, F.lit(1.0)).alias("score")))

    def look_up(hit: Column) -> Column:
        found = F.array().cast("array<struct<notice:int,start:int,score:double>>")
        for word, postings in anchors.items():
            found = F.when(hit["word"] == word, F.array(*[verify(i, hit["at"] - p) for i, p in postings])).otherwise(found)
        return found

    return F.filter(F.flatten(F.transform(hits, look_up)), lambda m: m.isNotNull())


def licences(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Licence notices of every document.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_base`` (places
    of base phrases), ``first_word`` and ``last_word`` (their smallest and
    largest start in words from 0, else null), ``base_labels`` and ``labels``
    (distinct, sorted, comma-joined; base ones included) and ``score`` (the
    best agreement, 0 without a notice). Null and empty texts have no words.
    """
    every = (*BASE_NOTICES, *notices)
    words = texts(docs).select("doc_id", words_of(F.col("text")).alias("words"))
    found = words.select("doc_id", F.size("words").cast("long").alias("n_words"), _matches(F.col("words"), every, rarity(words, every)).alias("found"))
    base = F.filter("found", lambda m: m["notice"] < len(BASE_NOTICES))
    names = F.array(*[F.lit(n.label) for n in every])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: F.get(names, m["notice"])))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda m: m["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda m: m["start"])).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: m["score"])), F.lit(0.0)).alias("score"),
    )
