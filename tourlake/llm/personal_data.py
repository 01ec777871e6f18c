"""Personal data by anchor expansion.

An Aho-Corasick automaton passes over a text once and stops at anchors:
at-signs, plus signs, URL schemes, account cues and digits. A small parser
per kind then expands from the anchor and validates the boundaries.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tourlake.llm.frames import texts, workers_can_import

#: Kinds in the order in which spans with one start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_QUAD = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_NUMBER_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_DOTTED_CHAIN = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
_FEW_WORDS = r"[^A-Za-z0-9]{0,3}(?:[A-Za-z]+[^A-Za-z0-9]{1,3}){0,4}?"
_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30}")
_CUED_IBAN = re.compile(_FEW_WORDS + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
#: A number without a checksum counts where the text calls it an account's number.
_CUED_NUMBER = re.compile(
    r"(?:[ _-]?(?:number|num|no|nr|nummer|#)\b\.?|[ ]?#)[^A-Za-z0-9\n]{0,4}(?:(?:is|was|ist|es|est)[^A-Za-z0-9\n]{1,3})?([0-9](?:[ -]?[0-9]){5,16})(?![0-9A-Za-z])", re.IGNORECASE
)
_ACCOUNT_CUES = ("iban", "account", "acct", "a/c", "konto", "compte", "cuenta")
#: Length of an IBAN by country.
_IBAN_LENGTHS = {
    country: int(length)
    for length, countries in (
        line.split(":")
        for line in (
            "15:NO", "16:BE", "18:DK FK FO FI GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV", "22:BG BH CR DE GB GE IE ME RS VA",
            "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG", "25:LY PT ST", "26:IS TR", "27:BI DJ FR GR IT MC MR SM",
            "28:AL AZ BY CY DO GT HN HU LB NI PL SV", "29:BR EG PS QA UA", "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU",
        )
    )
    for country in countries.split()
}


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor, kind in [
        ("@", "email"), ("+", "phone"), ("://", "login"), *[(str(d), "digit") for d in range(10)],
        *[(form, "account") for cue in _ACCOUNT_CUES for form in {cue, cue.upper(), cue.capitalize()}],
    ]:
        automaton.add_word(anchor, (kind, len(anchor)))
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _valid_iban(account: str) -> bool:
    compact = account.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _iban_end(text: str, start: int) -> int:
    """End of the IBAN that starts here, or 0: its country tells the length, and the checksum decides."""
    length = _IBAN_LENGTHS.get(text[start : start + 2].upper())
    run = _IBAN.match(text, start) if length else None
    if not run:
        return 0
    end = start
    for _ in range(length):
        end += text[end : end + 1] == " "
        end += 1
    account = text[start:end]
    whole = end <= run.end() and not text[end : end + 1].isalnum() and (account.isupper() or account.islower())
    return end if whole and _valid_iban(account) else 0


def _cued_account(text: str, at: int) -> tuple[int, int] | None:
    """The account number that a cue ending here announces."""
    account = _CUED_IBAN.match(text, at)
    if account:
        start = account.start(1)
        # After the cue "IBAN" any length counts. The number may run into a following word; the checksum tells where it ends.
        ends = range(account.end(1), start + 14, -1) if text[max(at - 4, 0) : at].upper() == "IBAN" else ()
        for end in (_iban_end(text, start), *ends):
            if end and text[end - 1] != " " and _valid_iban(text[start:end]):
                return start, end
    number = _CUED_NUMBER.match(text, at)
    return number.span(1) if number else None


def _local_start(text: str, at: int, least: int) -> int:
    """Start of the run of local-part characters that ends before the at-sign."""
    low, start = at, at
    while low > least and start == low:
        low = max(least, at - 64 - 4 * (at - low))
        run = _LOCAL_PART.match(text[low:at][::-1])
        start = at - (run.end() if run else 0)
    return start


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of personal data as (start, end, kind), by start and then kind.

    Spans of one kind never overlap: each search goes on where the last
    match, valid or not, ended.
    """
    spans, done = [], dict.fromkeys((*KINDS, "dotted"), 0)
    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at - 2 >= done["account"] and text[at - 2 : at].isalpha() and not text[max(at - 3, 0) : at - 2].isalnum():
                end = _iban_end(text, at - 2)
                if end:
                    spans.append((at - 2, end, "account"))
                    done["account"] = end
            if at >= done["dotted"]:
                chain = _DOTTED_CHAIN.match(text, at)
                done["dotted"] = chain.end()
                for quad in _QUAD.finditer(text, at, chain.end()):
                    if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in quad[0].split("."))):
                        spans.append((quad.start(), quad.end(), "ip"))
            if at >= done["card"]:
                number = _NUMBER_CHAIN.match(text, at)
                done["card"] = number.end() if number else at + 1
                digits = re.sub("[ -]", "", number[0]) if number else ""
                if 12 <= len(digits) <= 19 and _luhn(digits):
                    spans.append((at, number.end(), "card"))
        elif anchor == "email":
            domain = _DOMAIN.match(text, at + 1)
            start = _local_start(text, at, done["email"]) if domain else at
            if start < at:
                done["email"] = domain.end()
                spans.append((start, domain.end(), "email"))
        elif anchor == "phone" and at >= done["phone"]:
            number = _PHONE.match(text, at)
            if number:
                done["phone"] = number.end()
                if 9 <= sum(c.isdigit() for c in number[0]) <= 15:
                    spans.append((at, number.end(), "phone"))
        elif anchor == "login":
            login = _LOGIN.match(text, at + length)
            if login:
                spans.append((at + length, login.end(), "login"))
        elif anchor == "account" and at >= done["account"]:
            account = _cued_account(text, at + length)
            if account:
                spans.append((*account, "account"))
                done["account"] = account[1]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def redact(text: str) -> str:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    parts, at = [], 0
    for start, end, kind in find_spans(text):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [find_spans(t.as_py()) for t in batch.column("text")]
        base = [[s for s in row if s[2] in BASE_KINDS] for row in spans]
        columns = {"doc_id": batch.column("doc_id")}
        columns |= {f"n_{kind}": pa.array([sum(s[2] == kind for s in row) for row in base], pa.int64()) for kind in BASE_KINDS}
        columns["base_sha256"] = pa.array([hashlib.sha256(_joined(row).encode()).hexdigest() for row in base], pa.string())
        columns["spans"] = pa.array([_joined(row) for row in spans], pa.string())
        yield pa.RecordBatch.from_pydict(columns)


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts per kind, a digest of the base spans, and all ``spans``.

    Offsets count code points, ends are exclusive. Null and empty texts have
    no spans; repeated rows are reported once each.
    """
    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return texts(docs).mapInArrow(_found, f"doc_id long, {counts}, base_sha256 string, spans string")


def _redacted(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [t if t is None else redact(t) for t in batch.column(column).to_pylist()]
        yield batch.set_column(column, batch.schema.field(column), pa.array(kept, batch.schema.field(column).type))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by placeholders; null texts stay null."""
    workers_can_import(docs.sparkSession)
    return docs.mapInArrow(partial(_redacted, column=docs.columns.index("text")), docs.schema)
