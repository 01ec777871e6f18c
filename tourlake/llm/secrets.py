"""Secrets in text, with false positives removed by a random forest.

Candidates are long tokens that hold a digit, and all values assigned to a
credential's name. The forest judges each by its length, the changes between kinds of characters, how much of it dictionary
words cover, the path or source it comes from and the words beside it. It is
trained from labelled findings. Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake.llm.frames import located, stored

LEAST_LENGTH = 12
_TOKEN = rf"([A-Za-z0-9+/_-]{{{LEAST_LENGTH},}})"
#: Words that name a credential, and words that name harmless numbers and samples.
CREDENTIAL_CUES = "password|passwd|pwd|secret(?!ar)|token|api.?key|access.?key|auth(?!or(?!i))|bearer|credential|private.?key"
HARMLESS_CUES = "example|sample|dummy|placeholder|order|invoice|isbn|phone|card|version|commit|checksum|sha|md5|uuid"
_NAMED = rf"(?:{CREDENTIAL_CUES})[\w.-]{{0,64}}+[\\\"'`\])]*+"
#: A credential's name with what assigns it a value, and the value: quoted on one line, or up to a space or the next assignment.
#: Possessive groups keep the matcher's stack flat on very long values.
_ASSIGNED = (
    rf"(?i)({_NAMED}(?:\s*+[:=]++>?\s*+(?:(?:bearer|basic)\s++)?+|(?<=bearer)\s++))"
    rf"""(?![\\"'(\[{{]*+[\w.-]{{0,64}}?{_NAMED}\s*+[:=])"""
    r"""("[^"\n]++"|'[^'\n]++'|(?:[^\s,;&]|[,;&](?!["']?[\w.-]{1,64}+["']?[:=]))++)"""
)
#: Quotes around a value, and what closes the code or sentence around it.
_AROUND = r"""^(["'])(.*)\1$|^["'`]|["'`,;)\]}>\\]+$"""
#: Stands before assigned values while a text is split into words; no text holds this code point.
_MARK = "\ufffe"
#: Values that stand for a credential without being one.
PLACEHOLDERS = r"(?i)^(none|null|nil|true|false|yes|no|required|optional|string|str|changeme|redacted|x+|[*.]+|your.*|<.*|\$?\{.*|\$\w+|%\w|[a-z_.]+\(.*)$"
#: Words that ordinary identifiers and placeholders are made of.
DICTIONARY = (
    "access account address admin api app auth build cache card change client code com commit config content count create data date default "
    "delete dev doc email error event example file first get group hash header host html http image index info input item json key last link "
    "list local log login main master message name new node number object order page param password path phone port post prod public query "
    "read release report request response result root sample secret server service session set size source start state status string style "
    "system table tag target task temp test text time title token type update url user value version view web width world www"
).split()
FEATURES = [
    "length", "digit_share", "upper_share", "changes", "longest_letters", "hexadecimal", "coverage", "sample_path", "credential_beside", "harmless_beside",
    "symbol_share", "placeholder",
]


def candidates(docs: DataFrame) -> DataFrame:
    """Tokens that may be secrets: ``doc_id``, ``position`` (in words from 0), ``token``, ``beside`` and ``path``.

    These are long tokens with a digit, and every value assigned to a
    credential's name, whatever its length and characters. A long token
    inside such a value is a candidate of its own.
    """
    text = F.replace(F.coalesce("record.text", F.lit("")), F.lit(_MARK), F.lit(" "))
    assigns = text.rlike(_ASSIGNED)
    rows = located(docs).select(
        F.col("record.doc_id").alias("doc_id"),
        F.col("record.source").cast("string").alias("path"),
        F.split(F.when(assigns, F.regexp_replace(text, _ASSIGNED, f"$1{_MARK}$2")).otherwise(text), r"\s+").alias("words"),
        F.when(assigns, F.regexp_extract_all(text, F.lit(_ASSIGNED), F.lit(1))).alias("names"),
        F.when(assigns, F.regexp_extract_all(text, F.lit(_ASSIGNED), F.lit(2))).alias("values"),
    )
    words = F.col("words")

    def candidate(at: Column, token: Column, own: Column) -> Column:
        beside = F.concat_ws(" ", F.get(words, at - 2), F.get(words, at - 1), F.get(words, at + 1), own)
        return F.struct(at.alias("position"), token.alias("token"), F.lower(F.replace(beside, F.lit(_MARK), F.lit(""))).alias("beside"))

    def long_tokens(word: Column, at: Column) -> Column:
        likely = (F.length(word) >= LEAST_LENGTH) & word.rlike("[0-9]") & word.rlike(_TOKEN)
        tokens = F.filter(F.regexp_extract_all(word, F.lit(_TOKEN), F.lit(1)), lambda t: t.rlike("[0-9]"))
        return F.when(likely, F.transform(tokens, lambda t: candidate(at, t, word.substr(F.lit(1), F.instr(word, t) - 1))))

    def places(word: Column, at: Column) -> Column:
        return F.when(F.contains(word, F.lit(_MARK)), F.array_repeat(at, F.regexp_count(word, F.lit(_MARK))))

    def each(of: Callable[[Column, Column], Column]) -> Column:
        return F.flatten(F.filter(F.transform(words, of), lambda x: x.isNotNull()))

    def assigned(x: Column) -> Column:
        return candidate(x["place"], F.regexp_replace(x["values"], _AROUND, "$2"), x["names"])

    rows = rows.withColumn("place", F.when(F.col("names").isNotNull(), each(places)))
    # A value that is one long token is listed already.
    values = F.filter(
        F.transform(F.arrays_zip("place", "names", "values"), assigned),
        lambda x: (x["token"] != "") & ~(x["token"].rlike(f"^{_TOKEN}$") & x["token"].rlike("[0-9]")),
    )
    found = F.concat(each(long_tokens), F.when(F.col("place").isNotNull(), values).otherwise(F.array()))
    return rows.select("doc_id", F.coalesce("path", F.lit("")).alias("path"), F.inline(found)).select("doc_id", "position", "token", "beside", "path")


def described(found: DataFrame) -> DataFrame:
    """``found`` with the numbers in ``FEATURES`` that the forest judges by."""
    token, size = F.col("token"), F.length("token")
    changes = sum((F.regexp_count(token, F.lit(p)) for p in ("[A-Za-z](?=[0-9])", "[0-9](?=[A-Za-z])", "[a-z](?=[A-Z])", "[A-Z](?=[a-z])")), F.lit(0))
    uncovered = F.length(F.regexp_replace(F.lower(token), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    numbers = {
        "length": size,
        "digit_share": F.regexp_count(token, F.lit("[0-9]")) / size,
        "upper_share": F.regexp_count(token, F.lit("[A-Z]")) / size,
        "changes": changes / size,
        "longest_letters": F.array_max(F.transform(F.split(token, "[^A-Za-z]"), F.length)),
        "hexadecimal": token.rlike("^[0-9a-f]+$"),
        "coverage": 1 - uncovered / size,
        "sample_path": F.lower("path").rlike("test|example|sample|doc|fixture|mock"),
        "credential_beside": F.col("beside").rlike(CREDENTIAL_CUES),
        "harmless_beside": F.col("beside").rlike(HARMLESS_CUES),
        "symbol_share": F.regexp_count(token, F.lit("[^A-Za-z0-9]")) / size,
        "placeholder": token.rlike(PLACEHOLDERS),
    }
    return found.withColumns({k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in numbers.items()})


def labelled_by_format(found: DataFrame) -> DataFrame:
    """Findings whose format settles them, with ``is_secret``, for when none were reviewed by hand.

    Secrets: keys with an issuer's prefix and length, and mixed values
    assigned to a credential's name. False positives: pure numbers,
    placeholders, values of up to three characters, and tokens mostly made of
    dictionary words. Other findings get no label.
    """
    issued = F.col("token").rlike("^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abpr]-[A-Za-z0-9-]{10,}$|^sk_live_[A-Za-z0-9]{16,}$")
    # A capital at the start of a short word does not make it mixed.
    mixed = ((F.col("changes") > 0.1) | (F.col("symbol_share") > 0)) & (F.col("token").rlike("[^A-Za-z]") | (F.col("length") >= LEAST_LENGTH))
    assigned = (F.col("credential_beside") == 1) & F.col("beside").rlike("[=:]") & mixed & (F.col("coverage") < 0.3)
    harmless = (F.col("digit_share") == 1) | (F.col("coverage") > 0.6) | (F.col("placeholder") == 1) | (F.col("length") <= 3)
    label = F.when(issued | (assigned & ~harmless), 1.0).when(harmless, 0.0)
    return found.withColumn("is_secret", label).where("is_secret IS NOT NULL")


def drawn_examples(examples: DataFrame, most: int) -> DataFrame:
    """At most about ``most`` different examples, half of them for each label, with their ``weight``.

    A label with fewer examples than its half keeps them all. Both labels
    weigh the same in sum, so rare secrets count however many harmless tokens
    surround them. Repeated examples count once.
    """
    different = examples.where("label IS NOT NULL").select(*FEATURES, "label").distinct()
    sizes = {r["label"]: r["count"] for r in different.groupBy("label").count().collect()}
    half = max(most / 2, 1)
    place = F.pmod(F.xxhash64(*FEATURES), F.lit(1 << 40)) / float(1 << 40)
    weight = F.lit(None).cast("double")
    for label, size in sizes.items():
        weight = F.when((F.col("label") == label) & (place * size <= half), half / min(size, half)).otherwise(weight)
    return different.withColumn("weight", weight).where("weight IS NOT NULL")


def secrets(docs: DataFrame, labelled: DataFrame | None = None, most_examples: int = 20_000, trees: int = 20) -> DataFrame:
    """Every candidate of every document with the forest's verdict.

    Returns ``doc_id``, ``position``, ``masked`` (first four characters and
    length), ``score`` (0 to 1) and ``is_secret`` (from 0.5 on). ``labelled``
    holds reviewed findings (``token``, ``beside``, ``path``, ``is_secret``);
    without it they are labelled by format. About ``most_examples`` of them,
    drawn for each label, train the forest. If all have one label, or there
    are none, every candidate gets that label, or counts as a secret. Null
    and empty texts have no candidates.
    """
    found = stored(described(candidates(docs)), "secret-candidates")
    examples = labelled_by_format(found) if labelled is None else described(labelled)
    examples = examples.withColumn("label", F.col("is_secret").cast("double"))
    sample = stored(drawn_examples(examples, most_examples), "secret-examples")
    labels = [r["label"] for r in sample.select("label").distinct().limit(3).collect()]
    if len(labels) < 2:
        scored = found.withColumn("score", F.lit(labels[0] if labels else 1.0))
    else:
        assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=11, weightCol="weight").fit(assemble.transform(sample))
        judged = forest.transform(assemble.transform(found))
        scored = judged.withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    masked = F.concat(F.substring("token", 1, 4), F.lit("…"), F.length("token"))
    return scored.select("doc_id", "position", masked.alias("masked"), "score", (F.col("score") >= 0.5).alias("is_secret"))
