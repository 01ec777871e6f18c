import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tourlake.llm import bpe, language, licences, packing, personal_data, queries, secrets, toxicity

#: Made-up texts: null, empty, repeated, very long, and with characters of many kinds.
ODD_TEXTS = [None, "", " \n\t", "a", "a", "?!", "ß é ́x \U0001f600 　 \x1c\x85 中文", "word " * 30_000, "x" * 20_000, "1" * 5_000 + ".2.3.4"]


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", f"src{i % 3}", "w", 1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, words string, score double")


def random_texts(characters, n, longest, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choice(characters) for _ in range(draw.randint(0, longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabularies():
    return {name: queries.vocabulary(f"{name}.json") for name in ("byte_bpe_50k", "word_bpe_49k")}


def test_automaton_encodes_like_the_tokenizer(vocabularies):
    expected = Tokenizer.from_str(vocabularies["byte_bpe_50k"])
    automaton = bpe.automaton(vocabularies["byte_bpe_50k"])
    texts = random_texts("aaaehtnois   \n\t'sS12.-= ñß中́\U0001f600\xa0\x1c\x85", 3_000, 40)
    texts += ["the theatre's THERE" + "<|endoftext|>" * 2 + " aaaa aaaaa", *[t for t in ODD_TEXTS if t is not None]]
    for text in texts:
        ids = expected.encode(text, add_special_tokens=False).ids
        assert automaton.encode(text).tolist() == ids
        assert automaton.decode(np.array(ids, np.uint32)) == expected.decode(ids, skip_special_tokens=False)


def test_tokens_round_trip_through_tables(spark, vocabularies):
    encoded = bpe.encode(table(spark, ODD_TEXTS), vocabularies["byte_bpe_50k"])
    decoded = bpe.decode(encoded, vocabularies["byte_bpe_50k"]).collect()
    assert {r["doc_id"]: r["text"] for r in decoded} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}


def test_remembered_words_give_the_tokenizers_ids(vocabularies):
    expected = Tokenizer.from_str(vocabularies["word_bpe_49k"])
    for text in random_texts("aaehtNOISÉ   \n\t'sS12.-=ñßΣ中́\xa0\x1c\x85", 2_000, 40) + [t for t in ODD_TEXTS if t]:
        ids = expected.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packing.word_tokenizer(vocabularies["word_bpe_49k"]).ids(text), "<u4").tolist() == ids


@pytest.mark.parametrize("seed", range(4))
def test_plan_packs_every_piece_in_few_sequences(seed):
    lengths = np.clip(np.random.default_rng(seed).lognormal(3 + seed / 2, 1, 3_000).astype(int), 1, 256)
    counts = np.bincount(lengths, minlength=257)
    packed = np.zeros(257, int)
    configurations = packing.plan(counts)
    for c in configurations:
        assert sum(length * n for length, n in c.items.items()) <= 256
        for length, n in c.items.items():
            packed[length] += n * c.copies
    assert (packed == counts).all()
    assert sum(c.copies for c in configurations) <= 1.02 * np.ceil(lengths.sum() / 256) + 1
    for times in (1, 1_000):
        assert sum(c.copies for c in packing.plan(counts * times)) <= sum(c.copies for c in packing._best_fit(counts * times))


def test_pieces_fill_sequences_without_gaps(spark, vocabularies):
    found = packing.pack(table(spark, ODD_TEXTS * 3), vocabularies["word_bpe_49k"], capacity=128).toPandas()
    tokenizer = Tokenizer.from_str(vocabularies["word_bpe_49k"])
    sizes = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in ODD_TEXTS * 3]
    assert found.groupby("doc_id")["length"].sum().tolist() == sizes
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]
        assert sequence["length"].sum() <= 128
    assert packing.pack(table(spark, []), vocabularies["word_bpe_49k"]).count() == 0


BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_base_spans_match_plain_patterns():
    # Made-up numbers and addresses.
    texts = random_texts("a@.+1 2-(0b", 20_000, 40) + ["x" * 3_000 + "!" + "y" * 3_000 + "@b.c", *[t for t in ODD_TEXTS if t]]
    for text in texts:
        expected = {(m.start(), m.end(), k) for k, p in BASE_PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])}
        assert {s for s in personal_data.find_spans(text) if s[2] in BASE_PATTERNS} == expected


def test_personal_data_is_redacted_and_other_text_kept(spark):
    # Made-up personal data; the account number is a published example.
    texts = ["mail a.b@c.example, IBAN GB82 WEST 1234 5698 7654 32 now", "see ftp://joe:pw@host.example/x", None, "clean text 12"]
    docs = table(spark, texts)
    redacted = personal_data.redact_documents(docs)
    assert redacted.schema == docs.schema
    assert [r["text"] for r in redacted.orderBy("doc_id").collect()] == ["mail <email>, IBAN <account> now", "see ftp://<login>/x", None, "clean text 12"]
    assert personal_data.personal_data(table(spark, ODD_TEXTS)).count() == len(ODD_TEXTS)


def test_account_numbers_are_found_with_any_cue_or_none():
    # Published example accounts, and made-up numbers.
    for text, account in {
        "iban: GB82WEST12345698765432": "GB82WEST12345698765432",
        "IBAN number GB82 WEST 1234 5698 7654 32 AND MORE": "GB82 WEST 1234 5698 7654 32",
        "pay to DE89 3704 0044 0532 0130 00 today": "DE89 3704 0044 0532 0130 00",
        "gb82west12345698765432": "gb82west12345698765432",
        "Account number: 12345678.": "12345678",
        "Kontonummer 1234 567 890": "1234 567 890",
        "my acct no. is 0012-345678": "0012-345678",
    }.items():
        assert [text[a:b] for a, b, kind in personal_data.find_spans(text) if kind == "account"] == [account]
    for text in ["pay to DE88370400440532013000", "an account of 12345678 users", "XGB82WEST12345698765432", "account no 12", "GB82WEST123456987654321"]:
        assert not [s for s in personal_data.find_spans(text) if s[2] == "account"]


def test_licence_phrases_match_a_word_by_word_search(spark):
    texts = ["cc cc by By CC-BY, all RIGHTS\nreserved", "by cc", "General Public License", "GENERAL public", "Key all rights reserved"]
    texts += ["Licensed under the Apache License, Version 2.0", "under an apache license of 2 0", *ODD_TEXTS]
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    found = {r["doc_id"]: r for r in licences.licences(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = sorted((at, label) for p, label in phrases.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split())
        row = found[i]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
    assert found[5]["labels"] == "apache-2.0"


def test_licences_are_found_in_short_forms_and_with_words_dropped(spark):
    texts = {
        "Licensed under the Apache License 2.0": "apache-2.0",
        "Mozilla Public License, version 2.0": "mpl-2.0",
        "Redistribution and use source and binary forms with without modification permitted": "bsd",
        "Permission hereby granted, free of charge, to any person obtaining copy of software": "mit",
        "an Apache helicopter with a license": "",
    }
    common = ["the license of the version 2 0 and use in or with any copy to this is under"] * 50
    found = {r["doc_id"]: r["labels"] for r in licences.licences(table(spark, [*texts, *common])).collect()}
    assert [found[i] for i in range(len(texts) + 1)] == [*texts.values(), ""]


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    judged = queries.languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_texts_without_letters_have_no_language(spark):
    docs = table(spark, ODD_TEXTS)
    profiles = language.train(table(spark, ["the quick brown fox", None]).unionByName(table(spark, [])))
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(docs, profiles).collect()}
    assert sorted(i for i, x in found.items() if x[0] == "und") == [i for i, t in enumerate(ODD_TEXTS) if not any(c.isalpha() for c in t or "")]
    assert all(0 <= score <= 1 for _, score in found.values())
    assert language.drop_unidentified(docs, profiles).schema == docs.schema
    nothing = language.train(table(spark, []))
    assert {r["lang_pred"] for r in language.identify(docs, nothing).collect()} == {"und"}


def test_identified_documents_carry_their_language(spark):
    profiles = language.Profiles.of({"en": "the quick brown fox", "de": "der schnelle braune fuchs"})
    docs = table(spark, ["the fox", "der fuchs", "12", None])
    assert [(r["text"], r["lang"]) for r in language.drop_unidentified(docs, profiles).collect()] == [("the fox", "en"), ("der fuchs", "de")]
    assert language.drop_unidentified(docs.drop("lang"), profiles).count() == 2


def test_copies_of_a_text_count_once_in_training(spark):
    # Made-up texts: a small language with many copies of one long text.
    copied, others = "lorem ipsum " * 250, [f"dolor sit {'abcdefghij'[i % 10]} amet {i}" for i in range(30)]
    rows = [(t, "la") for t in [copied] * 1_000 + others] + [("one two three", "en"), ("123", "xx"), (None, "en")]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    every = {(r["lang"], r["text"]) for r in language.training_texts(labelled, 10_000).collect()}
    assert every == {("la", t) for t in [copied, *others]} | {("en", "one two three")}
    for characters in (1, 100, 3_000):
        drawn = [r["text"] for r in language.training_texts(labelled, characters).where("lang = 'la'").collect()]
        assert len(set(drawn)) == len(drawn) and characters <= sum(map(len, drawn)) <= 2 * characters


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL")
    judged = queries.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id")
    counts = Counter({(r["toxic"], r["predicted"]): r["count"] for r in judged.groupBy("toxic", "predicted").count().collect()})
    assert counts[1, 1] > 0.8 * (counts[1, 1] + counts[1, 0])
    assert counts[0, 1] < 0.02 * (counts[0, 0] + counts[0, 1])


def test_toxicity_without_examples(spark):
    docs = table(spark, ODD_TEXTS)
    classifier = toxicity.train(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"), F.lit(True))
    found = toxicity.toxicity(docs, classifier).collect()
    assert len(found) == len(ODD_TEXTS) and {r["predicted"] for r in found} == {0}


def test_secrets_are_told_from_harmless_numbers(spark):
    # Made-up credentials and numbers.
    draw = random.Random(3)
    key = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    texts = [f"set password={key(20)} here" for _ in range(40)] + [f"order {draw.randrange(10**15, 10**16)} shipped" for _ in range(40)]
    found = {r["doc_id"]: r["is_secret"] for r in secrets.secrets(table(spark, texts + ODD_TEXTS)).collect()}
    assert all(found[i] for i in range(40)) and not any(found[i] for i in range(40, 80))
    assert secrets.secrets(table(spark, [None, ""])).count() == 0


def test_few_secrets_among_many_harmless_numbers_are_kept(spark):
    # Made-up keys and numbers.
    draw = random.Random(5)
    key = lambda: "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16))
    texts = [f"uses AKIA{key()} here" for _ in range(5)] + [f"order {draw.randrange(10**12, 10**draw.randint(13, 60))} shipped" for _ in range(3_000)]
    found = {r["doc_id"]: r["is_secret"] for r in secrets.secrets(table(spark, texts), most_examples=40).collect()}
    assert [i for i, secret in found.items() if secret] == list(range(5)) and len(found) == len(texts)


def test_every_value_assigned_to_a_credential_is_judged(spark):
    # Made-up passwords and keys.
    values = {
        "password=hunter2": "hunter2",
        "set password: 'my dog, r3x!' now": "my dog, r3x!",
        'api_key = "QwhZkLmXvTbNpRsYcDfG"': "QwhZkLmXvTbNpRsYcDfG",
        "Authorization: Bearer qWzXkVbNmLpR": "qWzXkVbNmLpR",
        "?user=joe&pwd=p@ss-w0rd;x&page=2": "p@ss-w0rd;x",
        '{"credentials": {"password": "tr0ub4dor&3"}}': "tr0ub4dor&3",
        "password=" + "(a,1" * 50_000: "(a,1" * 50_000,
    }
    texts = [*values, "token=ab1!cd,secret=ef2?gh", "password: required", "author: Joan", "order 1234567890123 and 9876543210987"]
    docs = table(spark, texts)
    found = {i: [] for i in range(len(texts))}
    for r in secrets.candidates(docs).collect():
        found[r["doc_id"]].append((r["position"], r["token"]))
    assert [[t for _, t in found[i]] for i in range(len(values))] == [[v] for v in values.values()]
    assert found[1][0][0] == 2 and [t for _, t in found[7]] == ["ab1!cd", "ef2?gh"] and not found[9]
    verdicts = {r["doc_id"]: r["is_secret"] for r in secrets.secrets(docs).collect()}
    assert all(verdicts[i] for i in range(8)) and not verdicts[8] and not verdicts[10]


def test_vocabulary_folder_is_a_setting():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])


def test_examples_are_drawn_from_a_table_of_any_size(spark):
    ids = spark.range(40_000_000).withColumnRenamed("id", "doc_id")
    assert 5 <= toxicity._sampled(ids, 20).count() <= 45
    assert toxicity._sampled(ids.limit(10), 20).count() == 10


def test_language_is_learned_from_letters_after_a_long_start_without_any(spark):
    docs = spark.createDataFrame([("1 " * 300 + "één twee drie", "nl"), ("one two three", "en")], "text string, lang string")
    found = {r["lang"]: r["text"] for r in language.training_texts(docs, characters=100).collect()}
    assert found == {"nl": " één twee drie", "en": "one two three"}
