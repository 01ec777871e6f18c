"""The corpus pipeline on documents made up for the test."""

import random

import pytest

import corpus_pipeline


@pytest.fixture()
def folder(spark, tmp_path):
    draw = random.Random(1)
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(200)] for lang, letters in (("en", "etaoinsh"), ("xx", "zqjxvkwy"))}
    rows = [(i, " ".join(draw.choices(words[lang], k=80)), lang, None) for i, lang in enumerate(["en", "xx"] * 30)]
    rows.append((60, rows[0][1], "en", "copy"))
    rows.append((61, rows[1][1] + " " + words["xx"][0], "xx", "near copy"))
    rows.append((62, rows[2][1] + " write to jane@example.org", None, None))
    rows += [(63, None, "en", None), (64, "", None, None), (65, "?! 123", "en", None), (66, rows[3][1], "xx", "copy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.withColumn("piece", docs["doc_id"]).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_stages_drop_what_they_should_and_keep_the_columns(spark, folder, tmp_path):
    packed = corpus_pipeline.run(spark, folder, f"{tmp_path}/run")
    kept = [spark.read.parquet(f"{tmp_path}/run/{n}-{name}") for n, name in enumerate(("language", "exact-duplicates", "near-duplicates", "personal-data"), 1)]
    ids = [{r.doc_id for r in stage.select("doc_id").collect()} for stage in kept]
    assert ids[0] == set(range(67)) - {63, 64, 65}
    assert ids[0] - ids[1] == {60, 66}
    assert len(ids[1] - ids[2]) == 2 and not ids[1] - ids[2] - {1, 2, 61, 62}
    assert all(stage.columns == ["doc_id", "text", "lang", "source", "piece"] for stage in kept)
    assert not kept[3].where("text LIKE '%jane@example.org%'").count()
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids[3] == ids[2]


def test_a_stopped_run_goes_on_after_the_last_whole_stage(spark, folder, tmp_path, monkeypatch):
    stages, called = corpus_pipeline.STAGES, []

    def noted(name, stage, fails=False):
        def run(*args):
            called.append(name)
            if fails:
                raise RuntimeError("stopped")
            return stage(*args)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(name, stage, fails=name == "personal data") for name, stage in stages])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, folder, f"{tmp_path}/run")
    assert called == ["language", "exact duplicates", "near duplicates", "personal data"]
    called.clear()
    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(name, stage) for name, stage in stages])
    assert corpus_pipeline.run(spark, folder, f"{tmp_path}/run").count()
    assert called == ["personal data", "packing"]


def test_pipeline_of_no_documents(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
