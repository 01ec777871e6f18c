from datetime import date

from tourlake.functions import json_fields
from tourlake.functions import age_years, fallback_label, has_text, local_date, local_month, normalize_case
from tourlake.plans.staging import person_versions
from tests.rows import raw, ts


def test_normalize_case_only_first_character_and_spaces(spark):
    df = spark.createDataFrame([(" NEW TOWN ",), ("\tåbo ",), ("",), (None,)], "c string")
    got = [r.n for r in df.select(normalize_case("c").alias("n")).collect()]
    assert got == ["New town", "\tåbo", "", None]


def test_fallback_label_and_has_text(spark):
    df = spark.createDataFrame(
        [("Oslo", "Norway", "Tour"), (None, "Norway", "Tour"), (None, None, "Tour"), (None, None, None)],
        "city string, country string, type string",
    )
    got = [r.l for r in df.select(fallback_label("city", "Muut ", "country", "type").alias("l")).collect()]
    assert got == ["Oslo", "Muut Norway", "Muut Tour", None]
    flags = spark.createDataFrame([("A7",), ("",), (None,)], "c string").select(has_text("c").alias("h")).collect()
    assert [r.h for r in flags] == [True, False, False]


def test_local_dates_in_home_zone(spark):
    df = spark.createDataFrame(
        [(ts("2023-12-31 22:30:00"),), (ts("2024-06-30 21:30:00"),), (ts("2024-10-27 00:30:00"),)], "t timestamp_ntz"
    )
    rows = df.select(local_date("t", "Europe/Helsinki").alias("d"), local_month("t", "Europe/Helsinki").alias("m")).collect()
    assert [r.d for r in rows] == [date(2024, 1, 1), date(2024, 7, 1), date(2024, 10, 27)]
    assert rows[1].m == date(2024, 7, 1)


def test_age_rounds_half_to_even_or_floors(spark):
    df = spark.createDataFrame(
        [(date(2024, 7, 1), date(2006, 10, 1)), (date(2024, 7, 1), date(2006, 1, 1)), (date(2024, 7, 1), date(1984, 7, 1))],
        "at date, born date",
    )
    even = [r.a for r in df.select(age_years("at", "born").alias("a")).collect()]
    floor = [r.a for r in df.select(age_years("at", "born", "floor").alias("a")).collect()]
    # 17y9m -> 18; 18y6m -> 18 (half to even); 40y -> 40
    assert even == [18, 18, 40]
    assert floor == [17, 18, 40]


def test_person_minimisation_and_json(spark):
    # Made-up person records for the test; the third has deliberately truncated JSON.
    rows = [
        dict(id=1, createtime=ts("2024-06-30 21:30:00"), dateofbirth=ts("1919-12-31 00:00:00"), bonus=5.0,
             extraprops='{"postNumber":"04250","city":" NEW TOWN ","clubOne":"A7","gender":"Male"}',
             extractedat=ts("2024-07-01 00:00:00")),
        dict(id=2, createtime=ts("2024-01-01 00:00:00"), dateofbirth=ts("1920-01-01 00:00:00"), bonus=0.0,
             extraprops='{"postnumber":"04250","clubOne":""}', extractedat=ts("2024-07-01 00:00:00")),
        dict(id=3, createtime=ts("2024-01-01 00:00:00"), extraprops='{"city": "x", "clubOne": false',
             extractedat=ts("2024-07-01 00:00:00")),
        dict(id=4, createtime=ts("2024-01-01 00:00:00"), extraprops='{"clubOne":false,"City":"Turku"}',
             customeraccountcreated=ts("2024-02-10 00:00:00"), extractedat=ts("2024-07-01 00:00:00")),
    ]
    out = {r.personid: r for r in person_versions(raw(spark, "person", rows)).collect()}
    assert (out[1].postnumber2, out[1].city, out[1].hasclubone, out[1].gender) == ("04", "New town", True, "Male")
    assert out[1].createyearmonth == date(2024, 7, 1) and out[1].birthyearmonth is None
    assert out[1].customeraccounthasbonus is True and out[2].customeraccounthasbonus is False
    assert out[3].customeraccounthasbonus is None
    assert (out[2].postnumber2, out[2].hasclubone, out[2].birthyearmonth) == (None, False, date(1920, 1, 1))
    assert (out[3].city, out[3].hasclubone) == (None, False)
    assert (out[4].city, out[4].hasclubone, out[4].hascustomeraccount) == (None, True, True)
    assert "extraprops" not in person_versions(raw(spark, "person", rows)).columns
    assert "dateofbirth" not in person_versions(raw(spark, "person", rows)).columns


def test_text_around_a_json_object_makes_it_invalid(spark):
    texts = ['{"city":"x"}', ' {"city":"x"} ', '{"city":"x","whole":1}', '{"city":"x"} junk}', '{"city":"x"} {"a":1}', '{"city":"x"},"z":{"b":1}',
             '{"city":"x"}] junk}', '{"city":"x"}} j}', '{"city":"x"},{"city":"y"}', '{"city":"x"},"whole":true}', '[{"city":"x"}]', '{"city":"x"', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = rows.select("i", json_fields("t", ["city"])["city"].alias("city")).where("city IS NOT NULL").collect()
    assert sorted(r.i for r in found) == [0, 1, 2]
