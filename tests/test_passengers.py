from datetime import date

from tourlake.plans.passengers import passenger_group, reservation_passenger_bio
from tourlake.settings import Settings


def _bio(spark, people, rounding="half_even"):
    """people: (birth month, agemonths) of passengers on one booking departing July 2024."""
    res = spark.createDataFrame([(1, date(2024, 7, 15))], "reservationid bigint, departuredate date")
    pax = spark.createDataFrame(
        [(i, 1, i if born else None, None if months is None else months // 12) for i, (born, months) in enumerate(people)]
        + [(99, 2, None, 5)],
        "passengerid bigint, reservationid bigint, personid bigint, childageyears int",
    )
    persons = spark.createDataFrame(
        [(i, born, "Female") for i, (born, _) in enumerate(people) if born], "personid bigint, birthyearmonth date, gender string"
    )
    return reservation_passenger_bio(res, pax, persons, Settings(age_rounding=rounding))


def test_age_sources(spark):
    people = [(date(1984, 7, 1), 60), (date(2006, 10, 1), None), (date(2024, 9, 1), 11), (None, 83), (None, None)]
    rows = {r.passengerid: r for r in _bio(spark, people).collect()}
    assert 99 not in rows  # passenger of an unknown booking
    expect = [(40, "persondetails", True), (18, "persondetails", True), (0, "childpassenger", False),
              (6, "childpassenger", False), (None, None, True)]
    for i, (age, source, adult) in enumerate(expect):
        assert (rows[i].ageyears, rows[i].agesource, rows[i].isadult) == (age, source, adult)
        assert rows[i].exactageknown == (age is not None)
        assert rows[i].ischild == (None if age is None else not adult)
    floored = {r.passengerid: r for r in _bio(spark, people, "floor").collect()}
    assert (floored[1].ageyears, floored[1].isadult) == (17, False)


PARTIES = [
    ([65], "AdultSolo", 65, "Pensioner", True),
    ([44, 45], "AdultCouple", 44, "Young", True),
    ([None, None], "AdultCouple", None, None, False),
    ([45, None, None], "AdultGroup", 45, "MiddleAged", False),
    ([30, 6, 7], "FamilyWithSmallChildren", 30, "Young", True),
    ([64, 17], "FamilyWithSchoolChildren", 64, "MiddleAged", True),
    ([16, 17], "Other", None, None, True),
]


def test_party_categories(spark):
    rows = []
    pid = 0
    for res, (ages, *_rest) in enumerate(PARTIES):
        for a in ages:
            known = a is not None
            rows.append((pid, res, 2024, date(2024, 7, 1), a, known, (a is None) or a >= 18, None if a is None else a < 18))
            pid += 1
    bio = spark.createDataFrame(
        rows,
        "passengerid bigint, reservationid bigint, departureyear int, departureyearmonth date, ageyears int,"
        " exactageknown boolean, isadult boolean, ischild boolean",
    )
    got = {r.reservationid: r for r in passenger_group(bio).collect()}
    for res, (ages, category, avg, agecat, known) in enumerate(PARTIES):
        r = got[res]
        assert (r.groupcategory, r.avgadultage, r.adultagecategory, r.allagesknown) == (category, avg, agecat, known), res
        assert r.numadults + r.numchildren == r.numpassengers == len(ages)
    assert got[4].numsmallchildren == 1 and got[4].numschoolchildren == 1 and got[4].minchildage == 6


def test_average_truncates_toward_zero(spark):
    bio = spark.createDataFrame(
        [(1, 1, 2024, date(2024, 7, 1), -1, True, False, True), (2, 1, 2024, date(2024, 7, 1), -2, True, False, True)],
        "passengerid bigint, reservationid bigint, departureyear int, departureyearmonth date, ageyears int,"
        " exactageknown boolean, isadult boolean, ischild boolean",
    )
    assert passenger_group(bio).first().avgchildage == -1
