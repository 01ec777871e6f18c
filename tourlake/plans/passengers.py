"""Passenger models: age at departure per booked passenger, and the party
dimension per reservation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourlake.functions import age_years, month_floor
from tourlake.operators.relational import first_match
from tourlake.settings import DEFAULT, Settings


def _persons_of(passenger: DataFrame, person: DataFrame) -> DataFrame:
    """Passengers left-joined to their persons.

    Many passengers have no linked person. Joined on ``personid`` alone,
    all of those NULL keys would hash to one shuffle partition. The join
    key is therefore ``(personid, spread)``: ``spread`` is 0 for linked
    passengers and for persons, and a hash of the passenger id for
    unlinked passengers, whose rows then spread over all partitions and
    still match nothing. The key is one struct column so
    the optimizer cannot reduce it back to ``personid``.
    """
    spread = F.when(F.col("personid").isNull(), F.xxhash64("passengerid")).otherwise(
        F.lit(0).cast(T.LongType())
    )
    left = passenger.withColumn("_key", F.struct(F.col("personid").alias("p"), spread.alias("s")))
    persons = person.where(F.col("personid").isNotNull()).select(
        F.struct(F.col("personid").alias("p"), F.lit(0).cast(T.LongType()).alias("s")).alias("_key"),
        "birthyearmonth",
        "gender",
    )
    return left.join(persons, "_key", "left").drop("_key")


def reservation_passenger_bio(
    reservation: DataFrame, passenger: DataFrame, person: DataFrame, s: Settings = DEFAULT
) -> DataFrame:
    """Each booked passenger's age at departure, with its source.

    Takes the reservation, passenger and person staging tables. Passengers
    without a (staged) reservation are dropped; persons are optional. The
    age comes from the person's birth month if the departure month is not
    before it, else from the stated child age; an unknown age counts as
    adult.
    """
    pax = _persons_of(
        passenger.select("passengerid", "reservationid", "personid", "childageyears"),
        person,
    )
    res = reservation.select("reservationid", "departuredate")
    joined = pax.join(res, "reservationid", "inner")
    dep_month = month_floor("departuredate")
    born = F.col("birthyearmonth")
    from_person = born.isNotNull() & (dep_month >= born)
    from_child = F.col("childageyears").isNotNull()
    age = F.when(from_person, age_years(dep_month, born, s.age_rounding)).when(from_child, F.col("childageyears"))
    source = F.when(from_person, F.lit("persondetails")).when(from_child, F.lit("childpassenger"))
    bio = joined.select(
        "passengerid",
        "reservationid",
        "personid",
        F.year("departuredate").alias("departureyear"),
        dep_month.alias("departureyearmonth"),
        "birthyearmonth",
        "gender",
        age.cast(T.IntegerType()).alias("ageyears"),
        source.alias("agesource"),
    )
    a = F.col("ageyears")
    return bio.withColumns(
        {
            "exactageknown": a.isNotNull(),
            "isadult": (a >= F.lit(s.adult_age)) | a.isNull(),
            "ischild": a < F.lit(s.adult_age),
        }
    )


def _int_avg(c) -> F.Column:
    """Integer average truncated toward zero, NULL without values."""
    return F.when(F.count(c) > 0, (F.sum(c) / F.count(c)).cast(T.IntegerType()))


def passenger_group(bio: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """The party dimension: one row per reservation with passengers.

    Counts of passengers, adults, children and ages known; age bands; min,
    average and max age of adults and of children; a party category and an
    adult age category.
    """
    a = F.col("ageyears")
    adult = F.col("isadult")
    child = F.col("ischild")
    adult_age = F.when(adult, a)
    child_age = F.when(child, a)
    grouped = bio.groupBy("reservationid").agg(
        F.any_value("departureyear").alias("departureyear"),
        F.any_value("departureyearmonth").alias("departureyearmonth"),
        F.count(F.lit(1)).alias("numpassengers"),
        F.count_if(adult).alias("numadults"),
        F.count_if(child).alias("numchildren"),
        F.count_if(F.col("exactageknown")).alias("numexactagepassengers"),
        F.count_if((a >= 0) & (a < s.school_age)).alias("numsmallchildren"),
        F.count_if((a >= s.school_age) & (a < s.adult_age)).alias("numschoolchildren"),
        F.count_if((a >= s.adult_age) & (a < s.middle_age)).alias("numyoungadults"),
        F.count_if((a >= s.middle_age) & (a < s.pensioner_age)).alias("nummiddleagedadults"),
        F.count_if(a >= s.pensioner_age).alias("numpensioners"),
        F.min(adult_age).alias("minadultage"),
        F.min(child_age).alias("minchildage"),
        _int_avg(adult_age).alias("avgadultage"),
        _int_avg(child_age).alias("avgchildage"),
        F.max(adult_age).alias("maxadultage"),
        F.max(child_age).alias("maxchildage"),
    )
    n, adults, children = F.col("numpassengers"), F.col("numadults"), F.col("numchildren")
    category = first_match(
        [
            ((n == 1) & (adults == 1), "AdultSolo"),
            ((n == 2) & (adults == 2), "AdultCouple"),
            ((adults > 2) & (children == 0), "AdultGroup"),
            ((adults >= 1) & (F.col("numsmallchildren") >= 1), "FamilyWithSmallChildren"),
            ((adults >= 1) & (F.col("numschoolchildren") >= 1), "FamilyWithSchoolChildren"),
        ],
        "Other",
    )
    avg_adult = F.col("avgadultage")
    age_category = (
        F.when(avg_adult < s.middle_age, F.lit("Young"))
        .when(avg_adult >= s.pensioner_age, F.lit("Pensioner"))
        .when(avg_adult.isNotNull(), F.lit("MiddleAged"))
    )
    return grouped.select(
        "departureyear",
        "departureyearmonth",
        "reservationid",
        "numpassengers",
        "numadults",
        "numchildren",
        "numexactagepassengers",
        (n == F.col("numexactagepassengers")).alias("allagesknown"),
        "numsmallchildren",
        "numschoolchildren",
        "numyoungadults",
        "nummiddleagedadults",
        "numpensioners",
        "minadultage",
        "minchildage",
        "avgadultage",
        "avgchildage",
        "maxadultage",
        "maxchildage",
        category.alias("groupcategory"),
        age_category.alias("adultagecategory"),
    )
