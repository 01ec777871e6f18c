"""Booking customers: who they are, and whether they come back after abandoning a booking."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourlake.functions import ntz_literal, ratio_pct
from tourlake.plans.funnel import CONFIRMED
from tourlake.settings import DEFAULT

_DAY_MICROS = 86_400_000_000


def customer_dimension(funnel: DataFrame, reservation: DataFrame, person: DataFrame) -> DataFrame:
    """One row per customer with a reservation in the funnel.

    Counts of started and confirmed reservations, first and last creation,
    first and last confirmed departure, and the customer's person details
    (NULL if the person is unknown). Reservations are counted per customer
    before persons are joined, so frequent customers do not crowd one task.
    """
    confirmed = F.col("finalstage") == F.lit(CONFIRMED)
    departure = F.when(confirmed, F.col("departuredate"))
    booked = funnel.select("reservationid", "finalstage", "createdate", "departuredate").join(
        reservation.where("customerpersonid IS NOT NULL").select("reservationid", "customerpersonid"), "reservationid"
    )
    per_customer = booked.groupBy("customerpersonid").agg(
        F.count(F.lit(1)).alias("numreservations"),
        F.count_if(confirmed).alias("numconfirmed"),
        F.min("createdate").alias("firstcreatedate"),
        F.max("createdate").alias("lastcreatedate"),
        F.min(departure).alias("firstconfirmeddeparture"),
        F.max(departure).alias("lastconfirmeddeparture"),
    )
    details = person.select(
        F.col("personid").alias("customerpersonid"),
        "gender",
        "birthyearmonth",
        "postnumber2",
        "city",
        "hascustomeraccount",
        "customeraccounthasbonus",
        "hasclubone",
    )
    return per_customer.join(details, "customerpersonid", "left")


def abandonment_recovery(funnel: DataFrame, reservation: DataFrame) -> DataFrame:
    """Each abandoned reservation with the same customer's next confirmed one, if any.

    The next one is the earliest created later than the abandoned one, the
    smallest id among equals. It is sought among the customer's bookings of
    the same day first, then in a table of each day's first confirmed one.
    A customer with a large share of all bookings is thus spread over many
    tasks, and only one row a day of theirs meets in one.
    """
    booked = (
        funnel.select("reservationid", "finalstage", "departureyear", "tripid", "createdate")
        .where("finalstage IS NOT NULL")
        .join(
            reservation.where("customerpersonid IS NOT NULL").select(
                "reservationid", "customerpersonid", F.unix_micros("createtime").alias("at")
            ),
            "reservationid",
        )
        .withColumn("day", F.floor(F.col("at") / _DAY_MICROS))
    )
    is_confirmed = F.col("finalstage") == F.lit(CONFIRMED)
    confirmed = F.when(is_confirmed, F.struct("at", "reservationid", "tripid", "createdate"))
    later_that_day = (
        Window.partitionBy("customerpersonid", "day").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    )
    later_days = Window.partitionBy("customerpersonid").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_day = booked.groupBy("customerpersonid", "day").agg(F.min(confirmed).alias("first"))
    following = per_day.select("customerpersonid", "day", F.min("first").over(later_days).alias("_later"))
    sought = booked.withColumn("_same_day", F.min(confirmed).over(later_that_day)).where(~is_confirmed)
    found = sought.join(following, ["customerpersonid", "day"], "left").withColumn("next", F.coalesce("_same_day", "_later"))
    return found.select(
        "reservationid",
        "customerpersonid",
        "finalstage",
        "departureyear",
        F.col("next.reservationid").alias("recoveredby"),
        (F.col("next.tripid") == F.col("tripid")).alias("sametrip"),
        F.datediff("next.createdate", "createdate").alias("daysuntil"),
    )


def customer_retention(funnel: DataFrame, reservation: DataFrame) -> DataFrame:
    """Per year of a customer's first confirmed trip, how many travel again so many years later.

    Bookings are counted per customer and year first, so a frequent
    customer is a few rows when years are compared.
    """
    customers = reservation.where("customerpersonid IS NOT NULL").select("reservationid", "customerpersonid")
    confirmed = funnel.where(F.col("finalstage") == F.lit(CONFIRMED)).select("reservationid", "departureyear")
    yearly = confirmed.join(customers, "reservationid").groupBy("customerpersonid", "departureyear").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("departureyear").over(Window.partitionBy("customerpersonid"))
    counts = (
        yearly.withColumn("cohortyear", first)
        .groupBy("cohortyear", (F.col("departureyear") - F.col("cohortyear")).alias("yearsafter"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("n").alias("reservations"))
    )
    # All of a cohort travel in its first year.
    everyone = F.max("customers").over(Window.partitionBy("cohortyear"))
    return counts.withColumn("returned_pct", ratio_pct("customers", everyone))


def erase_anonymised(person: DataFrame) -> DataFrame:
    """The person export without the details of persons who are anonymised by now.

    A person is anonymised if the latest change gives a birth date before the
    oldest real one. All their rows, older versions too, then get the mark
    1900-01-01 as birth date and no account, properties or bonus. All other
    values and rows stay as they are.
    """
    marked = F.coalesce(F.col("dateofbirth") < ntz_literal(DEFAULT.oldest_birth), F.lit(False))
    latest = F.max(F.struct(F.coalesce("modifytime", "createtime"), "extractedat", marked.alias("marked")))
    erased = person.groupBy("id").agg(latest.alias("latest")).where("latest.marked").select(F.col("id").alias("_erased"))
    rows, gone = person.join(erased, person["id"] == erased["_erased"], "left"), F.col("_erased").isNotNull()
    blank = {c: F.lit(None) for c in ("customeraccountcreated", "extraprops", "bonus")} | {"dateofbirth": ntz_literal(date(1900, 1, 1))}
    return rows.select(*[F.when(gone, blank[c]).otherwise(F.col(c)).alias(c) if c in blank else F.col(c) for c in person.columns])
