"""Reference SQL (DuckDB) for the passenger models and the funnel fact."""

from tourlake.plans.staging_sql import (
    LOAD_STG_PASSENGER_SQL,
    LOAD_STG_PERSON_SQL,
    STG_PASSENGER_CTE,
    STG_PERSON_CTE,
    STG_RESERVATION_CTE,
    with_ctes,
)
from tourlake.plans.trips_sql import TRIP_CTES

RESERVATION_PASSENGER_BIO_CTE = """
bio_base AS (
    SELECT p.passengerid, p.reservationid, p.personid, p.childageyears,
           CAST(year(r.departuredate) AS INTEGER) AS departureyear,
           CAST(date_trunc('month', r.departuredate) AS DATE) AS departureyearmonth,
           pe.birthyearmonth, pe.gender
    FROM stg_passenger p
    JOIN stg_reservation r ON r.reservationid = p.reservationid
    LEFT JOIN stg_person pe ON pe.personid = p.personid
),
bio_aged AS (
    SELECT *,
           CASE WHEN birthyearmonth IS NOT NULL AND departureyearmonth >= birthyearmonth
                THEN CAST(round_even(datediff('month', birthyearmonth, departureyearmonth) / 12.0, 0) AS INTEGER)
                WHEN childageyears IS NOT NULL THEN childageyears END AS ageyears,
           CASE WHEN birthyearmonth IS NOT NULL AND departureyearmonth >= birthyearmonth THEN 'persondetails'
                WHEN childageyears IS NOT NULL THEN 'childpassenger' END AS agesource
    FROM bio_base
),
int_reservationpassengerbio AS (
    SELECT passengerid, reservationid, personid, departureyear, departureyearmonth, birthyearmonth, gender,
           ageyears, agesource, ageyears IS NOT NULL AS exactageknown,
           (ageyears >= 18 OR ageyears IS NULL) AS isadult, ageyears < 18 AS ischild
    FROM bio_aged
)"""

PASSENGER_GROUP_CTE = """
party AS (
    SELECT reservationid, any_value(departureyear) AS departureyear, any_value(departureyearmonth) AS departureyearmonth,
           count(*) AS numpassengers,
           count(*) FILTER (WHERE isadult) AS numadults,
           count(*) FILTER (WHERE ischild) AS numchildren,
           count(*) FILTER (WHERE exactageknown) AS numexactagepassengers,
           count(*) FILTER (WHERE ageyears BETWEEN 0 AND 6) AS numsmallchildren,
           count(*) FILTER (WHERE ageyears BETWEEN 7 AND 17) AS numschoolchildren,
           count(*) FILTER (WHERE ageyears BETWEEN 18 AND 44) AS numyoungadults,
           count(*) FILTER (WHERE ageyears BETWEEN 45 AND 64) AS nummiddleagedadults,
           count(*) FILTER (WHERE ageyears >= 65) AS numpensioners,
           min(ageyears) FILTER (WHERE isadult) AS minadultage,
           min(ageyears) FILTER (WHERE ischild) AS minchildage,
           CAST(trunc(sum(ageyears) FILTER (WHERE isadult) / count(ageyears) FILTER (WHERE isadult)) AS INTEGER) AS avgadultage,
           CAST(trunc(sum(ageyears) FILTER (WHERE ischild) / count(ageyears) FILTER (WHERE ischild)) AS INTEGER) AS avgchildage,
           max(ageyears) FILTER (WHERE isadult) AS maxadultage,
           max(ageyears) FILTER (WHERE ischild) AS maxchildage
    FROM int_reservationpassengerbio
    GROUP BY reservationid
),
dim_passengergroup AS (
    SELECT departureyear, departureyearmonth, reservationid, numpassengers, numadults, numchildren,
           numexactagepassengers, numpassengers = numexactagepassengers AS allagesknown,
           numsmallchildren, numschoolchildren, numyoungadults, nummiddleagedadults, numpensioners,
           minadultage, minchildage, avgadultage, avgchildage, maxadultage, maxchildage,
           CASE WHEN numpassengers = 1 AND numadults = 1 THEN 'AdultSolo'
                WHEN numpassengers = 2 AND numadults = 2 THEN 'AdultCouple'
                WHEN numadults > 2 AND numchildren = 0 THEN 'AdultGroup'
                WHEN numadults >= 1 AND numsmallchildren >= 1 THEN 'FamilyWithSmallChildren'
                WHEN numadults >= 1 AND numschoolchildren >= 1 THEN 'FamilyWithSchoolChildren'
                ELSE 'Other' END AS groupcategory,
           CASE WHEN avgadultage < 45 THEN 'Young' WHEN avgadultage >= 65 THEN 'Pensioner'
                WHEN avgadultage IS NOT NULL THEN 'MiddleAged' END AS adultagecategory
    FROM party
)"""

RESERVATION_FUNNEL_CTE = """
funnel_input AS (
    SELECT r.*, t.name AS tripname,
           (SELECT max(s.numproductsteps) FROM int_tripproductstep s WHERE s.tripid = r.tripid) AS n,
           coalesce((SELECT rt.stable_since FROM reconfigured_trips rt WHERE rt.tripid = r.tripid),
                    (SELECT rt.stable_since FROM reconfigured_trips rt WHERE rt.tripid IS NULL)) AS cutoff,
           CASE WHEN r.status <> 'Confirmed' AND r.firstundecidedreservationview = 'ProductSelection'
                THEN EXISTS (SELECT 1 FROM int_tripproductstep s
                             WHERE s.tripid = r.tripid AND s.productstepindex = r.firstundecidedstepindex)
                ELSE false END AS found,
           CASE WHEN r.status <> 'Confirmed' AND r.firstundecidedreservationview = 'ProductSelection'
                THEN (SELECT min(s.productsteptype) FROM int_tripproductstep s
                      WHERE s.tripid = r.tripid AND s.productstepindex = r.firstundecidedstepindex) END AS steptype
    FROM stg_reservation r JOIN stg_trip t ON t.tripid = r.tripid
    WHERE r.createdate >= DATE '2017-01-01'
),
funnel_staged AS (
    SELECT *,
           CASE WHEN status = 'Confirmed' THEN 'Confirmed'
                WHEN firstundecidedreservationview = 'ProductSelection' AND firstundecidedstepindex = n THEN 'PassengerInfo'
                ELSE firstundecidedreservationview END AS finalstage
    FROM funnel_input
),
funnel_steps AS (
    SELECT *,
           CASE WHEN finalstage = 'ProductSelection' THEN firstundecidedstepindex END AS abandonproductstepindex,
           CASE WHEN finalstage = 'ProductSelection' THEN
                CASE WHEN departuredate < cutoff THEN 'unknown' ELSE steptype END END AS abandonproductsteptype,
           CASE WHEN finalstage = 'ProductSelection' AND found THEN n END AS totalproductsteps
    FROM funnel_staged
),
funnel_scored AS (
    SELECT *,
           CASE finalstage WHEN 'Confirmed' THEN 1.0::DOUBLE WHEN 'Confirmation' THEN 0.8::DOUBLE
                WHEN 'AdditionalServices' THEN 0.75::DOUBLE WHEN 'ReserverInfo' THEN 0.7::DOUBLE
                WHEN 'PassengerInfo' THEN 0.4::DOUBLE
                WHEN 'ProductSelection' THEN (CAST(abandonproductstepindex AS DOUBLE) / totalproductsteps) * 0.4::DOUBLE
           END AS funnel_progress
    FROM funnel_steps
),
fct_reservation_funnel AS (
    SELECT reservationid,
           createdate, CAST(year(createdate) AS INTEGER) AS createyear, CAST(month(createdate) AS INTEGER) AS createmonth,
           confirmationdate, CAST(year(confirmationdate) AS INTEGER) AS confirmationyear,
           CAST(month(confirmationdate) AS INTEGER) AS confirmationmonth,
           departuredate, CAST(year(departuredate) AS INTEGER) AS departureyear,
           CAST(month(departuredate) AS INTEGER) AS departuremonth,
           tripid, tripname, finalstage, CAST(abandonproductstepindex AS INTEGER) AS abandonproductstepindex,
           abandonproductsteptype, CAST(totalproductsteps AS INTEGER) AS totalproductsteps, funnel_progress,
           funnel_progress >= 0.4 AS reached_passengerinfo, funnel_progress >= 0.7 AS reached_reserverinfo,
           funnel_progress >= 0.75 AS reached_additionalservices, funnel_progress >= 0.8 AS reached_confirmation,
           finalstage = 'Confirmed' AS is_confirmed
    FROM funnel_scored
)"""

ALL_CTES = (
    STG_RESERVATION_CTE,
    STG_PASSENGER_CTE,
    STG_PERSON_CTE,
    *TRIP_CTES,
    RESERVATION_PASSENGER_BIO_CTE,
    PASSENGER_GROUP_CTE,
    RESERVATION_FUNNEL_CTE,
)

RESERVATION_PASSENGER_BIO_SQL = with_ctes(*ALL_CTES) + "SELECT * FROM int_reservationpassengerbio"
PASSENGER_GROUP_SQL = with_ctes(*ALL_CTES) + "SELECT * FROM dim_passengergroup"
RESERVATION_FUNNEL_SQL = with_ctes(*ALL_CTES) + "SELECT * FROM fct_reservation_funnel"

# Reservations as the two replayed incremental loads leave them (cut-off 2024-01-01).
LOADED_RESERVATION_CTE = """
passing_reservation AS (
    SELECT * FROM reservation
    WHERE departuredate IS NOT NULL AND tripid IS NOT NULL AND mainreservationid IS NULL
),
first_load AS (
    SELECT * FROM passing_reservation WHERE extractedat < TIMESTAMP '2024-01-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modifytime DESC NULLS LAST, extractedat DESC) = 1
),
load_mark AS (SELECT coalesce(max(modifytime), TIMESTAMP '1989-06-28 00:00:00') AS m FROM first_load),
second_load AS (
    SELECT passing_reservation.* FROM passing_reservation, load_mark WHERE modifytime >= load_mark.m
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modifytime DESC, extractedat DESC) = 1
),
loaded_reservation AS (
    SELECT * FROM first_load WHERE id NOT IN (SELECT id FROM second_load)
    UNION ALL
    SELECT * FROM second_load
),
stg_reservation AS (
    SELECT id AS reservationid, status, tripid, creatoruserid IS NULL AS fromwebshop, customerpersonid,
           departuredate,
           CAST(timezone('Europe/Helsinki', createtime AT TIME ZONE 'UTC') AS DATE) AS createdate,
           CAST(timezone('Europe/Helsinki', confirmationtime AT TIME ZONE 'UTC') AS DATE) AS confirmationdate,
           CAST(timezone('Europe/Helsinki', modifytime AT TIME ZONE 'UTC') AS DATE) AS modifydate,
           modifytime AS raw_modifytime,
           firstundecidedreservationview, firstundecidedstepindex
    FROM loaded_reservation
)"""

NIGHTLY_REFRESH_SQL = (
    with_ctes(LOADED_RESERVATION_CTE, *[c for c in ALL_CTES if c is not STG_RESERVATION_CTE])
    + "SELECT * FROM fct_reservation_funnel"
)

UPDATE_REPORT_COUNTS_SQL = (
    with_ctes(
        LOADED_RESERVATION_CTE,
        f"stg_passenger AS ({LOAD_STG_PASSENGER_SQL})",
        f"stg_person AS ({LOAD_STG_PERSON_SQL})",
        *[c for c in ALL_CTES if c not in (STG_RESERVATION_CTE, STG_PASSENGER_CTE, STG_PERSON_CTE)],
    )
    + """SELECT departuredate, tripid, finalstage, abandonproductsteptype, coalesce(funnel_progress > 0, false) AS pastdeparture,
       groupcategory, adultagecategory, allagesknown, count(*) AS reservations
FROM fct_reservation_funnel LEFT JOIN dim_passengergroup USING (reservationid)
GROUP BY ALL"""
)

_STORED = {
    "stg_reservation", "stg_passenger", "stg_person", "stg_trip", "stg_tripphase", "stg_travelstep",
    "stg_tripdestination", "stg_triptype", "int_travelstephierarchy", "int_tripproductstep",
    "fct_reservation_funnel", "dim_passengergroup", "dim_trip",
}
_MODELS = (
    "stg_reservation", "stg_passenger", "stg_person", "stg_trip", "stg_tripphase", "stg_travelstep",
    "stg_tripdestination", "stg_triptype", "int_travelstephierarchy", "int_triptypepriority",
    "int_tripdestinationpriority", "int_tripphasecounts", "int_tripproductstep", "int_reservationpassengerbio",
    "fct_reservation_funnel", "dim_passengergroup", "dim_trip",
)

# Row count of every model, and whether the build stores it (views stay lazy).
BUILD_ALL_MODELS_SQL = with_ctes(*ALL_CTES) + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, count(*) AS row_count, {'TRUE' if m in _STORED else 'FALSE'} AS written FROM {m}"
    for m in _MODELS
)
