"""Reference SQL (DuckDB) for customers, booking history and the reports on parties, pace and flows."""

from tourlake.plans.funnel_sql import ALL_CTES
from tourlake.plans.reports_sql import REPORT_CTES
from tourlake.plans.staging_sql import with_ctes

_W = with_ctes(*ALL_CTES)

_BOOKED = """, latest_booking AS (
    SELECT id, createtime, customerpersonid FROM reservation
    WHERE departuredate IS NOT NULL AND tripid IS NOT NULL AND mainreservationid IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modifytime DESC NULLS LAST, extractedat DESC) = 1
),
booked AS (
    SELECT f.*, l.createtime, l.customerpersonid
    FROM fct_reservation_funnel f JOIN latest_booking l ON l.id = f.reservationid WHERE l.customerpersonid IS NOT NULL
)
"""

CUSTOMER_DIMENSION_SQL = (
    _W
    + _BOOKED
    + """SELECT c.*, p.gender, p.birthyearmonth, p.postnumber2, p.city, p.hascustomeraccount, p.customeraccounthasbonus, p.hasclubone
FROM (
    SELECT customerpersonid, count(*) AS numreservations, count(*) FILTER (WHERE finalstage = 'Confirmed') AS numconfirmed,
           min(createdate) AS firstcreatedate, max(createdate) AS lastcreatedate,
           min(departuredate) FILTER (WHERE finalstage = 'Confirmed') AS firstconfirmeddeparture,
           max(departuredate) FILTER (WHERE finalstage = 'Confirmed') AS lastconfirmeddeparture
    FROM booked GROUP BY customerpersonid
) c LEFT JOIN stg_person p ON p.personid = c.customerpersonid"""
)

ABANDONMENT_RECOVERY_SQL = (
    _W
    + _BOOKED
    + """SELECT a.reservationid, a.customerpersonid, a.finalstage, a.departureyear, b.reservationid AS recoveredby,
       a.tripid = b.tripid AS sametrip, CAST(b.createdate - a.createdate AS INTEGER) AS daysuntil
FROM booked a LEFT JOIN booked b
  ON b.customerpersonid = a.customerpersonid AND b.finalstage = 'Confirmed' AND b.createtime > a.createtime
WHERE a.finalstage IS NOT NULL AND a.finalstage <> 'Confirmed'
QUALIFY row_number() OVER (PARTITION BY a.reservationid ORDER BY b.createtime, b.reservationid) = 1"""
)

RESERVATION_HISTORY_SQL = """
WITH v AS (
    SELECT * FROM reservation WHERE departuredate IS NOT NULL AND tripid IS NOT NULL AND mainreservationid IS NULL
    QUALIFY row_number() OVER (PARTITION BY id, modifytime ORDER BY extractedat DESC) = 1
)
SELECT id AS reservationid, CAST(row_number() OVER w AS INTEGER) AS version, status, tripid, departuredate,
       firstundecidedreservationview, firstundecidedstepindex, modifytime AS valid_from,
       lead(modifytime) OVER w AS valid_to, row_number() OVER w = count(*) OVER (PARTITION BY id) AS is_current
FROM v WINDOW w AS (PARTITION BY id ORDER BY modifytime ASC NULLS FIRST)"""

PARTY_BY_TRIP_TYPE_SQL = (
    _W
    + """SELECT d.definingtype, f.departureyear, g.groupcategory, count(*) AS reservations,
       count(*) * 100.0::DOUBLE / sum(count(*)) OVER (PARTITION BY d.definingtype, f.departureyear) AS share_pct
FROM fct_reservation_funnel f JOIN dim_passengergroup g ON g.reservationid = f.reservationid JOIN dim_trip d ON d.tripid = f.tripid
WHERE f.funnel_progress > 0 GROUP BY d.definingtype, f.departureyear, g.groupcategory"""
)

BOOKING_PACE_SQL = (
    _W
    + """, c AS (
    SELECT CAST(date_trunc('month', departuredate) AS DATE) AS m,
           CAST(date_diff('month', date_trunc('month', confirmationdate), date_trunc('month', departuredate)) AS INTEGER) AS b
    FROM fct_reservation_funnel WHERE finalstage = 'Confirmed' AND confirmationdate IS NOT NULL
),
k AS (SELECT m, b, count(*) AS confirmed FROM c GROUP BY m, b)
SELECT m AS departureyearmonth, b AS months_before, confirmed,
       (SELECT count(*) FROM c WHERE c.m = k.m AND c.b >= k.b) AS on_books,
       (SELECT count(*) FROM c WHERE c.m = k.m AND c.b >= k.b) * 100.0::DOUBLE / (SELECT count(*) FROM c WHERE c.m = k.m) AS on_books_pct,
       (SELECT count(*) FROM c WHERE c.m = k.m - INTERVAL 1 YEAR AND c.b >= k.b) AS on_books_last_year
FROM k"""
)

ORIGIN_DESTINATION_FLOWS_SQL = (
    _W
    + """SELECT f.departureyear, p.origincityid, any_value(o.travelstepname) AS origincityname, d.destinationcityid,
       any_value(d.destinationcityname) AS destinationcityname, count(*) AS numpassengers,
       count(*) FILTER (WHERE f.finalstage = 'Confirmed') AS numconfirmed
FROM stg_passenger p JOIN fct_reservation_funnel f ON f.reservationid = p.reservationid JOIN dim_trip d ON d.tripid = f.tripid
LEFT JOIN stg_travelstep o ON o.travelstepid = p.origincityid AND o.travelsteptype = 'City'
WHERE f.funnel_progress > 0 GROUP BY f.departureyear, p.origincityid, d.destinationcityid"""
)

ABANDONMENT_MIX_EFFECT_SQL = (
    with_ctes(*REPORT_CTES)
    + """, s AS (
    SELECT concat_ws('/', tripnumhotelphases, tripnumshipphases, tripnumflightphases, tripnumphases) AS k,
           departureyear AS y, coalesce(abandonproductsteptype, 'Progressed') AS step, count AS n FROM by_structure
),
steps AS (SELECT unnest(['departure', 'hotel', 'room', 'flight', 'ship', 'cabin', 'Progressed']) AS step),
w AS (
    SELECT k, sum(n) FILTER (WHERE y = 2019) AS n1, sum(n) FILTER (WHERE y = 2024) AS n2 FROM s GROUP BY k
),
r AS (
    SELECT w.k, steps.step,
           coalesce(n1, 0) / (SELECT sum(n1) FROM w)::DOUBLE AS w1, coalesce(n2, 0) / (SELECT sum(n2) FROM w)::DOUBLE AS w2,
           (SELECT coalesce(sum(n), 0) FROM s WHERE s.k = w.k AND y = 2019 AND s.step = steps.step) / n1::DOUBLE AS own1,
           (SELECT coalesce(sum(n), 0) FROM s WHERE s.k = w.k AND y = 2024 AND s.step = steps.step) / n2::DOUBLE AS own2
    FROM w, steps
),
q AS (SELECT *, coalesce(own1, own2) AS r1, coalesce(own2, own1) AS r2 FROM r)
SELECT step, 100 * sum(w1 * r1) AS share_2019, 100 * sum(w2 * r2) AS share_2024,
       100 * sum((w2 - w1) * (r1 + r2) / 2) AS mix_effect, 100 * sum((r2 - r1) * (w1 + w2) / 2) AS behaviour_effect
FROM q WHERE (SELECT sum(n1) > 0 AND sum(n2) > 0 FROM w) GROUP BY step"""
)

CUSTOMER_RETENTION_SQL = (
    _W
    + _BOOKED
    + """, trips AS (
    SELECT customerpersonid, departureyear, min(departureyear) OVER (PARTITION BY customerpersonid) AS cohortyear
    FROM booked WHERE finalstage = 'Confirmed'
)
SELECT cohortyear, departureyear - cohortyear AS yearsafter, count(DISTINCT customerpersonid) AS customers, count(*) AS reservations,
       count(DISTINCT customerpersonid) * 100.0::DOUBLE
       / (SELECT count(DISTINCT customerpersonid) FROM trips all_trips WHERE all_trips.cohortyear = trips.cohortyear) AS returned_pct
FROM trips GROUP BY cohortyear, departureyear"""
)

ERASE_ANONYMISED_PERSONS_SQL = """
WITH erased AS (
    SELECT id FROM person
    QUALIFY rank() OVER (PARTITION BY id ORDER BY coalesce(modifytime, createtime) DESC, extractedat DESC) = 1
        AND dateofbirth < TIMESTAMP '1920-01-01'
)
SELECT * REPLACE (
    CASE WHEN id IN (FROM erased) THEN TIMESTAMP '1900-01-01' ELSE dateofbirth END AS dateofbirth,
    CASE WHEN id NOT IN (FROM erased) THEN customeraccountcreated END AS customeraccountcreated,
    CASE WHEN id NOT IN (FROM erased) THEN extraprops END AS extraprops,
    CASE WHEN id NOT IN (FROM erased) THEN bonus END AS bonus)
FROM person"""

FUNNEL_MONTH_STARTS_SQL = (
    _W
    + """, versions AS (
    SELECT *, lead(modifytime) OVER (PARTITION BY id ORDER BY modifytime ASC NULLS FIRST) AS valid_to FROM (
        SELECT * FROM reservation WHERE departuredate IS NOT NULL AND tripid IS NOT NULL AND mainreservationid IS NULL
        QUALIFY row_number() OVER (PARTITION BY id, modifytime ORDER BY extractedat DESC) = 1)
),
months AS (
    SELECT unnest(generate_series(TIMESTAMP '2010-01-01', (SELECT max(extractedat) FROM reservation), INTERVAL 1 MONTH)) AS day
),
stages AS (
    SELECT v.*, CASE WHEN status = 'Confirmed' THEN 'Confirmed'
                     WHEN firstundecidedreservationview = 'ProductSelection' AND firstundecidedstepindex =
                          (SELECT max(numproductsteps) FROM int_tripproductstep p WHERE p.tripid = v.tripid) THEN 'PassengerInfo'
                     ELSE firstundecidedreservationview END AS finalstage
    FROM versions v
    WHERE tripid IN (SELECT id FROM trip)
      AND CAST(timezone('Europe/Helsinki', createtime AT TIME ZONE 'UTC') AS DATE) >= DATE '2017-01-01'
)
SELECT CAST(day AS DATE) AS snapshotdate, finalstage, count(*) AS reservations
FROM stages JOIN months ON coalesce(modifytime, createtime) <= day AND (valid_to IS NULL OR valid_to > day) AND departuredate >= day
GROUP BY ALL"""
)

DEPARTURE_FORECAST_SQL = (
    _W
    + """, sold AS (
    SELECT confirmationdate <= DATE '2023-12-31' AS known, date_trunc('month', departuredate) AS m,
           date_diff('month', date_trunc('month', confirmationdate), date_trunc('month', departuredate)) AS early
    FROM fct_reservation_funnel WHERE finalstage = 'Confirmed' AND confirmationdate IS NOT NULL
),
ahead AS (
    SELECT CAST(n AS INTEGER) AS months_ahead, CAST(DATE '2023-12-01' + to_months(CAST(n AS INTEGER)) AS DATE) AS departureyearmonth
    FROM range(1, 13) r(n)
),
counted AS (
    SELECT *, (SELECT count(*) FROM sold WHERE known AND m = departureyearmonth) AS on_books,
           (SELECT 100.0::DOUBLE * count(*) FILTER (WHERE early >= months_ahead) / nullif(count(*), 0)
            FROM sold WHERE known AND m BETWEEN DATE '2023-01-01' AND DATE '2023-12-01') AS usual_pct,
           (SELECT count(*) FROM sold WHERE m = departureyearmonth) AS actual
    FROM ahead
)
SELECT departureyearmonth, months_ahead, on_books, usual_pct, on_books / nullif(usual_pct, 0) * 100 AS forecast, actual FROM counted"""
)

STEP_DROPOUT_SQL = (
    _W
    + """, counting AS (
    SELECT f.* FROM fct_reservation_funnel f
    WHERE departuredate BETWEEN DATE '2019-01-01' AND DATE '2024-12-31' AND finalstage IS NOT NULL
      AND (finalstage != 'ProductSelection' OR abandonproductsteptype IS NOT NULL)
      AND departuredate >= coalesce((SELECT stable_since FROM reconfigured_trips r WHERE r.tripid = f.tripid),
                                    (SELECT stable_since FROM reconfigured_trips WHERE tripid IS NULL), DATE '0001-01-01')
),
visits AS (
    SELECT DISTINCT reservationid, departureyear, productsteptype, coalesce(abandonproductsteptype = productsteptype, false) AS ended
    FROM counting JOIN int_tripproductstep USING (tripid)
    WHERE finalstage != 'ProductSelection' OR productstepindex <= abandonproductstepindex
)
SELECT departureyear, productsteptype, count(*) AS reached, count(*) FILTER (WHERE ended) AS stopped,
       count(*) FILTER (WHERE ended) * 100.0::DOUBLE / count(*) AS dropout_pct
FROM visits GROUP BY departureyear, productsteptype"""
)
