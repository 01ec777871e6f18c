"""Reference SQL (DuckDB) for the single data checks."""

from tourlake.plans.funnel_sql import ALL_CTES
from tourlake.plans.staging_sql import STG_PASSENGER_CTE, with_ctes
from tourlake.plans.trips_sql import TRIP_CTES

CHECK_NOT_NULL_SQL = "SELECT id AS travelstepid, name AS travelstepname FROM travelstep WHERE type IS NULL"

CHECK_PARENT_REQUIRED_SQL = """SELECT id AS travelstepid, type AS travelsteptype FROM travelstep
WHERE type IN ('Hotel', 'DuringStayService', 'City', 'BusRouteGroup') AND parentid IS NULL"""

CHECK_UNIQUE_SQL = "SELECT id, count(*) AS n FROM reservation WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"

CHECK_UNIQUE_COMBINATION_SQL = """SELECT tripid, travelstepid, count(*) AS n FROM tripdestination
GROUP BY tripid, travelstepid HAVING count(*) > 1"""

CHECK_ACCEPTED_VALUES_SQL = """SELECT type, count(*) AS n FROM triptype
WHERE type IS NOT NULL AND type NOT IN ('HotelTrip', 'SpaTrip', 'Cruise', 'Tour') GROUP BY type"""

CHECK_ACCEPTED_RANGE_SQL = with_ctes(STG_PASSENGER_CTE) + """SELECT passengerid, childageyears FROM stg_passenger
WHERE childageyears < 0 OR childageyears > 17"""

CHECK_RELATIONSHIPS_SQL = """SELECT c.id AS travelstepid, c.parentid FROM travelstep c
WHERE c.parentid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM travelstep p WHERE p.id = c.parentid)"""

CHECK_NOT_CONSTANT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, count(DISTINCT {c}) <> 1 AS passes FROM trip"
    for c in ("name", "primarydestinationid", "primarytype", "tripduration", "allowowncar", "requireowncar", "isarchived")
)

CHECK_AT_LEAST_ONE_SQL = with_ctes(*TRIP_CTES) + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count({c}) > 0 AS passes FROM dim_trip"
    for c in (
        "definingtype",
        "destinationid",
        "destinationtype",
        "destinationhotelid",
        "destinationcityid",
        "destinationcountryid",
        "destinationshipid",
    )
)

CHECK_EQUAL_ROWCOUNT_SQL = with_ctes(*TRIP_CTES) + """SELECT (SELECT count(*) FROM dim_trip) AS rows_a,
       (SELECT count(*) FROM stg_trip) AS rows_b,
       (SELECT count(*) FROM dim_trip) = (SELECT count(*) FROM stg_trip) AS passes"""

CHECK_EXPRESSION_SQL = with_ctes(*ALL_CTES) + """SELECT reservationid, finalstage, abandonproductsteptype
FROM fct_reservation_funnel
WHERE NOT ((finalstage = 'ProductSelection') = (abandonproductsteptype IS NOT NULL))"""
