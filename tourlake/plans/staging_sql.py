"""Reference SQL (DuckDB) for the staging models, over the raw tables as views.

Each constant is a common-table-expression body; the reference queries of
later layers compose them. Used by the tests to check the Spark models.
"""

# Latest passing version of each booking; times as UTC instants, dates in the home zone.
STG_RESERVATION_CTE = """
stg_reservation AS (
    SELECT id AS reservationid, status, tripid, creatoruserid IS NULL AS fromwebshop, customerpersonid,
           departuredate,
           CAST(timezone('Europe/Helsinki', createtime AT TIME ZONE 'UTC') AS DATE) AS createdate,
           CAST(timezone('Europe/Helsinki', confirmationtime AT TIME ZONE 'UTC') AS DATE) AS confirmationdate,
           CAST(timezone('Europe/Helsinki', modifytime AT TIME ZONE 'UTC') AS DATE) AS modifydate,
           modifytime AS raw_modifytime,
           firstundecidedreservationview, firstundecidedstepindex
    FROM reservation
    WHERE departuredate IS NOT NULL AND tripid IS NOT NULL AND mainreservationid IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modifytime DESC NULLS LAST, extractedat DESC) = 1
)"""

# Latest version of each passenger by coalesce(modifytime, createtime), then extraction.
STG_PASSENGER_CTE = """
stg_passenger AS (
    SELECT id AS passengerid, reservationid, personid,
           CAST(date_trunc('month', timezone('Europe/Helsinki', createtime AT TIME ZONE 'UTC')) AS DATE) AS createyearmonth,
           coalesce(modifytime, createtime) AS modifytime, origincityid, returncityid, owncar AS hasowncar,
           CAST(floor(agemonths / 12) AS INTEGER) AS childageyears
    FROM passenger
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY coalesce(modifytime, createtime) DESC, extractedat DESC) = 1
)"""

# Minimised persons: JSON read only when the text is a valid object.
STG_PERSON_CTE = """
person_props AS (
    SELECT *,
           CASE WHEN json_valid(extraprops) AND json_type(extraprops) = 'OBJECT'
                THEN json_extract_string(extraprops, ['$.postNumber', '$.city', '$.clubOne', '$.gender']) END AS props
    FROM person
),
stg_person AS (
    SELECT id AS personid, coalesce(modifytime, createtime) AS modifytime,
           CAST(date_trunc('month', timezone('Europe/Helsinki', createtime AT TIME ZONE 'UTC')) AS DATE) AS createyearmonth,
           CAST(date_trunc('month', timezone('Europe/Helsinki', customeraccountcreated AT TIME ZONE 'UTC')) AS DATE)
               AS customeraccountcreateyearmonth,
           CASE WHEN dateofbirth >= TIMESTAMP '1920-01-01 00:00:00'
                THEN CAST(date_trunc('month', dateofbirth) AS DATE) END AS birthyearmonth,
           props[4] AS gender,
           substr(props[1], 1, 2) AS postnumber2,
           upper(substr(trim(props[2], ' '), 1, 1)) || lower(substr(trim(props[2], ' '), 2)) AS city,
           customeraccountcreated IS NOT NULL AS hascustomeraccount,
           bonus > 0 AS customeraccounthasbonus,
           coalesce(props[3], '') <> '' AS hasclubone
    FROM person_props
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY coalesce(modifytime, createtime) DESC, extractedat DESC) = 1
)"""

CATALOGUE_CTES = """
stg_trip AS (
    SELECT id AS tripid, name, primarydestinationid, primarytype, tripduration, allowowncar, requireowncar, isarchived
    FROM trip
),
stg_tripphase AS (
    SELECT id AS tripphaseid, tripid, "index" AS tripphaseindex, type AS tripphasetype,
           domesticbustophase, domesticbusfromphase, skipwhenowncar
    FROM tripphase
),
stg_travelstep AS (
    SELECT id AS travelstepid, name AS travelstepname, type AS travelsteptype, parentid, isarchived, sellhotelfromgds
    FROM travelstep
),
stg_tripdestination AS (SELECT tripid, travelstepid FROM tripdestination),
stg_triptype AS (SELECT tripid, type FROM triptype)"""

# Raw rows a load after the cut-off reads: modifytime at or after the mark of the first load.
INCREMENTAL_EXTRACT_RESERVATION_SQL = """
WITH first_load AS (
    SELECT * FROM reservation
    WHERE extractedat < TIMESTAMP '2024-01-01 00:00:00'
      AND departuredate IS NOT NULL AND tripid IS NOT NULL AND mainreservationid IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modifytime DESC NULLS LAST, extractedat DESC) = 1
),
mark AS (SELECT coalesce(max(modifytime), TIMESTAMP '1989-06-28 00:00:00') AS m FROM first_load)
SELECT id, status, tripid, creatoruserid, customerpersonid, mainreservationid, departuredate, createtime,
       confirmationtime, modifytime, firstundecidedreservationview, firstundecidedstepindex, extractedat
FROM reservation, mark
WHERE modifytime >= mark.m
"""

# Versions extracted after the cut-off that were older than the mark and newer than what was loaded.
MISSED_LATE_CHANGES_SQL = """
WITH passing AS (
    SELECT * FROM reservation
    WHERE departuredate IS NOT NULL AND tripid IS NOT NULL AND mainreservationid IS NULL
),
first_load AS (
    SELECT * FROM passing WHERE extractedat < TIMESTAMP '2024-01-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modifytime DESC NULLS LAST, extractedat DESC) = 1
),
mark AS (SELECT coalesce(max(modifytime), TIMESTAMP '1989-06-28 00:00:00') AS m FROM first_load),
second_load AS (
    SELECT * FROM passing, mark WHERE modifytime >= mark.m
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modifytime DESC, extractedat DESC) = 1
),
loaded AS (
    SELECT id, modifytime FROM first_load WHERE id NOT IN (SELECT id FROM second_load)
    UNION ALL
    SELECT id, modifytime FROM second_load
),
late AS (
    SELECT p.id, p.modifytime, min(p.extractedat) AS extractedat
    FROM passing p, mark
    WHERE p.extractedat >= TIMESTAMP '2024-01-01 00:00:00' AND (p.modifytime < mark.m OR p.modifytime IS NULL)
    GROUP BY p.id, p.modifytime
)
SELECT late.id AS reservationid, late.modifytime, late.extractedat, loaded.modifytime AS loaded_modifytime
FROM late LEFT JOIN loaded ON loaded.id = late.id
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.id = late.id)
   OR late.modifytime > loaded.modifytime
   OR (late.modifytime IS NOT NULL AND loaded.modifytime IS NULL)
"""


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause joining common-table-expression bodies."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


def _reservation_select(source: str) -> str:
    return f"""SELECT id AS reservationid, status, tripid, creatoruserid IS NULL AS fromwebshop, customerpersonid,
       departuredate,
       createtime AT TIME ZONE 'UTC' AS createtime,
       CAST(timezone('Europe/Helsinki', createtime AT TIME ZONE 'UTC') AS DATE) AS createdate,
       confirmationtime AT TIME ZONE 'UTC' AS confirmationtime,
       CAST(timezone('Europe/Helsinki', confirmationtime AT TIME ZONE 'UTC') AS DATE) AS confirmationdate,
       modifytime AT TIME ZONE 'UTC' AS modifytime,
       CAST(timezone('Europe/Helsinki', modifytime AT TIME ZONE 'UTC') AS DATE) AS modifydate,
       firstundecidedreservationview, firstundecidedstepindex
FROM {source}"""


_PASSING = """passing AS (
    SELECT * FROM reservation
    WHERE departuredate IS NOT NULL AND tripid IS NOT NULL AND mainreservationid IS NULL
)"""

FULL_REFRESH_STG_RESERVATION_SQL = f"""
WITH {_PASSING},
latest AS (
    SELECT * FROM passing
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modifytime DESC NULLS LAST, extractedat DESC) = 1
)
{_reservation_select('latest')}
"""

# Two loads: what had arrived before 2024-01-01, then everything changed at or after the first load's mark.
LOAD_STG_RESERVATION_SQL = f"""
WITH {_PASSING},
first_load AS (
    SELECT * FROM passing WHERE extractedat < TIMESTAMP '2024-01-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modifytime DESC NULLS LAST, extractedat DESC) = 1
),
mark AS (SELECT coalesce(max(modifytime), TIMESTAMP '1989-06-28 00:00:00') AS m FROM first_load),
second_load AS (
    SELECT passing.* FROM passing, mark WHERE modifytime >= mark.m
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modifytime DESC, extractedat DESC) = 1
),
loaded AS (
    SELECT * FROM first_load WHERE id NOT IN (SELECT id FROM second_load)
    UNION ALL
    SELECT * FROM second_load
)
{_reservation_select('loaded')}
"""

_PASSENGER_COLUMNS = """SELECT id AS passengerid, reservationid, personid,
       CAST(date_trunc('month', timezone('Europe/Helsinki', createtime AT TIME ZONE 'UTC')) AS DATE) AS createyearmonth,
       coalesce(modifytime, createtime) AS modifytime, origincityid, returncityid, owncar AS hasowncar,
       CAST(floor(agemonths / 12) AS INTEGER) AS childageyears"""

_LATEST_BY_CHANGE = "QUALIFY row_number() OVER (PARTITION BY id ORDER BY coalesce(modifytime, createtime) DESC, extractedat DESC) = 1"


def _two_loads(table: str) -> str:
    return f"""
first_load AS (
    SELECT * FROM {table} WHERE extractedat < TIMESTAMP '2024-01-01 00:00:00' {_LATEST_BY_CHANGE}
),
mark AS (
    SELECT coalesce(max(coalesce(modifytime, createtime)), TIMESTAMP '1989-06-28 00:00:00') AS m FROM first_load
),
second_load AS (
    SELECT {table}.* FROM {table}, mark WHERE coalesce(modifytime, createtime) >= mark.m {_LATEST_BY_CHANGE}
),
loaded AS (
    SELECT * FROM first_load WHERE id NOT IN (SELECT id FROM second_load)
    UNION ALL
    SELECT * FROM second_load
)"""


FULL_REFRESH_STG_PASSENGER_SQL = f"WITH latest AS (SELECT * FROM passenger {_LATEST_BY_CHANGE})\n{_PASSENGER_COLUMNS} FROM latest"
LOAD_STG_PASSENGER_SQL = f"WITH {_two_loads('passenger')}\n{_PASSENGER_COLUMNS} FROM loaded"

_PERSON_COLUMNS = """SELECT id AS personid, coalesce(modifytime, createtime) AS modifytime,
       CAST(date_trunc('month', timezone('Europe/Helsinki', createtime AT TIME ZONE 'UTC')) AS DATE) AS createyearmonth,
       CAST(date_trunc('month', timezone('Europe/Helsinki', customeraccountcreated AT TIME ZONE 'UTC')) AS DATE)
           AS customeraccountcreateyearmonth,
       CASE WHEN dateofbirth >= TIMESTAMP '1920-01-01 00:00:00' THEN CAST(date_trunc('month', dateofbirth) AS DATE) END
           AS birthyearmonth,
       props[4] AS gender, substr(props[1], 1, 2) AS postnumber2,
       upper(substr(trim(props[2], ' '), 1, 1)) || lower(substr(trim(props[2], ' '), 2)) AS city,
       customeraccountcreated IS NOT NULL AS hascustomeraccount, bonus > 0 AS customeraccounthasbonus,
       coalesce(props[3], '') <> '' AS hasclubone"""

_PROPS = """SELECT *, CASE WHEN json_valid(extraprops) AND json_type(extraprops) = 'OBJECT'
            THEN json_extract_string(extraprops, ['$.postNumber', '$.city', '$.clubOne', '$.gender']) END AS props
FROM {source}"""

FULL_REFRESH_STG_PERSON_SQL = (
    f"WITH latest AS (SELECT * FROM person {_LATEST_BY_CHANGE})\n{_PERSON_COLUMNS} FROM ({_PROPS.format(source='latest')})"
)
LOAD_STG_PERSON_SQL = f"WITH {_two_loads('person')}\n{_PERSON_COLUMNS} FROM ({_PROPS.format(source='loaded')})"
