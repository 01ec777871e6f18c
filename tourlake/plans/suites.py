"""The declared data checks of each layer: staging, intermediate and mart.

Each suite is a list of ``Check`` declarations evaluated by
``operators.checks.run_suite`` over the built tables, keyed by model name.
"""

from __future__ import annotations

from tourlake.operators.checks import Check
from tourlake.settings import (
    ADULT_AGE_CATEGORIES,
    AGE_SOURCES,
    GENDERS,
    OTHER_PARTY,
    PARTY_CATEGORIES,
    PRODUCT_STEP_TYPES,
    RESERVATION_VIEWS,
    TRAVEL_STEP_TYPES,
    TRIP_TYPES,
)

EARLIEST_DATE = "DATE'2015-01-01'"
EARLIEST_TIME = "TIMESTAMP_NTZ'2015-01-01 00:00:00'"


def _key(model: str, column: str, parent: tuple[str, str] | None = None) -> list[Check]:
    checks = [Check(model, "unique", column), Check(model, "not_null", column)]
    if parent:
        checks.append(Check(model, "relationships", column, other=parent[0], other_column=parent[1]))
    return checks


def _varying(model: str, column: str) -> list[Check]:
    """Never NULL and not a single value throughout."""
    return [Check(model, "not_null", column), Check(model, "not_constant", column)]


def _fk(model: str, column: str, parent: str, field: str, required: bool = True, varying: bool = True) -> list[Check]:
    checks = []
    if required:
        checks.append(Check(model, "not_null", column))
    if varying:
        checks.append(Check(model, "not_constant", column))
    checks.append(Check(model, "relationships", column, other=parent, other_column=field))
    return checks


def _in(model: str, column: str, values, where=None) -> Check:
    return Check(model, "accepted_values", column, values=tuple(values), where=where)


def _range(model: str, column: str, lo=None, hi=None, where=None, name=None) -> Check:
    return Check(model, "accepted_range", column, min_value=lo, max_value=hi, where=where, name=name)


def _expr(model: str, name: str, expression: str, where=None) -> Check:
    return Check(model, "expression", expression=expression, where=where, name=name)


_IN_CITY = "travelsteptype in ('Hotel', 'DuringStayService', 'City')"
_IN_COUNTRY = "travelsteptype in ('Hotel', 'DuringStayService', 'City', 'Country', 'BusRouteGroup')"
_NEEDS_PARENT = "travelsteptype in ('Hotel', 'DuringStayService', 'City', 'BusRouteGroup')"


def staging_checks() -> list[Check]:
    c: list[Check] = []
    c += _key("stg_trip", "tripid")
    c += [Check("stg_trip", "relationships", "primarydestinationid", other="stg_travelstep", other_column="travelstepid")]

    c += _key("stg_travelstep", "travelstepid")
    c += [Check("stg_travelstep", "not_null", "travelsteptype"), _in("stg_travelstep", "travelsteptype", TRAVEL_STEP_TYPES)]
    c += [
        Check("stg_travelstep", "relationships", "parentid", other="stg_travelstep", other_column="travelstepid"),
        Check("stg_travelstep", "not_null", "parentid", where=_NEEDS_PARENT),
    ]

    c += _fk("stg_tripdestination", "tripid", "stg_trip", "tripid")
    c += _fk("stg_tripdestination", "travelstepid", "stg_travelstep", "travelstepid")
    c += [Check("stg_tripdestination", "unique_combination", columns=("tripid", "travelstepid"))]

    c += _fk("stg_triptype", "tripid", "stg_trip", "tripid")
    c += [Check("stg_triptype", "not_null", "type"), _in("stg_triptype", "type", TRIP_TYPES)]
    c += [Check("stg_triptype", "unique_combination", columns=("tripid", "type"))]

    c += _key("stg_person", "personid")
    c += _varying("stg_person", "createyearmonth")
    c += [
        Check("stg_person", "not_constant", "customeraccountcreateyearmonth"),
        _range("stg_person", "customeraccountcreateyearmonth", lo="createyearmonth", where="customeraccountcreateyearmonth is not null"),
        Check("stg_person", "not_constant", "gender"),
        _in("stg_person", "gender", GENDERS),
    ]
    for col in ("hascustomeraccount", "customeraccounthasbonus", "hasclubone"):
        c += _varying("stg_person", col)

    c += _key("stg_reservation", "reservationid")
    c += _fk("stg_reservation", "tripid", "stg_trip", "tripid")
    c += _varying("stg_reservation", "fromwebshop")
    for col, lo in (("departuredate", EARLIEST_DATE), ("createtime", EARLIEST_TIME), ("createdate", EARLIEST_DATE)):
        c += _varying("stg_reservation", col) + [_range("stg_reservation", col, lo=lo)]
    c += [Check("stg_reservation", "at_least_one", "customerpersonid")]
    c += _fk("stg_reservation", "customerpersonid", "stg_person", "personid", required=False)
    c += _varying("stg_reservation", "firstundecidedreservationview")
    c += [_in("stg_reservation", "firstundecidedreservationview", RESERVATION_VIEWS)]
    c += _varying("stg_reservation", "firstundecidedstepindex") + [_range("stg_reservation", "firstundecidedstepindex", lo=0)]

    c += _key("stg_passenger", "passengerid")
    c += [Check("stg_passenger", "at_least_one", "personid")]
    c += _fk("stg_passenger", "personid", "stg_person", "personid", required=False)
    c += _varying("stg_passenger", "reservationid")
    c += _varying("stg_passenger", "createyearmonth") + [_range("stg_passenger", "createyearmonth", lo=EARLIEST_DATE)]
    for col in ("origincityid", "returncityid"):
        c += _fk("stg_passenger", col, "stg_travelstep", "travelstepid", required=False)
    c += _varying("stg_passenger", "hasowncar")
    c += [
        Check("stg_passenger", "not_constant", "childageyears"),
        _range("stg_passenger", "childageyears", lo=0, hi=17, where="childageyears is not null"),
    ]
    return c


def intermediate_checks() -> list[Check]:
    c: list[Check] = []
    m = "int_tripproductstep"
    c += [Check(m, "not_null", "tripid"), Check(m, "relationships", "tripid", other="stg_trip", other_column="tripid")]
    c += [Check(m, "not_null", "productstepindex"), Check(m, "not_null", "productsteptype")]
    c += [_in(m, "productsteptype", PRODUCT_STEP_TYPES), Check(m, "not_null", "numproductsteps")]
    c += [Check(m, "relationships", "tripphaseid", other="stg_tripphase", other_column="tripphaseid")]

    m = "int_travelstephierarchy"
    c += [Check(m, "not_null", "travelstepid"), Check(m, "relationships", "travelstepid", other="stg_travelstep", other_column="travelstepid")]
    c += [Check(m, "not_null", "travelstepname"), Check(m, "not_null", "travelsteptype"), _in(m, "travelsteptype", TRAVEL_STEP_TYPES)]
    c += [
        _expr(m, "isgdshotel_set_for_hotels", "isgdshotel IN (true, false)", where="travelsteptype = 'Hotel'"),
        _expr(m, "isgdshotel_null_otherwise", "isgdshotel IS NULL", where="travelsteptype != 'Hotel'"),
    ]
    for col, where in (("cityid", _IN_CITY), ("countryid", _IN_COUNTRY)):
        c += [Check(m, "relationships", col, other="stg_travelstep", other_column="travelstepid"), Check(m, "not_null", col, where=where)]
    c += [Check(m, "not_null", "cityname", where=_IN_CITY), Check(m, "not_null", "countryname", where=_IN_COUNTRY)]

    for m in ("int_triptypepriority", "int_tripdestinationpriority", "int_tripphasecounts"):
        c += [Check(m, "not_null", "tripid"), Check(m, "unique", "tripid")]
        c += [Check(m, "relationships", "tripid", other="stg_trip", other_column="tripid")]
        c += [Check(m, "equal_rowcount", other="stg_trip", name="equal_rowcount(stg_trip)")]
    c += [_in("int_triptypepriority", "definingtype", TRIP_TYPES + ("Cruise-HotelTrip",))]
    c += [Check("int_tripdestinationpriority", "relationships", "definingdestinationid", other="stg_travelstep", other_column="travelstepid")]
    m = "int_tripphasecounts"
    for col in ("tripnumshipphases", "tripnumhotelphases", "tripnumbusphases", "tripnumduringstayservicephases"):
        c += [Check(m, "not_null", col), _range(m, col, lo=0)]
    # The booking steps are numbered for one flight out and one back.
    c += _varying(m, "tripnumflightphases") + [_range(m, "tripnumflightphases", lo=0, hi=2)]
    c += [
        _expr(
            m,
            "phase_types_add_up",
            "tripnumshipphases + tripnumhotelphases + tripnumflightphases + tripnumbusphases"
            " + tripnumduringstayservicephases = tripnumphases",
        )
    ]

    m = "int_reservationpassengerbio"
    c += [Check(m, "not_null", "passengerid"), Check(m, "unique", "passengerid")]
    c += [Check(m, "relationships", "passengerid", other="stg_passenger", other_column="passengerid")]
    c += [Check(m, "not_null", "reservationid"), Check(m, "relationships", "reservationid", other="stg_reservation", other_column="reservationid")]
    c += [Check(m, "relationships", "personid", other="stg_person", other_column="personid")]
    c += [Check(m, "not_null", "departureyear"), _range(m, "departureyear", lo=2015)]
    c += [Check(m, "not_null", "departureyearmonth"), _range(m, "departureyearmonth", lo=EARLIEST_DATE)]
    c += [_in(m, "gender", GENDERS)]
    c += [Check(m, "at_least_one", "ageyears"), Check(m, "not_constant", "ageyears"), _range(m, "ageyears", lo=0, hi=110)]
    c += [Check(m, "not_constant", "agesource"), _in(m, "agesource", AGE_SOURCES)]
    for col in ("exactageknown", "isadult", "ischild"):
        c += _varying(m, col)
    c += [
        _expr(m, "every_age_names_its_source", "isnull(ageyears) = isnull(agesource)"),
        _expr(m, "known_age_is_flagged", "exactageknown <=> isnotnull(ageyears)"),
        _expr(m, "adult_unless_known_to_be_under_18", "isadult <=> (coalesce(ageyears, 18) >= 18)"),
        _expr(m, "child_only_by_known_age", "ischild <=> (ageyears < 18)"),
    ]
    return c


def mart_checks() -> list[Check]:
    c: list[Check] = []
    m = "dim_trip"
    c += [Check(m, "not_null", "tripid"), Check(m, "unique", "tripid"), Check(m, "relationships", "tripid", other="stg_trip", other_column="tripid")]
    c += [Check(m, "not_null", "tripname"), _in(m, "tripisarchived", (True, False)), Check(m, "at_least_one", "definingtype")]
    for col in ("iscruise", "ishoteltrip", "isspatrip", "istour"):
        c += _varying(m, col) + [_in(m, col, (True, False))]
    c += _varying(m, "tripnumphases") + [_range(m, "tripnumphases", lo=0)]
    for col in ("destinationid", "destinationhotelid", "destinationcityid", "destinationcountryid", "destinationshipid"):
        c += [Check(m, "at_least_one", col)]
        c += _fk(m, col, "stg_travelstep", "travelstepid", required=False)
    c += [Check(m, "at_least_one", "destinationtype"), Check(m, "not_constant", "destinationtype")]
    c += [Check(m, "equal_rowcount", other="stg_trip", name="equal_rowcount(stg_trip)")]

    m = "fct_reservation_funnel"
    c += _key(m, "reservationid", ("stg_reservation", "reservationid"))
    c += [Check(m, "not_null", "tripid"), Check(m, "relationships", "tripid", other="dim_trip", other_column="tripid")]
    c += [
        Check(m, "not_null", "abandonproductsteptype", where="finalstage = 'ProductSelection'"),
        _expr(
            m,
            "product_step_only_where_selection_stopped",
            "coalesce(abandonproductsteptype, string(abandonproductstepindex), string(totalproductsteps)) is null",
            where="not (finalstage <=> 'ProductSelection')",
        ),
        _expr(m, "confirmed_means_full_progress", "is_confirmed <=> (funnel_progress = 1.0)", where="is_confirmed"),
    ]

    m = "dim_passengergroup"
    c += _key(m, "reservationid", ("stg_reservation", "reservationid"))
    c += _varying(m, "departureyear") + _varying(m, "departureyearmonth")
    c += _varying(m, "numpassengers") + [_range(m, "numpassengers", lo=1)]
    for col in ("numadults", "numchildren", "numexactagepassengers"):
        c += _varying(m, col) + [_range(m, col, lo=0, hi="numpassengers")]
    c += _varying(m, "allagesknown") + [_in(m, "allagesknown", (True, False))]
    c += _varying(m, "groupcategory") + [_in(m, "groupcategory", PARTY_CATEGORIES + (OTHER_PARTY,))]
    c += [
        Check(m, "not_constant", "adultagecategory"),
        _in(m, "adultagecategory", ADULT_AGE_CATEGORIES),
        Check(m, "not_null", "adultagecategory", where="allagesknown = true and numadults > 0"),
    ]
    c += [
        _range(m, "minadultage", lo=0, hi="avgadultage", where="minadultage is not null"),
        _range(m, "maxadultage", lo="avgadultage", hi=120, where="maxadultage is not null"),
        _range(m, "minchildage", lo=0, hi="avgchildage", where="minchildage is not null"),
        _range(m, "maxchildage", lo="avgchildage", hi=17, where="maxchildage is not null"),
    ]
    c += [
        _expr(m, "adults_and_children_add_up", "numadults + numchildren = numpassengers"),
        _expr(
            m,
            "every_known_age_in_one_band",
            "numexactagepassengers = numsmallchildren + numschoolchildren + numyoungadults + nummiddleagedadults + numpensioners",
        ),
    ]
    return c


SUITES = {"staging": staging_checks, "intermediate": intermediate_checks, "mart": mart_checks}
