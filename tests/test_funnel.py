from datetime import date, datetime

import pytest

from tourlake.plans.funnel import reservation_funnel
from tourlake.plans.trips import trip_product_steps
from tourlake.sources.seed import CutoffRules

PS = "ProductSelection"

# trip, status, view, index, departure -> finalstage, step type, total, progress
CASES = [
    (1, "Confirmed", PS, 0, "2024-05-01", "Confirmed", None, None, 1.0),
    (1, "Draft", PS, 0, "2024-05-01", PS, "departure", 7, 0.0),
    (1, "Draft", PS, 2, "2019-01-01", PS, "room", 7, 2 / 7 * 0.4),
    (1, "Draft", PS, 2, "2018-12-31", PS, "unknown", 7, 2 / 7 * 0.4),
    (2, "Draft", PS, 3, "2020-05-01", PS, "unknown", 7, 3 / 7 * 0.4),
    (3, "Draft", PS, 3, "2018-05-01", PS, "ship", 7, 3 / 7 * 0.4),
    (1, "Draft", PS, 7, "2018-05-01", "PassengerInfo", None, None, 0.4),
    (1, "Draft", PS, 8, "2024-05-01", PS, None, None, None),
    (4, "Draft", PS, 0, "2024-05-01", PS, None, None, None),
    (1, None, PS, 2, "2024-05-01", PS, None, None, None),
    (1, "Draft", "AdditionalServices", 7, "2024-05-01", "AdditionalServices", None, None, 0.75),
]


@pytest.fixture()
def funnel(spark):
    phases = []
    for trip in (1, 2, 3):
        for i, t in enumerate(["Ship", "Hotel", "Ship"]):
            phases.append((trip * 10 + i, trip, i, t))
    steps = trip_product_steps(
        spark.createDataFrame(phases, "tripphaseid bigint, tripid bigint, tripphaseindex int, tripphasetype string")
    )
    trips = spark.createDataFrame([(t, f"trip {t}") for t in (1, 2, 3, 4)], "tripid bigint, name string")
    rules = spark.createDataFrame(
        [(None, date(2019, 1, 1)), (2, date(2021, 1, 1)), (3, date(2018, 1, 1))], "tripid bigint, stable_since date"
    )
    created = datetime(2017, 6, 1, 12, 0)
    res = spark.createDataFrame(
        [
            (n, trip, status, view, idx, date.fromisoformat(dep), created, date(2017, 6, 1), None)
            for n, (trip, status, view, idx, dep, *_) in enumerate(CASES)
        ]
        + [(100, 1, "Draft", PS, 0, date(2024, 5, 1), created, date(2016, 12, 31), None),
           (101, 9, "Draft", PS, 0, date(2024, 5, 1), created, date(2017, 6, 1), None)],
        "reservationid bigint, tripid bigint, status string, firstundecidedreservationview string,"
        " firstundecidedstepindex int, departuredate date, createtime timestamp_ntz, createdate date, confirmationdate date",
    )
    return {r.reservationid: r for r in reservation_funnel(res, trips, steps, CutoffRules.from_rules(rules)).collect()}


def test_funnel_cases(funnel):
    for n, (_, _, _, _, _, stage, step, total, progress) in enumerate(CASES):
        row = funnel[n]
        assert row.finalstage == stage, n
        assert row.abandonproductsteptype == step, n
        assert row.totalproductsteps == total, n
        if progress is None:
            assert row.funnel_progress is None, n
        else:
            assert row.funnel_progress == pytest.approx(progress), n


def test_funnel_filters_and_flags(funnel):
    assert 100 not in funnel  # created before the first analysed date
    assert 101 not in funnel  # unknown trip
    confirmed = funnel[0]
    assert confirmed.is_confirmed and confirmed.reached_confirmation and confirmed.reached_passengerinfo
    no_step = funnel[7]
    assert no_step.reached_passengerinfo is None and no_step.is_confirmed is False
    assert funnel[10].reached_additionalservices and not funnel[10].reached_confirmation
    assert funnel[1].abandonproductstepindex == 0 and funnel[0].abandonproductstepindex is None


def test_second_wildcard_is_rejected(spark):
    from tourlake.sources.seed import InvalidRules

    rules = spark.createDataFrame([(None, date(2019, 1, 1)), (None, date(2020, 1, 1))], "tripid bigint, stable_since date")
    with pytest.raises(InvalidRules):
        CutoffRules.from_rules(rules)
