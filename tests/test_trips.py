from tourlake.plans.trips import (
    travelstep_hierarchy,
    trip_destination_priority,
    trip_phase_counts,
    trip_product_steps,
    trip_type_priority,
)


def _steps(spark, rows):
    return spark.createDataFrame(
        rows, "travelstepid bigint, travelstepname string, travelsteptype string, parentid bigint, isarchived boolean, sellhotelfromgds boolean"
    )


def test_hierarchy_land_nodes(spark):
    df = _steps(
        spark,
        [
            (1, "Finland", "Country", None, False, None),
            (2, "Oulu", "City", 1, False, None),
            (3, "Lapland buses", "BusRouteGroup", 1, False, None),
            (4, "Hotel North", "Hotel", 2, False, True),
            (5, "Spa visit", "DuringStayService", 2, False, True),
        ],
    )
    got = {r.travelstepid: r for r in travelstep_hierarchy(df).collect()}
    for i in (1, 2, 3, 4, 5):
        assert (got[i].countryid, got[i].countryname) == (1, "Finland")
    for i in (2, 4, 5):
        assert (got[i].cityid, got[i].cityname) == (2, "Oulu")
    assert got[3].cityid is None and got[1].cityid is None
    assert got[4].isgdshotel is True and got[5].isgdshotel is None


def test_hierarchy_carriers_and_dangling_parents(spark):
    df = _steps(
        spark,
        [
            (10, "Flight 1", "Flight", 99, False, None),
            (11, "Ship 1", "Ship", None, False, None),
            (12, "Hotel lost", "Hotel", 98, False, False),
            (13, None, None, None, None, None),
        ],
    )
    got = {r.travelstepid: r for r in travelstep_hierarchy(df).collect()}
    assert len(got) == 4
    for i in (10, 11, 13):
        assert (got[i].cityid, got[i].cityname, got[i].countryid, got[i].countryname) == (None, None, None, None)
    assert (got[12].cityid, got[12].cityname, got[12].countryid) == (98, None, None)


def _trip(spark, rows):
    return spark.createDataFrame(rows, "tripid bigint, name string, primarydestinationid bigint, primarytype string")


def test_trip_type_priority(spark):
    trips = _trip(spark, [(1, "a", None, "Cruise"), (2, "b", None, None), (3, "c", None, None), (4, "d", None, None), (5, "e", None, "X")])
    types = spark.createDataFrame(
        [(1, "Tour"), (2, "HotelTrip"), (2, "SpaTrip"), (3, "HotelTrip"), (3, "Cruise"), (3, "Cruise"), (9, "Tour")],
        "tripid bigint, type string",
    )
    got = {r.tripid: r for r in trip_type_priority(trips, types).collect()}
    assert got[1].definingtype == "Cruise" and got[1].istour and not got[1].iscruise
    assert got[2].definingtype == "SpaTrip"
    assert got[3].definingtype == "Cruise-Cruise-HotelTrip"
    assert got[4].definingtype is None and not any([got[4].iscruise, got[4].ishoteltrip, got[4].isspatrip, got[4].istour])
    assert got[5].definingtype == "X"
    assert 9 not in got


def test_trip_destination_priority(spark):
    trips = _trip(spark, [(1, "a", 20, None), (2, "b", None, None), (3, "c", None, None), (4, "d", None, None), (5, "e", None, None), (6, "f", None, None)])
    steps = spark.createDataFrame(
        [(10, "Country"), (20, "City"), (21, "City"), (30, "Hotel"), (31, "Hotel"), (40, None)],
        "travelstepid bigint, travelsteptype string",
    )
    dest = spark.createDataFrame(
        [(1, 30), (2, 30), (2, 20), (3, 20), (3, 21), (3, 10), (5, 30), (5, 31), (6, 20), (6, 20), (6, 99)],
        "tripid bigint, travelstepid bigint",
    )
    got = {r.tripid: r.definingdestinationid for r in trip_destination_priority(trips, dest, steps).collect()}
    assert got == {1: 20, 2: 30, 3: 10, 4: None, 5: None, 6: None}


def test_trip_phase_counts(spark):
    trips = spark.createDataFrame([(1,), (2,)], "tripid bigint")
    phases = spark.createDataFrame(
        [(1, 1, "Ship"), (2, 1, "Hotel"), (3, 1, "Ship"), (4, 1, "Bus"), (5, 1, "Odd"), (6, 1, None), (7, 9, "Ship")],
        "tripphaseid bigint, tripid bigint, tripphasetype string",
    )
    got = {r.tripid: r for r in trip_phase_counts(trips, phases).collect()}
    assert (got[1].tripnumshipphases, got[1].tripnumhotelphases, got[1].tripnumbusphases, got[1].tripnumphases) == (2, 1, 1, 5)
    assert got[2].tripnumphases == 0 and got[2].tripnumshipphases == 0
    assert set(got) == {1, 2}


def _phases(spark, trips):
    rows = []
    for tripid, types in trips.items():
        for i, t in enumerate(types):
            rows.append((tripid * 10 + i, tripid, i, t))
    return spark.createDataFrame(rows, "tripphaseid bigint, tripid bigint, tripphaseindex int, tripphasetype string")


def test_product_steps_expand_itineraries(spark):
    phases = _phases(spark, {1: ["Ship", "Hotel", "Ship"], 2: ["Flight", "Hotel", "Flight"], 3: ["Bus"]})
    rows = trip_product_steps(phases).orderBy("tripid", "productstepindex", "productsteptype").collect()
    by_trip = {}
    for r in rows:
        by_trip.setdefault(r.tripid, []).append((r.productsteptype, r.tripphaseindex, r.productstepindex, r.numproductsteps))
    assert [(t, i) for t, i, _, _ in by_trip[1]] == [
        ("departure", None), ("hotel", 1), ("room", 1), ("ship", 0), ("cabin", 0), ("ship", 2), ("cabin", 2)
    ]
    assert {n for *_, n in by_trip[1]} == {7}
    assert [(t, i) for t, i, _, _ in by_trip[2]] == [("departure", None), ("flight", 2), ("hotel", 1), ("room", 1)]
    assert by_trip[3] == [("departure", None, 0, 1)]


def test_product_steps_ties_share_a_number(spark):
    phases = spark.createDataFrame(
        [(1, 1, 0, "Hotel"), (2, 1, 0, "Hotel")], "tripphaseid bigint, tripid bigint, tripphaseindex int, tripphasetype string"
    )
    got = sorted((r.productsteptype, r.productstepindex, r.numproductsteps) for r in trip_product_steps(phases).collect())
    assert got == [("departure", 0, 4), ("hotel", 1, 4), ("hotel", 1, 4), ("room", 3, 4), ("room", 3, 4)]
