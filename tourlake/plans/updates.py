"""The marts brought up to date from the rows that a load changed.

A mart notes the versions of the tables it was made from. The next update
takes the keys changed since those versions, works out their rows anew and
stores the ones that differ, so its cost follows the load and not the table.
A run that stops half-way is finished by the next one, which still finds the
older versions noted. If a table was built anew in between, all its rows count
as changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake.plans.funnel import FUNNEL_ORDER, reservation_funnel, trip_lookup
from tourlake.plans.passengers import passenger_group, reservation_passenger_bio
from tourlake.settings import DEFAULT, Settings
from tourlake.sources.seed import CutoffRules
from tourlake.sources.tables import DELETED, Buckets, RunStamp, SnapshotTable, Warehouse

FUNNEL, PARTIES, TRIPS, COUNTS = "fct_reservation_funnel", "dim_passengergroup", "funnel_trips", "report_counts"
RESERVATIONS, PASSENGERS, PERSONS = "stg_reservation", "stg_passenger", "stg_person"

#: What a booking is counted by. Every report needs only these columns and the trip dimension.
COUNTED_BY = (
    "departuredate",
    "tripid",
    "finalstage",
    "abandonproductsteptype",
    "pastdeparture",
    "groupcategory",
    "adultagecategory",
    "allagesknown",
)


def mart_buckets(s: Settings = DEFAULT) -> Buckets:
    """How the funnel and the party dimension are stored: joined by reservation, filtered by year."""
    return Buckets("reservationid", s.reservation_buckets, "departureyear")


def update_rows(
    table: SnapshotTable,
    fresh: DataFrame,
    key: str,
    stamp: RunStamp,
    among: DataFrame | None = None,
    sources: dict[str, int] | None = None,
    sort_by: list[str] | None = None,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Bring the stored rows of the keys in ``among`` (None: of all keys) to those in ``fresh``.

    Only rows that differ are stored, replaced or removed; the others keep
    their stamps, and without any difference no version is written. Returns
    one row per changed key with its row before and after, as ``old`` and
    ``new``. The first call stores ``fresh`` as the table.
    """
    stored = table.read()
    if stored is None:
        table.publish(stamp.apply(fresh), sort_by, buckets=buckets, sources=sources)
        return table.read().select(key, F.lit(None).cast(fresh.schema).alias("old"), F.struct(*fresh.columns).alias("new"))
    if among is not None:
        stored = stored.join(among, key, "left_semi")
    old = stored.select(key, F.struct(*fresh.columns).alias("old"))
    new = fresh.select(key, F.struct(*fresh.columns).alias("new"))
    compared = old.join(new, key, "full")
    changes = compared.where(~F.col("old").eqNullSafe(F.col("new"))).checkpoint(eager=True)
    if not changes.isEmpty():
        columns = [F.col(key) if c == key else F.col(f"new.{c}").alias(c) for c in fresh.columns]
        rows = changes.select(*columns, F.col("new").isNull().alias(DELETED))
        table.upsert(stamp.apply(rows), key, sort_by, sources=sources)
    return changes


def _newest(wh: Warehouse, *names: str) -> dict[str, int]:
    return {name: wh.table(name).versions()[-1] for name in names}


def _together(ids: list[DataFrame]) -> DataFrame:
    """Distinct reservation ids, computed once."""
    return reduce(DataFrame.union, ids).where("reservationid IS NOT NULL").distinct().checkpoint(eager=True)


def _of(rows: DataFrame, ids: DataFrame | None, column: str = "reservationid") -> DataFrame:
    return rows if ids is None else rows.join(ids, column, "left_semi")


def update_funnel(wh: Warehouse, trip: DataFrame, product_steps: DataFrame, rules: CutoffRules, stamp: RunStamp, s: Settings = DEFAULT) -> DataFrame:
    """Update the stored funnel fact for reservations that changed, or whose trip did; returns the changes.

    One row per changed reservation: what happened to it, and its stage and
    progress before and after.
    """
    # Trips are kept as the funnel sees them, so that a changed itinerary or cut-off updates their reservations.
    lookup = trip_lookup(trip, product_steps, rules).withColumn("steps", F.array_sort(F.map_entries("steps")))
    update_rows(wh.table(TRIPS), lookup, "tripid", stamp)

    table, sources = wh.table(FUNNEL), _newest(wh, RESERVATIONS, TRIPS)
    since, reservations = table.sources(), wh.read(RESERVATIONS)
    own, trips = (wh.table(name).changes(since.get(name)) for name in (RESERVATIONS, TRIPS))
    among = None
    if own is not None and trips is not None:
        ids = [own.select("reservationid")]
        if not trips.isEmpty():
            ids.append(reservations.join(trips.select("tripid"), "tripid", "left_semi").select("reservationid"))
        among = _together(ids)
    fresh = reservation_funnel(_of(reservations, among), trip, product_steps, rules, s)
    changes = update_rows(table, fresh, "reservationid", stamp, among, sources, sort_by=FUNNEL_ORDER, buckets=mart_buckets(s))
    kind = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated")
    return changes.select(
        "reservationid",
        kind.alias("change"),
        F.col("old.finalstage").alias("old_finalstage"),
        F.col("new.finalstage").alias("new_finalstage"),
        F.col("old.funnel_progress").alias("old_funnel_progress"),
        F.col("new.funnel_progress").alias("new_funnel_progress"),
    )


def update_parties(wh: Warehouse, stamp: RunStamp, s: Settings = DEFAULT) -> DataFrame:
    """Update the stored party dimension; returns the changed reservations with their rows before and after.

    A party changes with its reservation, with a passenger that joins, leaves
    or changes, and with the person behind a passenger.
    """
    table, sources = wh.table(PARTIES), _newest(wh, RESERVATIONS, PASSENGERS, PERSONS)
    since = table.sources()
    reservations, passengers, persons = (wh.read(name) for name in sources)
    own, moved, changed = (wh.table(name).changes(since.get(name)) for name in sources)
    among = None
    if own is not None and moved is not None and changed is not None:
        left = wh.read(PASSENGERS, since[PASSENGERS]).join(moved.select("passengerid"), "passengerid", "left_semi")
        linked = passengers.join(changed.select("personid"), "personid", "left_semi")
        among = _together([rows.select("reservationid") for rows in (own, moved, left, linked)])
        passengers = _of(passengers, among)
        persons = _of(persons, passengers.select("personid"), "personid")
    fresh = passenger_group(reservation_passenger_bio(_of(reservations, among), passengers, persons, s), s)
    return update_rows(table, fresh, "reservationid", stamp, among, sources, sort_by=["reservationid"], buckets=mart_buckets(s))


def booking_counts(funnel: DataFrame, parties: DataFrame) -> DataFrame:
    """Number of reservations for every combination of ``COUNTED_BY`` that occurs.

    ``pastdeparture`` tells whether a reservation got past the first step.
    Party columns are NULL for reservations without a party.
    """
    party = parties.select("reservationid", "groupcategory", "adultagecategory", "allagesknown")
    past = F.coalesce(F.col("funnel_progress") > 0, F.lit(False)).alias("pastdeparture")
    rows = funnel.select("reservationid", *COUNTED_BY[:4], past).join(party, "reservationid", "left")
    return rows.groupBy(*COUNTED_BY).agg(F.count(F.lit(1)).alias("reservations"))


def update_counts(wh: Warehouse, stamp: RunStamp) -> DataFrame:
    """Update the stored counts by what changed in the funnel and the party dimension, and return them.

    The counts of changed reservations as they were are taken off and those
    as they are now added. Combinations that nothing is left of are removed.
    """
    table, sources = wh.table(COUNTS), _newest(wh, FUNNEL, PARTIES)
    since = table.sources()
    changed = [wh.table(name).changes(since.get(name)) for name in sources]
    # The whole combination as text, as one key column in which NULLs are equal.
    key = F.to_json(F.struct(*COUNTED_BY)).alias("combination")
    if not table.exists() or any(rows is None for rows in changed):
        counts = booking_counts(*(wh.read(name) for name in sources))
        table.publish(stamp.apply(counts.select(key, "*")), sort_by=["departuredate"], sources=sources)
    else:
        ids = _together([rows.select("reservationid") for rows in changed])
        before, after = (booking_counts(*(_of(wh.read(n, v), ids) for n, v in at.items())) for at in (since, sources))
        difference = after.unionByName(before.withColumn("reservations", -F.col("reservations"))).groupBy(*COUNTED_BY)
        moved = difference.agg(F.sum("reservations").alias("_more")).where("_more != 0").select(key, "*")
        held = table.read().select("combination", "reservations")
        total = F.coalesce("reservations", F.lit(0)) + F.col("_more")
        rows = moved.join(held, "combination", "left").withColumn("reservations", total).drop("_more").checkpoint(eager=True)
        if not rows.isEmpty():
            table.upsert(stamp.apply(rows).withColumn(DELETED, F.col("reservations") == 0), "combination", sort_by=["departuredate"], sources=sources)
    return table.read().select(*COUNTED_BY, "reservations")
