"""Funnel and customer-segment reports.

Each report returns the table behind one chart:
conversion per departure year, where abandoned reservations stopped, the
step shares per trip structure, and how party segments and destinations
changed between two departure years. Inputs are the funnel fact, the party
dimension and the trip dimension. In place of the fact, most reports also take
counts of its rows, with their number in ``reservations``. Every report filters by departure date
first, and every aggregate is a grouped count or sum that Spark combines on
the map side, so a few small rows cross the shuffle per task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourlake.functions import fallback_label, ratio_pct
from tourlake.operators.relational import number_of, top_k_with_others, year_counts
from tourlake.settings import DEFAULT, OTHER_PARTY, PARTY_CATEGORIES, PRODUCT_STEP_TYPES, RESERVATION_VIEWS, Settings
from tourlake.sources.seed import CutoffRules



def _confirmed() -> Column:
    return F.col("finalstage") == F.lit("Confirmed")

PROGRESSED = "Progressed"


def _in_period(df: DataFrame, s: Settings, years: bool) -> DataFrame:
    cond = F.col("departuredate").between(F.lit(s.report_start), F.lit(s.report_end))
    if years:
        cond = cond & F.col("departureyear").isin(*s.compared_years)
    return df.where(cond)


def _drop_stamps(df: DataFrame) -> DataFrame:
    return df.drop("loaded_at", "run_id")


def conversion_by_year(funnel: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Started and confirmed reservations and the confirmed percentage per departure year."""
    counts = _in_period(funnel, s, years=False).groupBy("departureyear").agg(
        number_of(funnel).alias("total_reservations"), number_of(funnel, _confirmed()).alias("confirmed")
    )
    return counts.withColumn(
        "confirmed_pct", F.coalesce(ratio_pct("confirmed", "total_reservations"), F.lit(0.0))
    )


def abandonment_by_stage(funnel: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Unconfirmed reservations of the compared years by the stage where they stopped."""
    kept = _in_period(funnel, s, years=True).where(F.col("finalstage").isNotNull() & ~_confirmed())
    return kept.groupBy("departureyear", "finalstage").agg(number_of(funnel).alias("count"))


def _shares_per_year(counts: DataFrame, label: str, domain, order_col: str, extra: tuple = ()) -> DataFrame:
    """One aggregate per year: the total and one conditional sum per label, then one row per label.

    ``extra`` adds (label, condition) pairs summed the same way. The input
    is read once: no join back to it is needed to zero-fill.
    """
    total = F.sum("count")
    parts = [(v, F.col(label) == F.lit(v)) for v in domain] + list(extra)
    per_year = counts.groupBy("departureyear").agg(
        total.cast(T.LongType()).alias("_total"),
        *[F.coalesce(F.sum(F.when(cond, F.col("count"))), F.lit(0)).alias(f"_c{i}") for i, (_, cond) in enumerate(parts)],
    )
    cells = F.array(
        *[F.struct(F.lit(v).alias("v"), F.lit(i + 1).alias("o"), F.col(f"_c{i}").alias("c")) for i, (v, _) in enumerate(parts)]
    )
    return per_year.select("departureyear", "_total", F.explode(cells).alias("_cell")).select(
        "departureyear",
        F.col("_cell.v").alias(label),
        F.col("_cell.o").cast(T.IntegerType()).alias(order_col),
        (F.col("_cell.c").cast(T.DoubleType()) / F.col("_total") * F.lit(100.0)).alias("share_pct"),
        F.col("_total").alias("year_total"),
        F.col("_cell.c").alias("_count"),
    )


def abandonment_stage_share(by_stage: DataFrame) -> DataFrame:
    """Each year's abandonments as a share per stage, five stages in order, zero-filled.

    The denominator is the year's total over all stage texts, so shares can
    sum to under 100 when unlisted texts occur.
    """
    return _shares_per_year(by_stage, "finalstage", RESERVATION_VIEWS, "stage_order").drop("year_total", "_count")


def abandonment_by_step(funnel: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """All reservations of the compared years by abandoned step, NULL included."""
    kept = _in_period(funnel, s, years=True)
    return kept.groupBy("departureyear", "abandonproductsteptype").agg(number_of(funnel).alias("count"))


def step_share(by_step: DataFrame) -> DataFrame:
    """Shape step counts into shares of each year's total.

    One row per step type in report order, zero-filled, plus a
    ``Progressed`` row holding the NULL step's share when any year has NULL
    steps. The total includes every row, ``unknown`` too, which gets no row
    of its own.
    """
    null_rows = (PROGRESSED, F.col("abandonproductsteptype").isNull())
    shares = _shares_per_year(by_step, "abandonproductsteptype", PRODUCT_STEP_TYPES, "step_order", (null_rows,))
    is_progressed = F.col("abandonproductsteptype") == F.lit(PROGRESSED)
    # Seven rows per report year: one global flag over them decides the Progressed row.
    flagged = shares.withColumn("_any", F.max(F.when(is_progressed, F.col("_count"))).over(Window.partitionBy()))
    kept = flagged.where(~is_progressed | (F.col("_any") > 0))
    return kept.select(
        "departureyear",
        F.col("abandonproductsteptype").alias("step"),
        "step_order",
        "share_pct",
        "year_total",
    )


def abandonment_step_share(by_step: DataFrame) -> DataFrame:
    """Per compared year, the share abandoned at each product step, and the share that progressed."""
    return step_share(by_step)


def abandonment_by_structure(funnel: DataFrame, trips: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Abandoned-step counts of the compared years split by the trip's phase structure.

    Counts are first taken per trip, year and step, so a trip with a large
    share of the bookings is reduced on the map side before it meets the
    trip dimension, then summed by structure.
    """
    structure = trips.select("tripid", "tripnumhotelphases", "tripnumshipphases", "tripnumflightphases", "tripnumphases")
    per_trip = (
        _in_period(funnel, s, years=True)
        .groupBy("tripid", "departureyear", "abandonproductsteptype")
        .agg(number_of(funnel).alias("n"))
    )
    joined = per_trip.join(structure, "tripid", "inner")
    return joined.groupBy(
        "departureyear",
        "abandonproductsteptype",
        "tripnumhotelphases",
        "tripnumshipphases",
        "tripnumflightphases",
        "tripnumphases",
    ).agg(F.sum("n").cast(T.LongType()).alias("count"))


def cohort_step_share(by_structure: DataFrame, condition: Column) -> DataFrame:
    """Step shares for the trips of one structure cohort."""
    summed = (
        by_structure.where(condition)
        .groupBy("departureyear", "abandonproductsteptype")
        .agg(F.sum("count").cast(T.LongType()).alias("count"))
    )
    return step_share(summed)


def cohort_ship_hotel_ship(by_structure: DataFrame) -> DataFrame:
    """Trips with one hotel phase and two ship phases (other phases allowed)."""
    return cohort_step_share(by_structure, (F.col("tripnumhotelphases") == 1) & (F.col("tripnumshipphases") == 2))


def cohort_ship_only(by_structure: DataFrame) -> DataFrame:
    """Trips whose phases are all ship phases; trips without phases qualify."""
    return cohort_step_share(by_structure, F.col("tripnumshipphases") == F.col("tripnumphases"))


def cohort_with_flights(by_structure: DataFrame) -> DataFrame:
    """Trips with at least one flight phase."""
    return cohort_step_share(by_structure, F.col("tripnumflightphases") > 0)


def segment_base(funnel: DataFrame, groups: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Reservations of the compared years that got past the departure step, with their party.

    Both inputs are filtered to the compared years before the join. A
    party's departure year is that of its reservation, so the join needs no
    more than the reservation, by which both tables are stored.
    """
    f = _drop_stamps(_in_period(funnel, s, years=True)).where(F.col("funnel_progress") > 0)
    g = _drop_stamps(groups).where(F.col("departureyear").isin(*s.compared_years)).drop("departureyear")
    rest_f = [c for c in f.columns if c not in ("reservationid", "departureyear")]
    rest_g = [c for c in g.columns if c != "reservationid"]
    return f.join(g, "reservationid", "inner").select("reservationid", "departureyear", *rest_f, *rest_g)


def counted_segments(counts: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """``segment_base`` for counts of bookings: those of reservations that it would keep."""
    return _in_period(counts, s, years=True).where(F.col("pastdeparture") & F.col("groupcategory").isNotNull())


def _year_measures(base: DataFrame, s: Settings, with_ages: bool) -> list[Column]:
    extra = {"confirmed": _confirmed()}
    if with_ages:
        extra = {"ages": F.col("allagesknown"), "confirmed": _confirmed()}
    return year_counts(base, "departureyear", s.compared_years, extra)


def segment_by_group(base: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Started and confirmed reservations per compared year for each party category."""
    return base.groupBy("groupcategory").agg(*_year_measures(base, s, with_ages=False))


def segment_by_group_age(base: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """As ``segment_by_group``, also by adult age category, for parties with every age known."""
    return base.where(F.col("allagesknown")).groupBy("groupcategory", "adultagecategory").agg(*_year_measures(base, s, with_ages=False))


def segment_by_destination(base: DataFrame, trips: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Counts per compared year by trip type, destination label, structure and segment.

    The destination label is the city, else the prefix and the country,
    else the prefix and the trip type. The base rows are first counted per
    trip and segment, so a trip holding a large share of the bookings is
    reduced on the map side before the join to the trip dimension; the
    counts are then summed by label. Trips without a name are left out.
    """
    t = trips.where(F.col("tripname").isNotNull()).select(
        "tripid",
        "definingtype",
        "destinationcityname",
        "destinationcountryname",
        "tripnumhotelphases",
        "tripnumshipphases",
        "tripnumflightphases",
    )
    per_trip = (
        base.where(F.col("groupcategory") != F.lit(OTHER_PARTY))
        .groupBy("tripid", "groupcategory", "adultagecategory")
        .agg(*_year_measures(base, s, with_ages=True))
    )
    measures = [c for c in per_trip.columns if c not in ("tripid", "groupcategory", "adultagecategory")]
    joined = per_trip.join(t, "tripid", "inner").withColumn(
        "destination",
        fallback_label("destinationcityname", s.others_prefix, "destinationcountryname", "definingtype"),
    )
    kept = joined.where(F.col("definingtype").isNotNull() & F.col("destination").isNotNull())
    return kept.groupBy(
        "definingtype",
        "destination",
        "tripnumhotelphases",
        "tripnumshipphases",
        "tripnumflightphases",
        "groupcategory",
        "adultagecategory",
    ).agg(*[F.sum(m).cast(T.LongType()).alias(m) for m in measures])


def _change(earlier: str, later: str) -> dict[str, Column]:
    diff = F.col(later) - F.col(earlier)
    return {"abs_change": diff, "pct_change": ratio_pct(diff, F.nullif(F.col(earlier), F.lit(0)))}


def segment_global_change(by_destination: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Overall percentage change in started reservations between the compared years."""
    e, l = (f"res_{y}" for y in s.compared_years)
    totals = by_destination.agg(
        F.coalesce(F.sum(e), F.lit(0)).cast(T.LongType()).alias(f"total_{s.earlier_year}"),
        F.coalesce(F.sum(l), F.lit(0)).cast(T.LongType()).alias(f"total_{s.later_year}"),
    )
    te, tl = F.col(f"total_{s.earlier_year}"), F.col(f"total_{s.later_year}")
    return totals.withColumn("global_pct_change", ratio_pct(tl - te, F.nullif(te, F.lit(0))))


def _summed_change(df: DataFrame, keys: list[str], s: Settings) -> DataFrame:
    e, l, c = f"res_{s.earlier_year}", f"res_{s.later_year}", f"confirmed_{s.later_year}"
    summed = df.groupBy(*keys).agg(
        F.sum(e).cast(T.LongType()).alias(e), F.sum(l).cast(T.LongType()).alias(l), F.sum(c).cast(T.LongType()).alias(c)
    )
    return summed.withColumns(_change(e, l))


def segment_destination_change(by_destination: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Change in started reservations by trip type, top destination (or Others) and party."""
    e, l = f"res_{s.earlier_year}", f"res_{s.later_year}"
    labelled = top_k_with_others(
        by_destination, "destination", F.col(e) + F.col(l), s.top_destinations, s.others_label, "destination_group"
    )
    return _summed_change(labelled, ["definingtype", "destination_group", "groupcategory"], s)


def segment_totals(by_destination: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Change per party category and the later year's conversion rate."""
    l, c = f"res_{s.later_year}", f"confirmed_{s.later_year}"
    summed = _summed_change(by_destination, ["groupcategory"], s)
    return summed.withColumn("conversion_rate", ratio_pct(c, F.nullif(F.col(l), F.lit(0))))


def _matrix_columns(categories) -> list[Column]:
    cols = []
    for cat in categories:
        is_cat = F.col("groupcategory") == F.lit(cat)
        cols.append(F.max(F.when(is_cat, F.col("pct_change"))).alias(f"pct_{cat.lower()}"))
        cols.append(F.max(F.when(is_cat, F.col("abs_change"))).cast(T.LongType()).alias(f"abs_{cat.lower()}"))
    return cols


def segment_change_matrix(destination_change: DataFrame, totals: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Percentage and absolute change, one row per trip type and destination group,
    one column pair per party category, and a closing total row.

    Rows are ordered by trip type, then by volume within the type. The
    matrix has at most ``top_destinations + 1`` groups per trip type, so the
    final numbering is a window over a table of bounded size.
    """
    e, l = f"res_{s.earlier_year}", f"res_{s.later_year}"
    rows = destination_change.groupBy("definingtype", "destination_group").agg(
        *_matrix_columns(PARTY_CATEGORIES), F.sum(F.col(e) + F.col(l)).alias("_volume")
    )
    total = totals.agg(*_matrix_columns(PARTY_CATEGORIES)).select(
        F.lit("TOTAL").alias("definingtype"), F.lit("All Trips").alias("destination_group"), "*", F.lit(None).cast(T.LongType()).alias("_volume")
    )
    stacked = rows.withColumn("_last", F.lit(0)).unionByName(total.withColumn("_last", F.lit(1)))
    order = Window.orderBy(
        F.col("_last"), F.col("definingtype").asc(), F.col("_volume").desc(), F.col("destination_group").asc()
    )
    numbered = stacked.withColumn("row_order", F.row_number().over(order).cast(T.IntegerType()))
    value_cols = [c for cat in PARTY_CATEGORIES for c in (f"pct_{cat.lower()}", f"abs_{cat.lower()}")]
    return numbered.select("row_order", "definingtype", "destination_group", *value_cols)


REACH_FLAGS = ("passengerinfo", "reserverinfo", "additionalservices", "confirmation")


def stage_reach_by_year(funnel: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """How many of each departure year's reservations reached each funnel stage.

    Per departure year in the report period: started reservations, the
    number that reached passenger info, reserver info, additional services
    and confirmation (by their progress score), the number confirmed, and
    each as a percentage of those started. A reservation whose progress is
    unknown counts as not having reached a stage.
    """
    counts = _in_period(funnel, s, years=False).groupBy("departureyear").agg(
        F.count(F.lit(1)).alias("started"),
        *[F.count_if(F.col(f"reached_{f}")).alias(f"reached_{f}") for f in REACH_FLAGS],
        F.count_if(F.col("is_confirmed")).alias("confirmed"),
    )
    pcts = {f"{f}_pct": ratio_pct(f"reached_{f}", "started") for f in REACH_FLAGS}
    pcts["confirmed_pct"] = ratio_pct("confirmed", "started")
    return counts.withColumns(pcts)


def conversion_by_channel(funnel: DataFrame, reservation: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Conversion per departure year split by sales channel.

    ``fromwebshop`` comes from the reservation staging table (a booking made
    without a sales agent). Both inputs hold one row per reservation, so the
    join has no hot key. Per departure year in the report period and
    channel: started, confirmed and the confirmed percentage.
    """
    channel = reservation.select("reservationid", "fromwebshop")
    kept = _in_period(funnel, s, years=False).select("reservationid", "departureyear", "finalstage")
    counts = kept.join(channel, "reservationid", "inner").groupBy("departureyear", "fromwebshop").agg(
        F.count(F.lit(1)).alias("total_reservations"), F.count_if(_confirmed()).alias("confirmed")
    )
    return counts.withColumn("confirmed_pct", F.coalesce(ratio_pct("confirmed", "total_reservations"), F.lit(0.0)))


def abandonment_by_month(funnel: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Unconfirmed reservations of the compared years by departure month and stopping stage.

    The monthly view of ``abandonment_by_stage``, to show seasonality.
    """
    kept = _in_period(funnel, s, years=True).where(F.col("finalstage").isNotNull() & ~_confirmed())
    return kept.groupBy("departureyear", F.month("departuredate").alias("departuremonth"), "finalstage").agg(number_of(funnel).alias("count"))


def party_by_trip_type(funnel: DataFrame, groups: DataFrame, trips: DataFrame) -> DataFrame:
    """Party category mix per defining trip type and departure year.

    Only reservations past the departure step count, as the party is a
    default before that. They are counted per trip before the trip
    dimension is joined.
    """
    kept = funnel.where("funnel_progress > 0").select("reservationid", "tripid", "departureyear")
    per_trip = (
        kept.join(groups.select("reservationid", "groupcategory"), "reservationid")
        .groupBy("tripid", "departureyear", "groupcategory")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = (
        per_trip.join(trips.select("tripid", "definingtype"), "tripid")
        .groupBy("definingtype", "departureyear", "groupcategory")
        .agg(F.sum("n").alias("reservations"))
    )
    total = F.sum("reservations").over(Window.partitionBy("definingtype", "departureyear"))
    return counts.withColumn("share_pct", ratio_pct("reservations", total))


def _month_number(c: str) -> Column:
    return F.year(c) * 12 + F.month(c)


def booking_pace(funnel: DataFrame) -> DataFrame:
    """Confirmed reservations on the books so many months before departure.

    One row per departure month and number of months from confirmation to
    departure: those confirmed then, all confirmed by then, their share of
    the month's total, and how many the same month a year earlier had at
    that point. Last year's counts are the same counts moved by a year, so
    the comparison is a running sum over a few rows a month.
    """
    month = F.trunc("departuredate", "month")
    counts = (
        funnel.where(_confirmed() & F.col("confirmationdate").isNotNull())
        .groupBy(month.alias("departureyearmonth"), (_month_number("departuredate") - _month_number("confirmationdate")).alias("months_before"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    years = F.explode(F.array(F.struct(F.lit(0).alias("later"), F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
                              F.struct(F.lit(12).alias("later"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before"))))
    moved = counts.select("*", years.alias("y")).groupBy(
        F.add_months("departureyearmonth", F.col("y.later")).alias("departureyearmonth"), "months_before"
    ).agg(F.sum("y.now").alias("confirmed"), F.sum("y.before").alias("_last_year"))
    whole_month = Window.partitionBy("departureyearmonth")
    so_far = whole_month.orderBy(F.col("months_before").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paced = moved.withColumns(
        {
            "on_books": F.sum("confirmed").over(so_far),
            "on_books_last_year": F.sum("_last_year").over(so_far),
            "_total": F.sum("confirmed").over(whole_month),
        }
    )
    return paced.where("confirmed > 0").select(
        "departureyearmonth",
        "months_before",
        "confirmed",
        "on_books",
        ratio_pct("on_books", "_total").alias("on_books_pct"),
        "on_books_last_year",
    )


def departure_forecast(funnel: DataFrame, asof: date = date(2023, 12, 31), months: int = 12) -> DataFrame:
    """Final confirmed reservations expected in each of the next ``months`` departure months.

    What is on the books at the end of a month is divided by the share that
    was usually there so many months ahead, taken from the last year's
    departures. ``actual`` is what the exports show by now. One pass counts
    everything, and there is a row for every month even without bookings.
    """
    now = asof.year * 12 + asof.month
    ahead = _month_number("departuredate") - F.lit(now)
    known = F.col("confirmationdate") <= F.lit(asof)
    early = _month_number("departuredate") - _month_number("confirmationdate")
    last_year = known & ahead.between(-11, 0)
    sums = [F.count_if(last_year).alias("departed")]
    for m in range(1, months + 1):
        sums += [
            F.count_if(known & (ahead == m)).alias(f"on_books{m}"),
            F.count_if(ahead == m).alias(f"actual{m}"),
            F.count_if(last_year & (early >= m)).alias(f"early{m}"),
        ]
    rows = [
        F.struct(
            F.lit(date((now + m - 1) // 12, (now + m - 1) % 12 + 1, 1)).alias("departureyearmonth"),
            F.lit(m).alias("months_ahead"),
            F.col(f"on_books{m}").alias("on_books"),
            ratio_pct(f"early{m}", "departed").alias("usual_pct"),
            F.col(f"actual{m}").alias("actual"),
        )
        for m in range(1, months + 1)
    ]
    found = funnel.where(_confirmed() & F.col("confirmationdate").isNotNull()).agg(*sums).select(F.inline(F.array(*rows)))
    forecast = F.try_divide(F.col("on_books").cast("double"), F.col("usual_pct")) * 100
    return found.select("departureyearmonth", "months_ahead", "on_books", "usual_pct", forecast.alias("forecast"), "actual")


def step_dropout(funnel: DataFrame, product_steps: DataFrame, rules: CutoffRules, s: Settings = DEFAULT) -> DataFrame:
    """Per departure year and product step, how many reservations reached it and how many stopped there.

    Each reservation counts once for a step type, however many such steps
    its trip has, and only if the trip's step numbers can be trusted on its
    departure date. Reservations are counted per trip and stopping point
    before the trip's steps are joined.
    """
    own = rules.own.select("tripid", F.col("stable_since").alias("own_since"))
    since = F.coalesce(F.col("own_since"), F.lit(rules.wildcard).cast("date"))
    stopping = F.col("finalstage") == F.lit("ProductSelection")
    per_day = (
        _in_period(funnel, s, years=False)
        .where(F.col("finalstage").isNotNull() & (~stopping | F.col("abandonproductsteptype").isNotNull()))
        .groupBy("tripid", "departuredate", "departureyear", "abandonproductstepindex", "abandonproductsteptype")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    trusted = per_day.join(own, "tripid", "left").where(since.isNull() | (F.col("departuredate") >= since))
    first = product_steps.groupBy("tripid", "productsteptype").agg(F.min("productstepindex").alias("first"))
    at = F.col("abandonproductstepindex")
    passed = trusted.join(first, "tripid").where(at.isNull() | (F.col("first") <= at))
    stopped = F.col("abandonproductsteptype").eqNullSafe(F.col("productsteptype"))
    counts = passed.groupBy("departureyear", "productsteptype").agg(
        F.sum("n").alias("reached"), F.sum(F.when(stopped, F.col("n")).otherwise(0)).alias("stopped")
    )
    return counts.withColumn("dropout_pct", ratio_pct("stopped", "reached"))


def origin_destination_flows(passenger: DataFrame, funnel: DataFrame, trips: DataFrame, travelstep: DataFrame) -> DataFrame:
    """Travellers per departure year, origin city and destination city.

    Only reservations past the departure step count. Travellers are counted
    per trip and origin before the catalogue is joined. An origin that is no
    city keeps its id without a name.
    """
    kept = funnel.where("funnel_progress > 0").select("reservationid", "tripid", "departureyear", "finalstage")
    per_trip = (
        passenger.select("reservationid", "origincityid")
        .join(kept, "reservationid")
        .groupBy("tripid", "departureyear", "origincityid")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(_confirmed()).alias("c"))
    )
    flows = (
        per_trip.join(trips.select("tripid", "destinationcityid", "destinationcityname"), "tripid")
        .groupBy("departureyear", "origincityid", "destinationcityid", "destinationcityname")
        .agg(F.sum("n").alias("numpassengers"), F.sum("c").alias("numconfirmed"))
    )
    cities = travelstep.where("travelsteptype = 'City'").select(
        F.col("travelstepid").alias("origincityid"), F.col("travelstepname").alias("origincityname")
    )
    return flows.join(cities, "origincityid", "left").select(
        "departureyear",
        "origincityid",
        "origincityname",
        "destinationcityid",
        "destinationcityname",
        "numpassengers",
        "numconfirmed",
    )


def abandonment_mix_effect(by_structure: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Each step's change in abandonment between the compared years, in percentage points.

    ``mix_effect`` is the part from a changed mix of trip structures,
    ``behaviour_effect`` the part from changed rates within structures; they
    add up to the change. A structure that one year lacks takes the other
    year's rate. No rows if a year has no reservations.
    """
    years = s.compared_years
    steps = [(step, F.col("abandonproductsteptype") == F.lit(step)) for step in PRODUCT_STEP_TYPES]
    steps.append((PROGRESSED, F.col("abandonproductsteptype").isNull()))
    structure = ["tripnumhotelphases", "tripnumshipphases", "tripnumflightphases", "tripnumphases"]

    def total(year: int, condition: Column) -> Column:
        return F.sum(F.when((F.col("departureyear") == F.lit(year)) & condition, F.col("count")).otherwise(0)).cast("double")

    rows = by_structure.groupBy(*structure).agg(
        *[total(y, F.lit(True)).alias(f"n{y}") for y in years],
        *[total(y, condition).alias(f"c{y}_{i}") for y in years for i, (_, condition) in enumerate(steps)],
    )
    e, l = years
    sums = [F.sum(f"n{y}").alias(f"n{y}") for y in years]
    for i in range(len(steps)):
        rate = {y: F.try_divide(F.col(f"c{y}_{i}"), F.col(f"n{y}")) for y in years}
        rate_e, rate_l = F.coalesce(rate[e], rate[l]), F.coalesce(rate[l], rate[e])
        for y in years:
            sums.append(F.sum(f"c{y}_{i}").alias(f"share{y}_{i}"))
            sums.append(F.sum(F.col(f"n{y}") * (rate_e + rate_l) / 2).alias(f"level{y}_{i}"))
            sums.append(F.sum(F.col(f"n{y}") * (rate_l - rate_e) / 2).alias(f"change{y}_{i}"))

    def part(name: str, year: int, i: int) -> Column:
        return ratio_pct(f"{name}{year}_{i}", f"n{year}")

    cells = [
        F.struct(
            F.lit(step).alias("step"),
            part("share", e, i).alias(f"share_{e}"),
            part("share", l, i).alias(f"share_{l}"),
            (part("level", l, i) - part("level", e, i)).alias("mix_effect"),
            (part("change", l, i) + part("change", e, i)).alias("behaviour_effect"),
        )
        for i, (step, _) in enumerate(steps)
    ]
    return rows.agg(*sums).where((F.col(f"n{e}") > 0) & (F.col(f"n{l}") > 0)).select(F.inline(F.array(*cells)))
