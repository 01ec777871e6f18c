"""Business constants and tunable parameters.

The defaults reproduce the funnel and segment definitions used by the
analysts; every model and report takes a ``Settings`` so they can be changed
without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

# Travel-step types of the catalogue tree.
TRAVEL_STEP_TYPES = ("Hotel", "DuringStayService", "City", "BusRouteGroup", "Country", "Flight", "Ship", "Group")

# Trip types, as stored in the trip-to-type bridge.
TRIP_TYPES = ("HotelTrip", "SpaTrip", "Cruise", "Tour")

# Itinerary phase types.
PHASE_TYPES = ("Ship", "Hotel", "Bus", "Flight", "DuringStayService")

# Reservation screens in booking order; the funnel stages are these plus Confirmed.
RESERVATION_VIEWS = ("ProductSelection", "PassengerInfo", "ReserverInfo", "AdditionalServices", "Confirmation")

# Product-selection steps in report order.
PRODUCT_STEP_TYPES = ("departure", "hotel", "room", "flight", "ship", "cabin")

# Passenger-party categories, in report order; "Other" is reported by the
# party dimension but left out of the segment comparison.
PARTY_CATEGORIES = ("AdultSolo", "AdultCouple", "AdultGroup", "FamilyWithSmallChildren", "FamilyWithSchoolChildren")
OTHER_PARTY = "Other"

# Adult age categories derived from the average adult age.
ADULT_AGE_CATEGORIES = ("Young", "MiddleAged", "Pensioner")

# Genders stored in the person properties.
GENDERS = ("Male", "Female")

# Age sources of the passenger bio.
AGE_SOURCES = ("persondetails", "childpassenger")


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the models, reports and loads."""

    # Zone of the booking system's wall clock; raw timestamps are UTC.
    home_tz: str = "Europe/Helsinki"

    # Incremental loads: mark used when the target is empty or has no change time.
    empty_mark: datetime = datetime(1989, 6, 28)

    # Persons born before this date are anonymised placeholders.
    oldest_birth: datetime = datetime(1920, 1, 1)

    # Passenger ages: rounding of whole months to years ("half_even" or "floor").
    age_rounding: str = "half_even"
    school_age: int = 7
    adult_age: int = 18
    middle_age: int = 45
    pensioner_age: int = 65

    # Funnel: reservations created before this date are not analysed.
    first_funnel_date: date = date(2017, 1, 1)
    # Score of each stage reached; product selection scores its progress
    # through the steps times ``selection_weight``.
    stage_scores: tuple = (
        ("Confirmed", 1.0),
        ("Confirmation", 0.8),
        ("AdditionalServices", 0.75),
        ("ReserverInfo", 0.7),
        ("PassengerInfo", 0.4),
    )
    selection_weight: float = 0.4

    # Trip-type priority when a trip states no primary type; other texts rank 0.
    trip_type_priority: tuple = (("Tour", 3), ("SpaTrip", 2), ("HotelTrip", 1), ("Cruise", 1))
    # Granularity of a destination by travel-step type; other texts rank 0.
    destination_levels: tuple = (
        ("DuringStayService", 31),
        ("Hotel", 30),
        ("City", 20),
        ("Country", 11),
        ("Ship", 10),
        ("BusRouteGroup", -1),
    )

    # Reports: departure-date period and the two years compared.
    report_start: date = date(2019, 1, 1)
    report_end: date = date(2024, 12, 31)
    compared_years: tuple = (2019, 2024)
    # Segment reports: number of named destinations, and the label prefix used
    # when only the country or trip type is known ("Muut" is Finnish for "other").
    top_destinations: int = 10
    others_prefix: str = "Muut "
    others_label: str = "Others"

    # Skew: a join key holding at least this share of a table's rows is
    # spread over this many buckets (at most 1 / share keys qualify).
    hot_key_share: float = 0.01
    hot_key_buckets: int = 64

    # Buckets of the stored funnel and party dimension; about 1 GB each suits joins between them.
    reservation_buckets: int = 8

    @property
    def earlier_year(self) -> int:
        return self.compared_years[0]

    @property
    def later_year(self) -> int:
        return self.compared_years[1]


DEFAULT = Settings()
