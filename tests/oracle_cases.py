"""Pairs of (Spark job, reference SQL) compared by the tests."""

from tourlake import jobs
from tourlake.plans import checks_sql as CS
from tourlake.plans import customers_sql as US
from tourlake.plans import funnel_sql as FS
from tourlake.plans import staging_sql as SS

RAW_TABLES = (
    "reservation",
    "passenger",
    "person",
    "trip",
    "tripphase",
    "travelstep",
    "tripdestination",
    "triptype",
    "reconfigured_trips",
)

CASES = {
    "full_refresh_stg_reservation": (jobs.full_refresh_stg_reservation, SS.FULL_REFRESH_STG_RESERVATION_SQL),
    "full_refresh_stg_passenger": (jobs.full_refresh_stg_passenger, SS.FULL_REFRESH_STG_PASSENGER_SQL),
    "full_refresh_stg_person": (jobs.full_refresh_stg_person, SS.FULL_REFRESH_STG_PERSON_SQL),
    "load_stg_reservation": (jobs.load_stg_reservation, SS.LOAD_STG_RESERVATION_SQL),
    "load_stg_passenger": (jobs.load_stg_passenger, SS.LOAD_STG_PASSENGER_SQL),
    "load_stg_person": (jobs.load_stg_person, SS.LOAD_STG_PERSON_SQL),
    "build_reservation_passenger_bio": (jobs.build_reservation_passenger_bio, FS.RESERVATION_PASSENGER_BIO_SQL),
    "build_passenger_group": (jobs.build_passenger_group, FS.PASSENGER_GROUP_SQL),
    "build_reservation_funnel": (jobs.build_reservation_funnel, FS.RESERVATION_FUNNEL_SQL),
    "incremental_extract_reservation": (jobs.incremental_extract_reservation, SS.INCREMENTAL_EXTRACT_RESERVATION_SQL),
    "missed_late_changes": (jobs.missed_late_changes, SS.MISSED_LATE_CHANGES_SQL),
    "nightly_refresh": (jobs.nightly_refresh, FS.NIGHTLY_REFRESH_SQL),
    "build_all_models": (jobs.build_all_models, FS.BUILD_ALL_MODELS_SQL),
    "update_report_counts": (jobs.update_report_counts, FS.UPDATE_REPORT_COUNTS_SQL),
    "check_not_null": (jobs.check_not_null, CS.CHECK_NOT_NULL_SQL),
    "check_parent_required": (jobs.check_parent_required, CS.CHECK_PARENT_REQUIRED_SQL),
    "check_unique": (jobs.check_unique, CS.CHECK_UNIQUE_SQL),
    "check_unique_combination": (jobs.check_unique_combination, CS.CHECK_UNIQUE_COMBINATION_SQL),
    "check_accepted_values": (jobs.check_accepted_values, CS.CHECK_ACCEPTED_VALUES_SQL),
    "check_accepted_range": (jobs.check_accepted_range, CS.CHECK_ACCEPTED_RANGE_SQL),
    "check_relationships": (jobs.check_relationships, CS.CHECK_RELATIONSHIPS_SQL),
    "check_not_constant": (jobs.check_not_constant, CS.CHECK_NOT_CONSTANT_SQL),
    "check_at_least_one": (jobs.check_at_least_one, CS.CHECK_AT_LEAST_ONE_SQL),
    "check_equal_rowcount": (jobs.check_equal_rowcount, CS.CHECK_EQUAL_ROWCOUNT_SQL),
    "check_expression": (jobs.check_expression, CS.CHECK_EXPRESSION_SQL),
    "build_customer_dimension": (jobs.build_customer_dimension, US.CUSTOMER_DIMENSION_SQL),
    "abandonment_recovery": (jobs.abandonment_recovery, US.ABANDONMENT_RECOVERY_SQL),
    "reservation_history": (jobs.reservation_history, US.RESERVATION_HISTORY_SQL),
    "party_by_trip_type": (jobs.party_by_trip_type, US.PARTY_BY_TRIP_TYPE_SQL),
    "customer_retention": (jobs.customer_retention, US.CUSTOMER_RETENTION_SQL),
    "erase_anonymised_persons": (jobs.erase_anonymised_persons, US.ERASE_ANONYMISED_PERSONS_SQL),
    "funnel_month_starts": (jobs.funnel_month_starts, US.FUNNEL_MONTH_STARTS_SQL),
    "departure_forecast": (jobs.departure_forecast, US.DEPARTURE_FORECAST_SQL),
    "step_dropout": (jobs.step_dropout, US.STEP_DROPOUT_SQL),
    "booking_pace": (jobs.booking_pace, US.BOOKING_PACE_SQL),
    "origin_destination_flows": (jobs.origin_destination_flows, US.ORIGIN_DESTINATION_FLOWS_SQL),
    "abandonment_mix_effect": (jobs.abandonment_mix_effect, US.ABANDONMENT_MIX_EFFECT_SQL),
}
