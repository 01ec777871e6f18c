"""tourlake: reservation analytics for a tour operator, built on Spark.

From raw booking-system exports (reservations, passengers, persons and the
trip catalogue) it builds staging tables with personal data minimised, trip
and passenger-party dimensions and a funnel fact that shows how far each
reservation got and where it was abandoned. Reports on conversion,
abandonment and customer segments, and table-level data checks, sit on top.

Every model is a function from DataFrames to a DataFrame made of built-in
Spark expressions; reading and writing live in ``tourlake.sources``.
"""

__version__ = "0.1.0"
