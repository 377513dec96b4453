"""zonecast: demand analytics for geo-tagged ride bookings on Apache Spark.

The library cleans raw booking requests, groups pickups into zones, counts
requests per zone and half-hour slot on a dense grid, builds calendar, lag and
rolling features, trains and compares regression models with MLlib and
forecasts the next slots.  Every step is a function from DataFrames to
DataFrames, so jobs compose with ``DataFrame.transform`` and Catalyst plans the
whole chain.

Sub-packages:

* ``functions``  column expressions: id and time parsing, calendar fields,
  half-hour slots, ellipsoidal and spherical distances, region boxes.
* ``operators``  DataFrame steps: cleaning rules, zones, the demand grid and
  its features, reports, models and forecasts.
* ``sources``    tables, CSV exports, staged and incremental tables, models.
* ``plans``      end-to-end jobs over a folder of tables.
* ``streaming``  Structured Streaming jobs over the live request feed.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
