"""Bike-share trip analytics on Spark DataFrames.

The package turns monthly bike-hire usage records into the studies a city
operator publishes: round trips, single-bike leisure paths, usage by age band
and the most and least used stations, for one month or for the whole history
in a single plan. It also ingests raw delivered usage files (decoding,
validation, quarantine, revisions), profiles data quality, keeps results
current from a trip stream and offers graph and model studies over the trip
flow.

Every operator maps DataFrames to DataFrames with built-in Spark SQL
expressions; nothing collects rows to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
