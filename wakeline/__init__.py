"""Vessel position (AIS) analytics on Spark.

Batch and streaming jobs over ship position reports: typed ingest of CSV,
JSON and radio-log feeds; detection of arrivals, departures, anchoring and
course changes; region naming and plain-English descriptions; fleet status,
shipment and single-vessel reports; and the voyage job that derives operating
states, voyage numbers and laden/ballast legs from integrated tracks.

Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function built from Spark's own expressions, so Catalyst plans the whole job.
"""

__all__ = ["config", "functions", "operators", "plans", "sources", "streaming"]
