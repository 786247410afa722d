"""Incident analytics on Spark.

Typed loading of geolocated incident extracts whose headers drift, ranked
period reports, time-of-day buckets, postal-code and income enrichment,
distance to the assigned or nearest station, streaming variants and a few
models, all as DataFrame-in, DataFrame-out functions.
"""

__version__ = "0.1.0"
