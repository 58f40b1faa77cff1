"""wattline: hourly electricity and weather analytics on Apache Spark.

The package turns landed JSON responses from a grid-data feed and a weather feed
into typed Bronze tables by keyed upsert, cleans and aggregates them into hourly
Silver tables, joins them into one hourly energy-weather table (Gold), and
answers questions about renewable share and grid balance through named metrics,
reports and data-quality checks.  Every step is a DataFrame transformation so
that Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
