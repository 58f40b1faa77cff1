"""DataFrame-to-DataFrame operators: cleaning, hourly aggregation, joins, upserts, checks."""
