"""ballotbox: survey analytics on Spark.

Raw survey submissions and protobuf-encoded votes go in; validated votes,
running counts per language and age decade, published result snapshots and
chart-ready rankings come out, as batch jobs over tables and as Structured
Streaming jobs over the vote log.
"""
