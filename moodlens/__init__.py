"""News-mood analytics on Spark.

Given tone-scored news records and small dictionaries of companies and market
terms, the package filters articles by time, topic and tone, matches them to
entities, and builds market-mood gauges, company rankings, coverage diagnostics
and data-quality reports, for one report time, a range of days or a stream.

Everything is expressed with DataFrames so that Catalyst plans it: no RDDs and
no row-at-a-time Python in the hot path.
"""

__version__ = "0.1.0"
