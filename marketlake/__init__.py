"""marketlake: a Spark-native equity-market warehouse.

Landed exchange feeds (daily quotes, institutional flows, monthly revenue,
quarterly filings, statement payloads and index history) become clean keyed
tables through set-based merges, and the analytics over them (daily changes,
movers, sector bars, returns, volatility, calendars and audits) run as
DataFrame jobs over every security at once.

Subpackages:

* ``functions``  column-level helpers (exact rounding, cell cleaning, ROC dates)
* ``sources``    feed parsers: payload tables -> typed rows plus rejects
* ``operators``  DataFrame -> DataFrame analytics and table-maintenance merges
* ``plans``      end-to-end jobs that read tables, run operators and write results
* ``streaming``  Structured Streaming loaders for payloads and trades
"""

__version__ = "0.1.0"
