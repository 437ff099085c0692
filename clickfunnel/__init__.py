"""Clickstream purchase analytics for a deal shop, built on Spark DataFrames and MLlib.

The library turns raw page logs into one row per visitor-day: dwell statistics, the
ordered journey of page codes, a bought / did-not-buy label and purchase-funnel
features. On top of that table it offers distribution reports, class rebalancing,
purchase classifiers with confusion counts, restartable batch writers and
Structured Streaming jobs.

Modules:

* ``clickfunnel.sources``   - log readers (raw text, line tables, page-view tables) and sinks
* ``clickfunnel.functions`` - column expressions: lenient time parsing, page codes, decodings
* ``clickfunnel.operators`` - DataFrame -> DataFrame operators (events, features, reports, ...)
* ``clickfunnel.plans``     - end-to-end jobs over a folder of tables
* ``clickfunnel.streaming`` - incremental versions of the daily jobs
"""

from clickfunnel.profile import SiteProfile, DEFAULT_PROFILE

__all__ = ["SiteProfile", "DEFAULT_PROFILE"]
