"""End-to-end jobs.

* ``features``    the visitor feature table from the dwell log or the page-view log
* ``daily``       the daily distribution report, training set, evaluation, model comparison
* ``attribution`` what each campaign contributes along whole visitor paths
* ``incremental`` restartable day-by-day backfill and late-line upserts
* ``storage``     intermediate tables written to the shared work folder
* ``jobs``        one function ``(spark, tables_dir)`` per query, with its check SQL
"""
