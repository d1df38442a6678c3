"""Outage-risk analytics for electric utilities, written as Spark jobs.

The package cleans and joins utility, service-territory, reliability and storm
tables, collapses event-level tables to one row per utility and state, labels
those rows against table-wide quantile cutoffs, trains and evaluates a random
forest with Spark MLlib, and scores tables or streams of raw requests.

Layout:

* ``functions``  column expressions (key cleaning, number and amount parsing,
  state lookups, metric preferences);
* ``sources``    readers and writers (parquet tables, CSV, spreadsheets);
* ``operators``  DataFrame-to-DataFrame steps (aggregations, joins, labels,
  features, model);
* ``plans``      end-to-end jobs and the named queries over a folder of tables;
* ``streaming``  continuous scoring of request files.
"""

__version__ = "0.1.0"
