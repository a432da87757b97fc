"""Batch jobs that read input tables, apply operators and models, and produce output tables.

Every job is called as ``job(spark, data_dir, settings)`` and returns a DataFrame. Their docstrings
use these terms:

* The *fact* table is sales joined to the store and SKU dimensions. Join keys must match exactly, and rows
  with the same store, SKU and day are not deduplicated.
* A *series* is one SKU in one store. Its daily *value* is the mean of that day's non-null units.
* The *training window* ends on the cutoff date, and the *holdout* is the forecast horizon that follows it.
* Strings are compared exactly, and null grouping keys always form their own group.

The ``sql`` folder contains an independent reference query for each deterministic job, which the tests
compare against.
"""
