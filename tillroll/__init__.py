"""tillroll: retail invoice analytics on Apache Spark.

The package cleans raw invoice lines (workbook sheets exported as text plus a
typed live feed), builds the derived tables a retail team reads every day
(clean lines, daily revenue, RFM customer segments) and answers dashboard
questions about them.  Every function takes and returns Spark DataFrames, so
the same code runs on a laptop and on a cluster; nothing table-sized is ever
collected to the driver.

Sub-packages:

* ``tillroll.sources``   reading and writing the tables
* ``tillroll.functions`` column expressions (coercion, calendar, scoring rules)
* ``tillroll.operators`` cleaning, revenue, ranking, RFM and sampling operators
* ``tillroll.plans``     end-to-end jobs and the named query catalog
* ``tillroll.streaming`` Structured Streaming versions of the live jobs
"""

__version__ = "0.1.0"
