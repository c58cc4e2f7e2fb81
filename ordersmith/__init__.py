"""Customer and order analytics on Spark.

The package reads landed customer CSV and order XML feeds, cleans and
normalizes them into customer, order and line-item tables, checks their
quality, merges daily loads into stored tables (in batch or as a stream)
and computes the four business KPIs: repeat customers, monthly trends,
regional revenue and top recent spenders.

Every public function takes and returns DataFrames; nothing is collected
to the driver except one-row results and small metadata such as the list
of load dates.
"""

__version__ = "0.1.0"
