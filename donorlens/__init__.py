"""donorlens: donor analytics and bequest-propensity scoring on Apache Spark.

The library turns a charity's CRM tables (profiles, addresses, gift
summaries, ratings, receipts, flags) into a donor extract, a household
modelling table, a random-forest bequest model with cross-validated
metrics, prospect reports and receipt-quality jobs.  Every step is a plain
``DataFrame -> DataFrame`` function; ``donorlens.jobs`` wires them to table
folders.
"""

__version__ = "0.1.0"
