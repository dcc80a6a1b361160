"""Point-of-sale analytics for a retail pharmacy chain, built on Spark.

The library turns raw register extracts (a transaction fact table, a store
master and a four-level product hierarchy) into audit, sales, coverage,
monthly, store-performance and store-density reports.  Every analysis is a
lazy function from DataFrames to a DataFrame; jobs in ``tillroll.plans.jobs``
write the reports, and ``tillroll.streaming`` keeps running totals as lines
arrive.
"""

__version__ = "0.2.0"
