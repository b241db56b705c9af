"""priorline: point-in-time lending features, repayment scoring and ranked
evaluation, expressed as Spark DataFrame jobs.

The library builds one leakage-free training row per borrower from cash
advances, their outcomes, applications, balance snapshots and bank
transactions, all taken strictly before the lending decision; it then splits,
tunes and fits a boosted-tree classifier with Spark ML and reports ranking
metrics as DataFrames.

Layout:
    sources    reading and validating the input tables, shard union
    functions  column expressions (days, money text, ISO time text, ratios)
    operators  reusable DataFrame operators (point-in-time join, top-1 per
               key, distributed ranking, metrics, splits, profiles)
    plans      the lending jobs, one function per query
    model      boosted-tree fitting, cross-validation and search
    streaming  incremental versions of the feature and evaluation jobs
"""

__version__ = "0.1.0"
