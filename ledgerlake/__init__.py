"""ledgerlake: banking-ledger curation and reporting on Spark.

Raw customer, account and transaction feeds become typed, compacted,
partitioned Parquet tables; reports of monthly totals, latest transactions by
type and latest balances are computed from them and published as views,
Parquet or CSV. Everything is expressed with Spark's DataFrame, SQL and
Structured Streaming APIs.
"""

__version__ = "0.1.0"
