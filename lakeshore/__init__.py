"""lakeshore: a retail lakehouse on stock Spark.

Raw daily extracts of customers, products and orders go through landing checks,
bronze (raw with lineage), silver (valid rows) with quarantine and an audit trail,
and gold aggregates, and on to KPI, top-k, ranking and trend reports.  Silver
orders can be changed (update, delete, upsert, column additions) with every
earlier version kept readable, and the order feed can be processed as a stream.

Everything is expressed with the DataFrame and SQL APIs so that Catalyst plans
the work and it scales out with the cluster.
"""

__version__ = "0.1.0"
