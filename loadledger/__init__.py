"""loadledger: per-workload accounting of SQL statement logs on Spark.

Statements carry the name of the application workload that issued them in a
comment (``/* WORKLOAD_NAME=checkout */``).  loadledger reads statement logs
of a database fleet, as tables or streams, charges each finished statement
to its workload and reports per workload the number of queries, the rows
examined, sent and affected, and the total duration, with the first N names
admitted and the rest folded into an overflow row.
"""

__version__ = "0.1.0"
