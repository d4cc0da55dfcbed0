"""Complete jobs: each reads a tables folder and returns one result table.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the
``statement_log``, ``lifecycle_markers``, ``summary_reads``,
``summary_scrapes`` and ``workload_lookups`` datasets.
"""
