"""Ready-made jobs: each reads the input tables of a data folder and returns its result.

Every function takes ``(spark, folder)``, where ``folder`` holds one Parquet dataset per input
table (``statement_lines.parquet``, ``trade_prints.parquet``, ``report_messages.parquet``, ...).
"""
