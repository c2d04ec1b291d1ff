"""Predefined jobs and reports.

Each takes `(spark, data_dir)`, reads the tables in `spanloom.sources.tables` from that directory
and returns a DataFrame. Jobs that write output also take `output_dir`; if it is omitted, they write
to scratch space that lasts for the lifetime of the application.
"""
