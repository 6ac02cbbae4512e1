"""Jobs bound to the study tables: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the Parquet tables (``accident_reports.parquet`` and so on).
"""
