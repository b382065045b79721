"""Report, cleaning and extraction jobs; each takes ``(spark, base)`` where
``base`` is the folder holding the raw tables as Parquet files."""
