"""Jobs over a data folder holding accidents, casualties and vehicles Parquet tables.

Each public job is a function ``job(spark, data_dir) -> DataFrame``. Jobs that hand a
table to later jobs write it below the session's shared checkpoint folder.
"""
