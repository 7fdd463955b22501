"""roadlens: road-accident tables to trained and compared severity models, on Spark.

The package is organised as:

* ``sources``   - Parquet tables, headered CSV exports and report CSV folders
* ``functions`` - column expressions (labels, keyed hashing, date parsing, ratios)
* ``operators`` - DataFrame operators (cleaning, joins, sampling, profiling, categories,
  features, models, evaluation, data quality, ranking)
* ``plans``     - the jobs built from them, each a function of a session and a data folder
* ``streaming`` - Structured Streaming jobs for arriving files
"""

__version__ = "0.1.0"
