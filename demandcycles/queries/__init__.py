"""Predefined jobs and reports over a warehouse folder.

Each function takes a SparkSession and ``sf_dir``, the source folder containing the input tables, and
returns a DataFrame. Date-dependent queries also take ``run_date``. Jobs write their tables to a
new folder under ``spark.checkpoint.dir``, then read them back and return them.

Unless documented otherwise, only rows dated on the Monday of a completed week are included, rows
are not deduplicated, and null or non-finite measures are treated as 0.

Each module's ``_sql`` counterpart provides equivalent DuckDB SQL for cross-checking the results.
"""

from datetime import date

# The date of the warehouse snapshot, used as the default run date.
RUN_DATE = date(2021, 3, 17)
