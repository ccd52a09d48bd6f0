"""martforge: batch and streaming ETL analytics for retail, member, insurance and job-run data on Spark.

Every job is a plain function from DataFrames (or a source folder) to DataFrames. Catalyst plans the whole
job; nothing is collected to the driver except one-row reports and counts.
"""

from martforge.session import build_session, use_utc

__all__ = ["build_session", "use_utc"]
