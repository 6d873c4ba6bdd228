"""msglake: a Spark-native message lake.

JSON messages arrive in queue delivery batches. They are unwrapped from topic
envelopes, stamped and landed in a date-partitioned raw JSON layer; bad ones
are set aside with a stable error code. A typed Parquet curated layer is kept
up to date from raw by repeatable partition refreshes. The operational tables
of the lake (failure reports, dead letters, five-minute health series, alarms
and log searches) are computed from the same data.

Every transform is a plain ``DataFrame -> DataFrame`` function over built-in
Spark SQL expressions, so batch jobs and Structured Streaming queries share
them.
"""

from msglake.config import LakeConfig, configure_session, work_dir

__all__ = ["LakeConfig", "configure_session", "work_dir"]
