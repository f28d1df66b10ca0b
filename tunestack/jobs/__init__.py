"""Ready-to-run jobs.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds the input tables as
``<name>.parquet`` (``track_feed``, ``landing_drops``, ``feed_lines``, ``staged_tracks``,
``fixed_rejects``). Each returns a DataFrame; jobs with side effects (table writes, archives,
streams) write under the session's checkpoint folder and return what they read back.
"""
