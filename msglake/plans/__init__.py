"""Jobs over a folder of input tables or a lake: each returns a DataFrame.

Functions named for a table take ``(spark, tables_dir)``, where
``tables_dir`` holds the input tables as ``<name>.parquet``. Jobs that
write take a ``LakeConfig`` or make a fresh lake under the session's shared
checkpoint folder.
"""
