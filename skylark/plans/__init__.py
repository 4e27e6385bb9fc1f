"""End-to-end jobs over the stored tables; each takes ``(spark, base_dir)``.

``base_dir`` is the folder holding the tables as ``<name>.parquet``. Jobs that write files
put them in a fresh folder under the session's shared checkpoint folder.
"""
