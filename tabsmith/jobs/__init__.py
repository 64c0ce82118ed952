"""One callable per named query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw inputs as ``<table>.parquet``. Jobs that must
leave a table behind (cleaned feeds, typed inputs, fitted state, stream outputs)
write it under the session's shared folder (``spark.checkpoint.dir``) and return the
DataFrame read back from it.
"""
