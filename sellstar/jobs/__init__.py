"""One function per named query: ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the input tables as ``<table>.parquet``. Each job reads the
whole tables it needs and returns a lazy DataFrame; nothing is collected.
"""
