"""End-to-end jobs and named queries over a warehouse folder.

Each public function here takes ``(spark, base_dir)``, reads the tables it
needs from ``base_dir`` and returns a lazy DataFrame. Where a result can be
stated in SQL, the module also holds that SQL as a ``*_SQL`` constant; the
tests run it in DuckDB over the same files and compare.
"""
