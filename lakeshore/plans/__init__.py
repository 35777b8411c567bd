"""Jobs of the retail lakehouse: each builds tables and returns a DataFrame.

Every job with the signature ``(spark, source_dir)`` reads the extracts in
``source_dir``, writes what it must to a fresh lakehouse under the shared
folder, and returns its result read back from storage.
"""
