"""Jobs over the landed tables.

Each public function takes ``(spark, data_dir, **parameters)`` and returns a
DataFrame; jobs that write also return what they wrote, read back.
"""
