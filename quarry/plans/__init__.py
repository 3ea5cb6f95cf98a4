"""Jobs bound to the tables they read. Each job is a function of
``(spark, base_dir)`` returning a DataFrame, where ``base_dir`` holds one
``<table>.parquet`` per table."""
