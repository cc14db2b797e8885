"""Jobs and reports bound to concrete tables.

Each public function takes ``(spark, data_dir, ...)``, reads the raw tables of
``data_dir``, writes the tables a production job keeps (in the shared folder
named by ``spark.checkpoint.dir``) and returns the result as a DataFrame.
"""
