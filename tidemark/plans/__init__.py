"""Jobs: each reads the raw tables of a data folder and returns a result DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame``. DuckDB SQL
that states the same result over the raw tables sits beside a job as a
``*_SQL`` constant; the tests compare the two.
"""
