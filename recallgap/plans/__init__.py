"""Named query plans: functions of `(spark, data_dir)` that read tables and apply operators.

`data_dir` is a directory of Parquet tables or a table store. Each module has a companion `_sql`
module with an independent DuckDB SQL reference implementation, and the tests compare the two.
"""
