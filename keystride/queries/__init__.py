"""Predefined jobs over the standard tables, each a function of ``(spark, data_dir)``.

Jobs that persist data write to a new directory under ``spark.checkpoint.dir``; input tables are
never modified. The ``*_sql`` modules contain equivalent reference queries in DuckDB SQL.
"""
