"""Predefined queries. Each takes a SparkSession and the directory containing the fleet's tables.

Queries that write data use a new directory under ``spark.checkpoint.dir``; to set the output
path, call the job in ``rimewatch.plans`` or ``rimewatch.streaming`` directly. The ``*_sql``
modules contain the DuckDB SQL reference implementations that the tests compare against.
"""
