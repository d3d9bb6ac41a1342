"""Batch jobs over the catalogue.

A job takes ``(spark, source)``, where ``source`` is the directory of input tables, and returns a
DataFrame. Jobs that write also take ``work``, the directory for their persistent tables, which
defaults to a new directory under ``spark.checkpoint.dir``. A job module's ``*_sql`` counterpart
provides equivalent DuckDB SQL queries that the tests use as a reference.
"""
