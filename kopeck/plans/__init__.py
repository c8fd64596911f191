"""Predefined queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame; further parameters are optional.
It only wires tables to operators and jobs, and casts exact totals to doubles. Queries that publish data
write to a new directory under ``spark.checkpoint.dir`` and read their result back from there.

Queries that can be expressed in plain SQL have a ``.sql`` file of the same name in their package. Those statements
are the reference that the queries are tested against; see :mod:`kopeck.plans.catalog`.
"""
