"""Analytic and maintenance jobs over the model tables.

Each job is a function ``name(tables, **params) -> DataFrame`` plus a
``name_job(spark, data_dir, **params)`` wrapper that reads the tables from a
folder. Jobs compute for every user at once; per-user views are a filter on
``user_id``.
"""
