"""Batch jobs: each reads the tables of one data folder and returns one report DataFrame.

Every job has the signature ``job(spark, tables_dir, **settings) -> DataFrame``.
"""
