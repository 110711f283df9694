"""Runnable jobs: each reads the tables of a data folder and returns its result.

Every job is a function ``job(spark, base, **parameters) -> DataFrame``; the
keyword parameters carry the run's window, partner or zone group.
"""
