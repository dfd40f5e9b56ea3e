"""Predefined reports and backfills over an archive (see ``logwarden.sources.archive``).

Each plan takes ``(spark, archive)`` and returns a DataFrame. Plans that write tables or files also take an
``output`` directory, which defaults to a scratch directory that lasts for the application's lifetime.
Backfills replay the archive through a live job in ``portions`` chunks, restarting the job after each.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries for cross-checking results.
"""
