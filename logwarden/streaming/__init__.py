"""Structured Streaming jobs.

Each ``stream_*`` function takes a streaming DataFrame and an output directory for the job's tables
and checkpoint, and returns the started query. ``every`` is the trigger interval; with ``None``
the job processes all available input and stops. When restarted with the same directory, a job resumes
from its checkpoint without losing or duplicating rows.
"""
