"""Tables and alerts maintained incrementally with Structured Streaming.

Each job watches one or two ``<name>.parquet`` folders for new files and publishes a release to
``target`` after every micro-batch. When restarted with the same target, it resumes where it
stopped. Changes may arrive arbitrarily late and must still be processed, so no job sets a
watermark: results never depend on arrival order or batch boundaries.

Read a job's output tables through the ``LiveTable`` constants in its module.
"""
