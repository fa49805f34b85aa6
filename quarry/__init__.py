"""Quarry: business-table analytics on Spark.

Batch and streaming jobs that normalize flat exports, enforce keys and rules,
maintain tables through upserts, cascading deletes and change history, and
answer reporting queries for car sales, rail freight, cafes, payroll and food
delivery. Every job is a DataFrame plan; nothing is collected to the driver
except results whose size is bounded by configuration.
"""

from quarry.session import build_session, checkpoint_dir, output_root

__all__ = ["build_session", "checkpoint_dir", "output_root"]
