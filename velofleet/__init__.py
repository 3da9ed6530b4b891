"""Shared-vehicle fleet analytics on Spark.

Loads ride, deployment and pickup feeds with whole-file validation and a duplicate log,
attributes rides to deployment cycles, builds per-vehicle performance summaries that can be
looked up in bulk by vehicle id or QR code, and produces dashboard tables, event timelines and
data-quality profiles. Every job is a DataFrame transformation planned by Spark.
"""

__version__ = "0.1.0"
