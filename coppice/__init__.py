"""Coppice: exact decision-tree studies on Spark, from raw files to a validated model comparison."""

__version__ = "0.1.0"
