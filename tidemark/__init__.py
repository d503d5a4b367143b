"""Change-log analytics on Spark.

Turns sparse create/update events into versioned entity histories, joins
related histories as they stood at each instant, and derives signed
transaction ledgers, reports, data-quality checks and streaming views from
them.  Every operator is a function from DataFrames to DataFrames built from
Spark's own expressions, so Catalyst plans and distributes the work.
"""

from tidemark.operators.history import entity_history
from tidemark.operators.scan import ordered_scan

__all__ = ["entity_history", "ordered_scan"]
