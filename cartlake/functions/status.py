"""Grouping of order statuses into completed, failed and in-progress."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses of each outcome group; everything else is in progress.
COMPLETED_STATUSES = ["delivered", "shipped"]
FAILED_STATUSES = ["cancelled", "returned"]


def status_group(c) -> Column:
    s = F.col(c) if isinstance(c, str) else c
    return (
        F.when(s.isin(COMPLETED_STATUSES), "completed")
        .when(s.isin(FAILED_STATUSES), "failed")
        .otherwise("in_progress")
    )
