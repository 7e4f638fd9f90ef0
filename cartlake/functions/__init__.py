"""Column expressions shared by the models: text, money, dates, JSON, status.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from cartlake.functions.dates import (
    age_years,
    date_parts,
    days_since,
    month_start,
    utc_date,
)
from cartlake.functions.money import exact_mean, exact_sum, finite_or_null, round_money, safe_ratio
from cartlake.functions.status import status_group
from cartlake.functions.text import full_name, lower_text, title_case, trim_text

__all__ = [
    "age_years", "date_parts", "days_since", "month_start", "utc_date",
    "exact_mean", "exact_sum", "finite_or_null", "round_money", "safe_ratio",
    "status_group", "full_name", "lower_text", "title_case", "trim_text",
]
