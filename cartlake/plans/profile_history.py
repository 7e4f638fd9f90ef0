"""Every version of each customer's profile, with the dates between which it was valid.

Two tables are kept.  ``days`` holds one cleaned profile per customer and run
date, in partitions by date: landing a date again replaces its partition, and
dates may land in any order.  ``versions`` is derived from it: a version starts
where a customer's profile differs from that of the date before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.plans.staging import clean_profile, latest_profiles
from cartlake.sources import sinks

PROFILE_DAYS = ("run_date date, customer_id string, first_name string, last_name string, email string, phone string, "
                "gender string, date_of_birth date, city string, country string")
PROFILE = ["first_name", "last_name", "email", "phone", "gender", "date_of_birth", "city", "country"]


def daily_profiles(raw_customers: DataFrame) -> DataFrame:
    """The cleaned profile of each customer on each run date; rows without id or email are dropped."""
    latest = latest_profiles(raw_customers, ["customer_id", "run_date"])
    return latest.select("run_date", "customer_id", *[value.alias(name) for name, value in clean_profile().items()])


def profile_versions(days: DataFrame) -> DataFrame:
    """Versions from daily profiles: runs of dates with equal values, NULL equal to NULL.

    ``valid_to`` is the date on which the next version starts, NULL for the
    newest.  A return to earlier values is a new version.  A customer's rows are
    at most one for each run date, so no window grows beyond these.
    """
    by_date = Window.partitionBy("customer_id").orderBy("run_date")
    profile = F.struct(*PROFILE)
    before = F.lag(profile).over(by_date)
    starts = days.withColumn("_starts", before.isNull() | ~profile.eqNullSafe(before)).where("_starts")
    return starts.select("customer_id", F.col("run_date").alias("valid_from"),
                         F.lead("run_date").over(by_date).alias("valid_to"), *PROFILE)


def land_profiles(spark: SparkSession, raw_customers: DataFrame, root: str) -> DataFrame:
    """Add landed run dates to the history under ``root``; returns its versions.

    Each landed date replaces what the history had of it, so landing it again
    changes nothing.
    """
    days = os.path.join(root, "days")
    sinks.write_version(daily_profiles(raw_customers), days, ["run_date"], replaced=raw_customers.select("run_date").distinct())
    return sinks.store_table(profile_versions(sinks.read_partitions(spark, days, PROFILE_DAYS)), os.path.join(root, "versions"))
