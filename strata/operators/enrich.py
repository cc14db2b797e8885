"""Joining events to their dimensions and per-user / per-device rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_left(events: DataFrame, dim: DataFrame, key: str, dim_cols: list[str]) -> DataFrame:
    """Left join that keeps every event row, NULL attributes where nothing matches.

    Rows with a NULL key cannot match, but would all hash to one shuffle
    partition.  A second join column, 0 for all others, spreads them, so the
    events are scanned once.  Hot non-NULL keys are left to adaptive skew-join
    splitting; the dimension is broadcast by Spark only when its measured size
    allows.
    """
    spread = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*events.columns), F.lit(1024))).otherwise(F.lit(0))
    attrs = dim.select(key, *dim_cols, F.lit(0).cast("bigint").alias("_spread"))
    joined = events.withColumn("_spread", spread.cast("bigint")).join(attrs, [key, "_spread"], "left")
    return joined.select(*events.columns, *dim_cols)


def user_device_activity(events: DataFrame, user: str = "user_id",
                         device: str = "device_id", host: str = "host") -> DataFrame:
    """Event count and sorted distinct hosts per (user, device), combined map-side."""
    return (events.where(F.col(user).isNotNull() & F.col(device).isNotNull())
            .groupBy(user, device)
            .agg(F.count(F.lit(1)).alias("num_events"),
                 F.sort_array(F.collect_set(host)).alias("hosts")))


def user_device_rollup(activity: DataFrame, user: str = "user_id",
                       device: str = "device_id") -> DataFrame:
    """Per user: the busiest device's count, the true total and each device once."""
    return activity.groupBy(user).agg(
        F.max("num_events").alias("max_device_hits"),
        F.sum("num_events").alias("total_hits"),
        F.sort_array(F.collect_set(device)).alias("devices"))


def device_user_rollup(activity: DataFrame, devices: DataFrame, device: str = "device_id",
                       user: str = "user_id", kind: str = "device_type") -> DataFrame:
    """Per device and device type: its users, ascending, and their events."""
    joined = activity.join(devices.select(device, kind), device)
    return joined.groupBy(device, kind).agg(
        F.sort_array(F.collect_set(user)).alias("users"),
        F.sum("num_events").alias("num_events"))
