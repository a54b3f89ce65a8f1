"""Event time expressions for live connections, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAFFIC_TIME = "coalesce(started_at, received_at)"


def traffic_date() -> Column:
    """Return the date of the sensor timestamp, falling back to the collector timestamp."""
    return F.expr(f"cast({TRAFFIC_TIME} as date)")


def traffic_hour() -> Column:
    """Truncate the event time to the hour. Avoids ``date_trunc``, which converts via local time."""
    midnight = f"cast(cast({TRAFFIC_TIME} as date) as timestamp_ntz)"
    return F.expr(f"{midnight} + make_dt_interval(0, hour({TRAFFIC_TIME}))")
