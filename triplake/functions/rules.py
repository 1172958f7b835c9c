"""Business rules for validating event times and for computing and classifying trip delays."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, elt, expr, isnull, lit, rint

from triplake.functions.times import seconds_between

# A trip is officially delayed when it is more than this many minutes late.
DELAY_THRESHOLD = 5
DELAYED = "DELAYED"
ON_TIME = "ON_TIME"
UNKNOWN = "UNKNOWN"

# The official delay bands: inclusive upper bounds in minutes, and the published labels.
BAND_LIMITS = (5, 15, 30)
BAND_LABELS = (
    "1) 0-5 min (on time)",
    "2) 5-15 min",
    "3) 15-30 min",
    "4) 30+ min",
    "5) unknown",
)


def inversion_reason() -> Column:
    """Return the rejection reason if an arrival precedes its departure, otherwise null.

    Equal timestamps and pairs with a missing timestamp are valid.
    """
    return expr("""CASE WHEN actual_arrival < actual_departure
                THEN 'actual_arrival earlier than actual_departure'
                WHEN scheduled_arrival < scheduled_departure
                THEN 'scheduled_arrival earlier than scheduled_departure' END""")


def has_valid_time_order() -> Column:
    """Check that neither the actual nor scheduled arrival precedes its departure. Never null."""
    return isnull(inversion_reason())


def departure_delay_seconds() -> Column:
    """Return the departure delay in seconds; null if either timestamp is missing."""
    return seconds_between("scheduled_departure", "actual_departure")


def arrival_delay_seconds() -> Column:
    """Return the arrival delay in seconds; null if either timestamp is missing."""
    return seconds_between("scheduled_arrival", "actual_arrival")


def delay_seconds() -> Column:
    """Return the official delay: the arrival delay, else the departure delay, else null."""
    return coalesce(arrival_delay_seconds(), departure_delay_seconds())


def delay_minutes() -> Column:
    """Return the official delay in minutes, to two decimal places; negative for early trains."""
    # Whole seconds never fall halfway between two hundredths of a minute, so `rint` is exact.
    return rint(delay_seconds() / 0.6) / 100


def is_delayed(threshold: float = DELAY_THRESHOLD) -> Column:
    """Check whether the `delay_minutes` column exceeds the threshold; null for an unknown delay."""
    return col("delay_minutes") > threshold


def delay_status(threshold: float = DELAY_THRESHOLD) -> Column:
    """Classify the `delay_minutes` column as delayed, on time or unknown."""
    return expr(
        f"""CASE WHEN delay_minutes IS NULL THEN '{UNKNOWN}'
                 WHEN delay_minutes > {float(threshold)} THEN '{DELAYED}' ELSE '{ON_TIME}' END"""
    )


def delay_band_number(minutes: str = "delay_minutes") -> Column:
    """Return the delay band (1 to 4, or 5 if unknown), regardless of the configured threshold."""
    limits_exceeded = " + ".join(
        f"CAST({minutes} > {limit} AS INT)" for limit in BAND_LIMITS
    )
    return expr(f"coalesce(1 + {limits_exceeded}, {len(BAND_LABELS)})")


def band_label(band: str) -> Column:
    """Map a band number to its published label."""
    return elt(band, *map(lit, BAND_LABELS))
