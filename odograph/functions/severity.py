"""Speed limits and anomaly severity classification."""

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit, try_element_at, when

from odograph.functions.columns import ColumnOrName, to_column
from odograph.rules import Rules


def speed_limit(rules: Rules) -> Column:
    """Look up the speed limit in km/h by ``vehicle_type``; null if none is configured."""
    limits = create_map(
        *(lit(item) for pair in rules.speed_limits.items() for item in pair)
    )
    return try_element_at(limits, col("vehicle_type"))


def overspeed_severity(speed: ColumnOrName, rules: Rules) -> Column:
    """Classify a speed that exceeds the row's ``limit_kmph`` as ``HIGH`` or ``MEDIUM``."""
    high_threshold_kmph = col("limit_kmph") * lit(rules.exact_high_speed_factor)
    return when(to_column(speed) > high_threshold_kmph, "HIGH").otherwise("MEDIUM")


def idle_severity(rules: Rules) -> Column:
    """Classify excessive idling as ``LOW``, ``MEDIUM`` or ``HIGH`` by ``duration_secs``."""
    duration_secs = col("duration_secs")
    return (
        when(duration_secs >= rules.idle_high_secs, "HIGH")
        .when(duration_secs >= rules.idle_medium_secs, "MEDIUM")
        .otherwise("LOW")
    )
