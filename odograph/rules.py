"""Anomaly detection thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

# Speed limits in km/h: two-wheelers, three-wheelers, light and heavy commercial vehicles.
SPEED_LIMITS = {"BIKE": 60, "3W": 50, "LCV": 80, "HCV": 70}


@dataclass(frozen=True)
class Rules:
    """Configuration for the three anomaly rules, shared by batch, incremental and streaming jobs.

    Attributes:
        speed_limits: Integer limit in km/h per vehicle type. Unlisted types have no limit.
        high_speed_factor: Overspeeding above this multiple of the limit has ``HIGH`` severity.
        jump_kmph: Implied speed above which a movement is flagged as a GPS jump.
        idle_gap_secs: Maximum gap between idle pings in the same episode.
        idle_alert_secs: Episodes longer than this are excessive, with at least ``LOW`` severity.
        idle_medium_secs: Minimum episode duration for ``MEDIUM`` severity.
        idle_high_secs: Minimum episode duration for ``HIGH`` severity.
    """

    speed_limits: Mapping[str, int] = field(default_factory=SPEED_LIMITS.copy)
    high_speed_factor: float = 1.2
    jump_kmph: float = 200.0
    idle_gap_secs: int = 300
    idle_alert_secs: int = 900
    idle_medium_secs: int = 1800
    idle_high_secs: int = 3600

    def __post_init__(self) -> None:
        if not self.speed_limits:
            raise ValueError("speed_limits must name at least one vehicle type")
        if not all(isinstance(limit, int) for limit in self.speed_limits.values()):
            raise ValueError("speed limits must be whole numbers of km/h")
        if min(self.jump_kmph, self.idle_gap_secs, self.idle_alert_secs) < 0:
            raise ValueError(
                "jump_kmph, idle_gap_secs and idle_alert_secs must not be negative"
            )
        if self.idle_medium_secs > self.idle_high_secs:
            raise ValueError("idle_medium_secs must not exceed idle_high_secs")

    @property
    def exact_high_speed_factor(self) -> Decimal:
        """The factor as a decimal, so that 1.15 times 100 is 115 and not 114.99999999999999."""
        return Decimal(str(self.high_speed_factor))


DEFAULT_RULES = Rules()
