"""Business rules: the desk's thresholds and SLAs."""

from dataclasses import dataclass
from decimal import Decimal

from tieout.labels import HIGH, LOW, MEDIUM

# Standard lot size: shares normally trade in multiples of this quantity.
BOARD_LOT = 100


@dataclass(frozen=True)
class Rules:
    """All thresholds used to assign labels. Operators accept an instance as ``rules`` and default to these values."""

    # Price differences above these thresholds are HIGH or MEDIUM priority.
    high_price_gap: Decimal = Decimal("1.00")
    medium_price_gap: Decimal = Decimal("0.10")

    # Minimum match rates, in percent, for GOOD and WARNING. A run below the floor fails its checks.
    good_rate: Decimal = Decimal(99)
    warning_rate: Decimal = Decimal(95)
    floor_rate: Decimal = Decimal(90)

    # Break resolution SLAs in elapsed hours, and the remaining hours at which a break is due soon.
    high_sla_hours: int = 4
    medium_sla_hours: int = 24
    low_sla_hours: int = 72
    due_soon_hours: int = 2

    # Action is required when the number of HIGH breaks exceeds this limit.
    tolerated_high_breaks: int = 10

    # Freshness warning and error thresholds, in hours since a feed's latest load.
    ageing_hours: int = 12
    stale_hours: int = 24

    def __post_init__(self) -> None:
        if not 0 <= self.medium_price_gap <= self.high_price_gap:
            raise ValueError(
                "price gaps must satisfy 0 <= medium_price_gap <= high_price_gap"
            )
        if self.warning_rate > self.good_rate:
            raise ValueError("warning_rate must not exceed good_rate")
        if not 1 <= self.ageing_hours <= self.stale_hours:
            raise ValueError(
                "freshness limits must satisfy 1 <= ageing_hours <= stale_hours"
            )

    @property
    def sla_hours(self) -> dict[str, int]:
        """SLA hours by priority."""
        return {
            HIGH: self.high_sla_hours,
            MEDIUM: self.medium_sla_hours,
            LOW: self.low_sla_hours,
        }


DEFAULT_RULES = Rules()
