"""Business rules of the replenishment engine.

Regions, channels, look-back windows and horizons are configuration rather than
code, so one function serves every region.  Company names, customer groups and
warehouse rules are not here: they are data (the ``channel_map`` and
``warehouse_rules`` tables) and are joined in by the operators.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

# Default run clock of the reports: the last day of the sales history, at noon.
DEFAULT_AS_OF = datetime(2026, 12, 31, 12, 0, 0)


@dataclass(frozen=True)
class Config:
    """Numeric rules and the names that shape the output columns.

    ``regions[0]`` is the anchor region: stock is only reported for items that
    hold at least one warehouse row counting for it.
    """

    regions: tuple[str, ...] = ("uae", "qat")
    channels: tuple[str, ...] = ("showroom", "ecommerce", "distribution")
    fast_months: int = 3
    slow_months: int = 6
    fast_horizon: int = 4
    slow_horizon: int = 10
    demand_horizons: tuple[int, ...] = (3, 4, 5, 6, 9)
    sort_horizon: int = 6
    shortage_horizon: int = 2
    reorder_min_units: float = 2.0
    reorder_cover_months: int = 2
    purchase_threshold: float = 1.0
    brand_code_length: int = 4
    currency: str = "AED"
    # Small lookup tables (channel map, warehouse flags, region totals) are
    # broadcast only when a row count proves them below this bound.
    broadcast_row_limit: int = 200_000

    @property
    def anchor(self) -> str:
        return self.regions[0]


DEFAULT_CONFIG = Config()
