"""Run settings shared by the jobs.

Every read of the clock is an explicit ``as_of`` so that reruns give the
same answer. The defaults below are the settings the jobs ship with.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from ledgerlake.operators.financial import CLASS_A_SHARE, CLASS_B_SHARE, HOLDING_COST_RATE
from ledgerlake.operators.inventory import DEAD_STOCK_DAYS
from ledgerlake.operators.movement import WINDOW_DAYS
from ledgerlake.operators.warehouse import DEFAULT_CAPACITY


@dataclass(frozen=True)
class Settings:
    as_of: str = "2026-01-01T00:00:00Z"
    dead_stock_days: float = DEAD_STOCK_DAYS
    holding_cost_rate: float = HOLDING_COST_RATE
    default_capacity: int = DEFAULT_CAPACITY
    trend_window_days: int = WINDOW_DAYS
    class_a_share: float = CLASS_A_SHARE
    class_b_share: float = CLASS_B_SHARE
    lookback_days: int = 7
    csv_output: bool = True
    inventory_source_enabled: bool = True
    movement_source_enabled: bool = True
    # Instants of the two snapshots compared by the change-capture jobs.
    change_before: str = "2025-07-01T00:00:00Z"
    change_after: str = "2026-01-01T00:00:00Z"
    # Point in time of the as-of balance job.
    balances_as_of: str = "2025-07-01T00:00:00Z"
    audit_user: str = "etl"
    extra: dict = field(default_factory=dict)


DEFAULT = Settings()
