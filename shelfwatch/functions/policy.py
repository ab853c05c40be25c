"""Business thresholds and result labels of the replenishment rules."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Policy:
    """Thresholds of the replenishment action and the transfer-donor signal.

    The defaults are the rules the stock analysts run today:

    * ``critical_segment``: segment whose empty series are replenished urgently.
    * ``urgent_days``: cover below this many days is urgent.
    * ``monitor_days``: cover from ``urgent_days`` to this value, inclusive, is watched.
    * ``excess_days``: cover above this value is excess stock.
    * ``donor_basis``: ``"units"`` picks the fullest site of an item that is
      empty at another site and holds more than ``donor_units``; ``"cover"``
      picks any series with more than ``donor_cover_days`` of cover.
    """

    critical_segment: str = "A"
    urgent_days: float = 5.0
    monitor_days: float = 15.0
    excess_days: float = 45.0
    donor_basis: str = "units"
    donor_units: float = 20.0
    donor_cover_days: float = 20.0

    def __post_init__(self) -> None:
        if self.donor_basis not in ("units", "cover"):
            raise ValueError(f"donor_basis must be 'units' or 'cover', not {self.donor_basis!r}")


DEFAULT_POLICY = Policy()


@dataclass(frozen=True)
class ReorderPolicy:
    """Inputs of the reorder-point rule.

    * ``lead_time_days``: days from placing an order to receiving it.
    * ``service_z``: safety factor per segment, the standard normal quantile of
      the cycle service level (A 99%, B 95%, C 90%, D 80%).
    * ``default_z``: factor for any other label, unclassified included; the
      95% level of B, because an unclassified item may well be critical.
    """

    lead_time_days: float = 7.0
    service_z: dict = field(default_factory=lambda: {"A": 2.33, "B": 1.65, "C": 1.28, "D": 0.84})
    default_z: float = 1.65

    def __post_init__(self) -> None:
        if self.lead_time_days <= 0:
            raise ValueError("lead_time_days must be positive")


DEFAULT_REORDER = ReorderPolicy()

# Weight of one stock-out row per segment when ranking where shortages hurt:
# A 4, B 3, C 2, D 1. Any other label, unclassified included, weighs 1.
STOCKOUT_WEIGHTS = {"A": 4, "B": 3, "C": 2, "D": 1}
DEFAULT_STOCKOUT_WEIGHT = 1


class Labels:
    """Result labels, kept in Portuguese as the published reports show them."""

    # Segment coverage status: classified, unclassified.
    CLASSIFIED = "segmentacao"
    UNCLASSIFIED = "sem segmentacao"
    # Current status of a series: out of stock, available.
    OUT_OF_STOCK = "em ruptura"
    AVAILABLE = "disponivel"
    # Replenishment actions: urgent, immediate, no consumption history,
    # monitor, excess stock, healthy stock.
    URGENT = "ressuprimento urgente"
    IMMEDIATE = "ressuprimento imediato"
    NO_HISTORY = "sem historico de consumo"
    MONITOR = "monitorar ressuprimento"
    EXCESS = "excesso de estoque"
    HEALTHY = "estoque saudavel"
    # Transfer signal: donor candidate, no clear opportunity.
    DONOR = "candidato a redistribuicao"
    NO_DONOR = "sem oportunidade clara"
