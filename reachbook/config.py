"""Run parameters: markets, channels, fee rules, revenue and check thresholds.

Everything that the jobs treat as business configuration is an argument with
a default here, never a constant buried in an operator. The defaults describe
a care provider with five live markets and one planned market.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Market:
    """A market and the tokens that identify it inside a city or campaign name.

    ``planned`` markets appear on dashboards but are never matched.
    """

    id: str
    tokens: tuple[str, ...]
    planned: bool = False


@dataclass(frozen=True)
class Channel:
    """A reporting channel and the web channel groups that map to it."""

    id: str
    groups: tuple[str, ...] = ()
    online: bool = True


@dataclass(frozen=True)
class FeeRule:
    """Share of the agency fee given to a channel, spread by a weight column."""

    channel: str
    share: float
    weight: str


# Markets in match priority order, with their identifying tokens.
DEFAULT_MARKETS = (
    Market("kentucky", ("KY", "Louisville", "Lexington")),
    Market("ohio", ("OH", "Columbus", "Pickerington", "New Albany")),
    Market("colorado", ("CO", "Denver")),
    Market("texas", ("TX", "Austin")),
    Market("indiana", ("IN", "Indianapolis")),
    Market("minnesota", (), planned=True),
)

# Channels in match priority order with the web channel groups they claim;
# ``other`` is the fallback and counts as offline.
DEFAULT_CHANNELS = (
    Channel("paid_search", ("Paid Search", "Cross-network")),
    Channel("organic", ("Organic Search",)),
    Channel("gbp", ("Organic Search",)),
    Channel("direct", ("Direct", "Referral")),
    Channel("other", (), online=False),
)

FALLBACK_CHANNEL = "other"
AD_CHANNEL = "paid_search"
UNCLASSIFIED = "unclassified"

# Agency fee split: paid search by media spend, organic by leads.
DEFAULT_FEE_RULES = (
    FeeRule("paid_search", 0.60, "spend"),
    FeeRule("organic", 0.40, "leads"),
)

CADENCES = ("weekly", "monthly")


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one attribution run.

    ``as_of`` is the run date; every window is computed from it, never from
    the clock.
    """

    as_of: dt.date = dt.date(2026, 6, 29)
    cadence: str = "weekly"
    periods: int = 13
    markets: tuple[Market, ...] = DEFAULT_MARKETS
    channels: tuple[Channel, ...] = DEFAULT_CHANNELS
    fee_rules: tuple[FeeRule, ...] = DEFAULT_FEE_RULES
    monthly_fee: float = 22850.0
    weeks_per_month: float = 4.33
    revenue_per_np: float = 3500.0
    min_periods: int = 4
    lookback_days: int = 100
    cpl_benchmark: float = 66.02
    cpnp_ceiling: float = 600.0
    cpc_band: float = 0.15
    np_drop: float = -0.20
    roi_swing: float = 0.5
    drop_tolerance: float = 0.02
    multiplication_factor: float = 1.5
    share_tolerance: float = 0.01
    unclassified_tolerance: float = 0.05
    freshness_hours: float = 36.0
    whole_word_markets: bool = False

    def __post_init__(self):
        check_cadence(self.cadence)

    def with_(self, **changes) -> "RunConfig":
        return replace(self, **changes)

    @property
    def market_ids(self) -> tuple[str, ...]:
        return tuple(m.id for m in self.markets)

    @property
    def channel_ids(self) -> tuple[str, ...]:
        return tuple(c.id for c in self.channels)

    @property
    def online_channels(self) -> tuple[str, ...]:
        return tuple(c.id for c in self.channels if c.online)

    @property
    def fee_per_period(self) -> float:
        if self.cadence == "weekly":
            return self.monthly_fee / self.weeks_per_month
        return self.monthly_fee


def check_cadence(cadence: str) -> str:
    if cadence not in CADENCES:
        raise ValueError(f"unknown cadence {cadence!r}; expected one of {CADENCES}")
    return cadence
