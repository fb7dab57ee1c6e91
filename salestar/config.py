"""Settings shared by the analytics: anchor year, retention horizons, thresholds and labels."""

from __future__ import annotations

from dataclasses import dataclass

# Labels written into the data.
SALE = "sale"
RETURN = "return"
REVIEW = "review"
UNKNOWN = "unknown"

# Lifecycle segments, in the priority order used to pick one.
SEGMENT_NEW = "new"
SEGMENT_RECURRING = "recurring"
SEGMENT_REACTIVATED = "reactivated"
SEGMENT_LOST = "lost"
SEGMENT_REFUNDED = "refunded"
SEGMENT_REVIEW = "review"

DEFAULT_ANCHOR_YEAR = 2024
DEFAULT_HORIZONS = (30, 60, 90, 120, 150, 180, 365)
DEFAULT_DISCOUNT_THRESHOLD = 33.33


@dataclass(frozen=True)
class ProfileSettings:
    """Parameters of the customer profile.

    anchor_year is the year called y0; y1 and y2 are the two years before it.
    horizons are the retention windows in days after the first purchase.
    threshold is the rounded discount share, in percent, from which a
    customer counts as discount-driven.
    """

    anchor_year: int = DEFAULT_ANCHOR_YEAR
    horizons: tuple[int, ...] = DEFAULT_HORIZONS
    threshold: float = DEFAULT_DISCOUNT_THRESHOLD
