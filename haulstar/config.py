"""Business constants shared by the models and reports."""

from __future__ import annotations

import datetime as _dt

# Detention: the first 120 minutes at a stop are free, each further minute is
# billed at 1.25 dollars.
DETENTION_GRACE_MINUTES = 120
DETENTION_RATE_PER_MINUTE = 1.25

# Customers at or below this margin after fuel are renegotiation candidates.
RENEGOTIATION_MARGIN = 0.05
# Customers below this share of their annual potential are under potential.
CAPTURE_THRESHOLD = 0.5

# States and territories outside the lower 48 that the city table leaves out.
EXCLUDED_STATES = ("AK", "HI", "PR", "VI", "GU", "MP", "AS")

# Lane types.
LOCAL = "local"
OVER_THE_ROAD = "over_the_road"


def resolve_as_of(as_of: _dt.date | str | None) -> _dt.date:
    """The reference date for ages and tenures; today (UTC) when not given."""
    if as_of is None:
        return _dt.datetime.now(_dt.timezone.utc).date()
    if isinstance(as_of, str):
        return _dt.date.fromisoformat(as_of)
    return as_of
