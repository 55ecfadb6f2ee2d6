"""Business rule thresholds and default job arguments."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

# Jobs never read the system clock, so reruns are deterministic. Pass `today` in production.
DEFAULT_TODAY = date(2025, 6, 1)
DEFAULT_TRAINING_END = date(2025, 1, 1)
DEFAULT_PROJECT_TYPE = "Tabletop"
DEFAULT_RANKING_SIZE = 7

# A refund can be requested up to and including this many days after the project's deadline.
REFUND_PERIOD_DAYS = 90

# The sign-up kinds that insert a row into each role table.
ROLE_KINDS = {"backers": ("BACKER", "BOTH"), "creators": ("CREATOR", "BOTH")}


@dataclass(frozen=True)
class SuperbackerPolicy:
    """Thresholds for qualifying as a superbacker.

    Attributes:
        recent_days: lookback window for deadlines, refund requests and decisions.
        min_projects: minimum number of recent successful projects backed to qualify by breadth.
        min_types: minimum number of distinct types among those projects.
        min_total: minimum amount pledged to recent successful projects to qualify by value.
    """

    recent_days: int = 30
    min_projects: int = 5
    min_types: int = 3
    min_total: Decimal = Decimal(1500)


SUPERBACKER_POLICY = SuperbackerPolicy()
