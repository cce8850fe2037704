"""Dates and cut points shared by the jobs.

All timestamps are naive (TIMESTAMP_NTZ).  The defaults describe the sales
sheets the library was written for: an observation window from 2010-01-01 to
2011-12-31, a holdout period from 2011-11-01, and a calibration end E one day
before the holdout start (midnight, so purchases later on that day give
recency above T, as the RFM rules allow).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Periods:
    window_start: dt.datetime = dt.datetime(2010, 1, 1)
    window_end: dt.datetime = dt.datetime(2011, 12, 31)
    holdout_start: dt.datetime = dt.datetime(2011, 11, 1)
    # Horizon of the holdout period used for validation, in days
    # (2011-10-31 00:00 to 2011-12-10 00:00).
    holdout_days: int = 40

    @property
    def calibration_end(self) -> dt.datetime:
        return self.holdout_start - dt.timedelta(days=1)


@dataclass(frozen=True)
class Segmentation:
    gone_below: float = 0.2
    at_risk_below: float = 0.5
    high_value_quantile: float = 0.75


@dataclass(frozen=True)
class JobConfig:
    periods: Periods = field(default_factory=Periods)
    segmentation: Segmentation = field(default_factory=Segmentation)
    pseudo_label_threshold: float = 0.5
    inactivity_days: int = 90
    home_country: str = "United Kingdom"
    horizons_weeks: tuple[int, ...] = (4, 13, 26, 52)
    clv_weeks: int = 52
    # The day after the last sale, for scores of the current customer base.
    as_of: dt.datetime = dt.datetime(2011, 12, 10)


DEFAULT = JobConfig()
