"""Ranges of calendar days. Jobs take their dates as arguments and never read the clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """The days from ``start`` through ``end``, both included."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start on {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Read ``2026-01-02..2026-01-08``, or a single day."""
        start, _, end = text.partition("..")
        return cls(date.fromisoformat(start), date.fromisoformat(end or start))

    @classmethod
    def days_before(cls, run_date: date, days: int = 1) -> Period:
        """The last ``days`` complete days at ``run_date``; by default just yesterday."""
        return cls(run_date - timedelta(days), run_date - timedelta(1))

    def days(self) -> list[date]:
        """Every day of the period, in order."""
        return [
            self.start + timedelta(n) for n in range((self.end - self.start).days + 1)
        ]

    def covers(self, day: str = "event_date") -> Column:
        """Whether the date column lies in the period, in a form that reaches the scan."""
        return F.col(day).between(self.start, self.end)

    def flag(self, day: str = "day") -> Column:
        """1 on the period's days and 0 on all others."""
        return F.when(self.covers(day), 1).otherwise(0).cast("bigint")
