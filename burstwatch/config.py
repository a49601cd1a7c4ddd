"""Detector parameters."""

from __future__ import annotations

from dataclasses import dataclass

FORMULAS = ("sta_lta", "as_written")


@dataclass(frozen=True)
class DetectorConfig:
    """Parameters of the STA/LTA burst detector.

    tick_seconds: length of one scoring step (a tick); ticks are aligned to
        the Unix epoch.
    sta_seconds, lta_seconds: short and long window lengths, each a whole
        number of ticks; a window ends with the tick it scores.
    m, b: weight and floor of the long-term term.
    threshold: a tick is detected when its score is strictly above it.
    formula: "sta_lta" scores ``sta_rate / (m * lta_rate + b)`` with both
        rates in messages per minute; "as_written" scores the literal
        ``(m * (S / 60) + b) / L`` that fires in quiet hours.
    """

    tick_seconds: int = 60
    sta_seconds: int = 60
    lta_seconds: int = 3600
    m: float = 4.0
    b: float = 10.0
    threshold: float = 1.0
    formula: str = "sta_lta"

    def __post_init__(self) -> None:
        if self.tick_seconds <= 0:
            raise ValueError("tick_seconds must be positive")
        for name in ("sta_seconds", "lta_seconds"):
            value = getattr(self, name)
            if value <= 0 or value % self.tick_seconds:
                raise ValueError(f"{name} must be a positive multiple of tick_seconds")
        if self.lta_seconds < self.sta_seconds:
            raise ValueError("lta_seconds must be at least sta_seconds")
        if self.formula not in FORMULAS:
            raise ValueError(f"formula must be one of {FORMULAS}")

    @property
    def sta_ticks(self) -> int:
        return self.sta_seconds // self.tick_seconds

    @property
    def lta_ticks(self) -> int:
        return self.lta_seconds // self.tick_seconds

    def with_formula(self, formula: str) -> "DetectorConfig":
        return DetectorConfig(
            self.tick_seconds, self.sta_seconds, self.lta_seconds,
            self.m, self.b, self.threshold, formula,
        )


DEFAULT = DetectorConfig()

# The short test settings suggested for trying the detector by hand:
# 10 s ticks, a 60 s short window and a 180 s long window.
TEST_SETTINGS = DetectorConfig(tick_seconds=10, sta_seconds=60, lta_seconds=180)
