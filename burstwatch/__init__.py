"""Burst detection over streams of short public messages.

The package turns raw message records into per-minute counts, scores each
minute by comparing its short-term rate with the trailing long-term rate
(STA/LTA), reports and archives the minutes that burst, and ranks trending
hashtags and words.  Every job is a Spark DataFrame plan; the same column
expressions serve batch replays and Structured Streaming queries.
"""

from burstwatch.config import DetectorConfig

__all__ = ["DetectorConfig"]
