"""Defaults shared by all jobs.

Business rules never use the system clock. Recency is measured against an explicit ``as_of`` date,
so reruns and backfills produce the same rows.
"""

from datetime import date

AS_OF = date(2024, 1, 31)
SEED = 42
