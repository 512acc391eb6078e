"""Default run parameters of the named queries.

A run date (``as_of``) is the UTC day a scheduled job runs on; every job
sees only data that existed before it. The named queries default to one run
date in the middle of the recorded history, so every window they cut holds
data.
"""

from __future__ import annotations

import datetime as dt

DEFAULT_AS_OF = dt.date(2025, 7, 1)
