"""Run parameters shared by the layer builds.

The warehouse is built as of a fixed run date, so that a rerun over the same
inputs gives identical tables.  Pass other values to build as of another date.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2025, 1, 1)
"""Birth dates after this day are treated as invalid; ages are measured at it."""

LOADED_AT = dt.datetime(2025, 1, 1, 0, 0, 0)
"""Load time stamped on every silver row."""

ERROR_BUDGET = 10
"""Most rejected lines a landing file may hold and still load."""
