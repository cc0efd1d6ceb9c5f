"""Parameters the jobs use when they are run without arguments."""

import datetime as dt

# Reporting date of the portfolio snapshot: contracts are signed up to this day,
# and look-backs ("last 12 months", "last 30 days") are measured from it.
AS_OF = dt.datetime(2026, 6, 30)
