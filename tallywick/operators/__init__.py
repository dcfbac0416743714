"""DataFrame-to-DataFrame transformations.

Input logs must have an ``event_date`` column, as returned by ``sources.logs``. To limit data skew,
raw rows are always aggregated before a window or shuffle join, which reduces even an account that
dominates a log to one row per day.
"""
