"""A/B test analysis of click-through rate.

A *unit* is a user within an arm (``exp_group``), with their ``likes``, ``views`` and ``ctr``. Units
are never collected to the driver: each method aggregates them into sums, moments or value counts.
"""
