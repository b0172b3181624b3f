"""DataFrame transformations that do not read or write tables.

Events are always pre-aggregated before being shuffled for a join or window. This limits data skew:
a hot user or post key reaches the next stage as one row per task and period.
"""
