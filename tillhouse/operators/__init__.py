"""Storage-agnostic DataFrame transformations.

Most are lazy. Those that reuse an intermediate result (exact quantile buckets, calendars, models)
materialize it eagerly in the shared checkpoint directory.
"""
