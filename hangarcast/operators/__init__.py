"""DataFrame transformations shared by jobs, reports and streams.

Tables may be heavily skewed towards one aircraft, file or aircraft-day. Operators therefore
aggregate before shuffling, and only apply per-aircraft windows to data that is already at
daily grain.
"""
