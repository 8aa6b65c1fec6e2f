"""Structured Streaming jobs over the live feed.

The feed is delivered at least once and out of order. No job sets a watermark, because the rows a
watermark drops depend on arrival order. The output tables converge to the same result regardless of
arrival order, batch size or number of restarts.
"""
