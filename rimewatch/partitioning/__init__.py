"""Exact, skew-aware per-series computation that never puts an unbounded series in one task.

Most series are small and need only one shuffle by sensor. A few, such as a test rig, can account
for a third of all rows. ``heavy`` detects these skewed series; ``blocks`` splits them for row-based
windows; ``runs`` and ``running`` merge results across block boundaries; ``quantiles`` computes
their medians by counting.
"""
