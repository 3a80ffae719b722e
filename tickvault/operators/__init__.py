"""DataFrame -> DataFrame building blocks.

* ``clean``    - completeness, one bar per key, raw-table rule violations
* ``features`` - day-windowed bar features and the next-close label
* ``timeline`` - per-instrument bounds, gaps, slices and rebasing
* ``sequence`` - order-dependent operators that stay parallel under skew
* ``lake``     - batch messages, the write-once landing rule, lake content
* ``ticks``    - tick validation, arrival order, lookback windows, delays
* ``serving``  - current rows, newest points and comparisons of the serving tables
"""
