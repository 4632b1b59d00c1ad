"""Reports for downstream consumers: returns, yields, currency conversions and rankings.

Most first aggregate ticks to one row per security and day. The row count per security is then
bounded by the number of days, so windows partitioned by security are safe at any tick volume.
"""
