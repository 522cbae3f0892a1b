"""Analytics on commission items across all runs.

Amounts are rounded to cents first. NaN and absolute values of 1e15 or more are treated as missing,
so that one corrupt value can't distort a total.
"""
