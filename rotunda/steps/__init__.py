"""Individual steps of the refresh, each runnable on a directory of input tables.

When a bill or legislator is missing from a report, inspect each step's output to find where the
row was dropped. The steps call the same code as the refresh.
"""
