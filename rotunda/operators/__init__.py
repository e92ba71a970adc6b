"""Generic, skew-resistant DataFrame operators with no legislation-specific logic.

A naive implementation of each would send all rows for a key to a single task. These operators
return exact results even when a hot key holds a large share of the rows.
"""
