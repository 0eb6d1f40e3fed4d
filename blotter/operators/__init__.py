"""Dataset-agnostic DataFrame operators.

All operators assume that keys may be skewed: they aggregate or limit before shuffling,
and split a hot key's history into time buckets before sorting.
"""
