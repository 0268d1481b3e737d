"""Column-level functions and the dealership rule tables."""

from dealerlake.functions import columns, rules

__all__ = ["columns", "rules"]
