"""Column expressions shared by the operators (see ``columns``)."""

from loadgate.functions import columns

__all__ = ["columns"]
