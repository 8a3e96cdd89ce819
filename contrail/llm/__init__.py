"""Operators that turn a raw document corpus into training data.

Each module holds one operator with a general interface (column names, thresholds and sizes
are arguments); :mod:`contrail.llm.queries` applies them to the stored tables.
"""
