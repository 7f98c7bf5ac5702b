"""Analyses and table updates, organized by subject area.

Functions here take and return DataFrames. Each area's `queries` module applies them to the input
tables in a data folder.
"""
