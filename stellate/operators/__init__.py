"""Generic DataFrame operators: numbering, latest-row selection, constraint checks, table changes and rates.

They take column names as arguments and know nothing about banks or forums.
"""
