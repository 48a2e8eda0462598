"""Generic DataFrame transformations that take column names and assume no specific table.

Operators that accept `keys` process each distinct combination of key values as a separate group or
series, all in one job. Without keys, the entire input is treated as one group.
"""
