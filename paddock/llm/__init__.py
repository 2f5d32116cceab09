"""Operators that turn a raw corpus into training data: cleaning, scoring, deduplication, mixing and packing.

Unless an operator documents otherwise, edge cases are handled as follows:

- Null text is treated as empty, and text is never truncated.
- Rows with a null id cannot be identified in the output and are dropped.
- Rows with the same id are treated as one document; if they differ, the one that sorts highest is used.
- Columns that an operator does not reference are ignored, regardless of their names.
- Empty input yields an empty result with the usual schema.
"""
