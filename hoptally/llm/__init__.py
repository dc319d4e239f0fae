"""Operators that prepare text for training language models.

Nothing else in the library depends on this package. All operators follow these conventions:

- Null text is treated as an empty string, and an empty table produces an empty result with the usual schema.
- Text is always processed in full, regardless of length.
- Operators that add columns preserve all input rows and columns. An input column with the same name
  as an added column is overwritten; no other names are reserved.
"""
