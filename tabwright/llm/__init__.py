"""Operators that prepare text corpora for training language models.

Operators read only the columns listed in their docstrings, so extra input columns never collide with internal
ones. Unless documented otherwise, null text is treated as empty, null ids pass through like any other id,
duplicate rows are preserved, and empty input produces empty output.

Token id sequences are serialized as a single binary value of little-endian unsigned 32-bit integers.
"""
