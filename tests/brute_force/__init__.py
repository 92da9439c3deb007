"""Pure-Python reference implementations of all exactly specified results, using no library code."""
