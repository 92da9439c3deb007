"""Prepare language model training data from web pages and documents.

Operators take DataFrames with `doc_id` and `text`, or with `html` or `url`. Those that return their
input rows preserve the other columns; an added column replaces any existing one of the same name.
"""
