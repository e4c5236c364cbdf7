"""Operators that turn raw documents, web pages and conversations into training data.

Operators take and return DataFrames. Unless documented otherwise, they return each input row once
with all its columns, and output columns overwrite input columns of the same name.
``queries`` applies each operator to the standard tables. Nothing outside this package imports it.
"""
