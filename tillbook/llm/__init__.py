"""Operators for preparing language-model training data.

Each module holds one operator: a function from DataFrames to DataFrames with its own
parameters. ``tillbook.llm.jobs`` applies them to a folder of stored tables.
"""
