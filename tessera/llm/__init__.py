"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator and the job that applies it to a data folder.
Operators take DataFrames and column names, keep every input row unless their
purpose is to filter, and never pass a whole table through one task.
"""
