"""Operators that turn a raw document table into training data for language models.

Every operator takes a DataFrame of documents and column names, and returns a
DataFrame; `queries` holds one ready-made job per operator over a folder of
tables.
"""
