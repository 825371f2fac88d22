"""Operators that prepare text, page and embedding tables for training language models.

Each module holds one operator as a function from DataFrame to DataFrame;
``jobs`` applies them to a folder of tables.
"""
