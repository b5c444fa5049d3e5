"""Operators that turn web pages and documents into training data for language models.

All operators follow the same conventions. Null text is treated as empty. Ids may be null or duplicated, and every input
row is processed. An output column overwrites any existing column of the same name; other columns are unchanged.
"""
