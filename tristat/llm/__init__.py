"""Operators for preparing language-model training data.

Each module holds one operator with a general interface; ``queries`` applies
them to a folder of Parquet tables.
"""
