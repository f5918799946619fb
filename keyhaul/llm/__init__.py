"""Operators that prepare documents for training language models.

Each module holds one operator over DataFrames; ``jobs`` runs them over a
folder of tables.
"""
