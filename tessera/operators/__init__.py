"""Reusable relational building blocks over DataFrames."""
