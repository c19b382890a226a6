"""Transformations and checks that take DataFrames and return DataFrames."""
