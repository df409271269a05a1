"""Reusable relational operators: DataFrame -> DataFrame, parameterised by columns."""
