"""Operators: DataFrame -> DataFrame steps of the listing jobs."""
