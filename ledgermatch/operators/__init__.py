"""Matching, pool, decision and dictionary operators over DataFrames."""
