"""Analyses over the review table: each takes DataFrames and returns a lazy DataFrame."""
