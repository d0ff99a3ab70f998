"""Audience analytics for set-top-box viewing data on Spark.

Operators take DataFrames and return DataFrames; jobs in ``viewlens.plans`` read the inputs from a folder, run the
operators and write their results.
"""
