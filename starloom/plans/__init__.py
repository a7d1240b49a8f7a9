"""Warehouse jobs and reports composed from the operators.

Functions taking ``(spark, staging_dir)`` are complete jobs over a folder of
staging tables; the others take DataFrames and can run on stored or lazy
inputs alike.
"""
