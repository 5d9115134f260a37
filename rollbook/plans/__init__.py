"""Batch jobs for student data. They take DataFrames and paths, and return DataFrames."""
