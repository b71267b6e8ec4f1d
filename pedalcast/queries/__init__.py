"""Predefined queries over a data folder. Each takes a SparkSession and the folder path, and returns a DataFrame.

Queries that run a job create temporary tables in the shared checkpoint folder and return the job's published output.
"""
