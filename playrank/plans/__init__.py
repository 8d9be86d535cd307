"""Batch jobs that take a SparkSession and an input directory, compose operators and return a DataFrame.

Jobs that write tables also accept ``output_dir``, which defaults to a scratch directory.
"""
