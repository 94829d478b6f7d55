"""Batch jobs, grouped by subject.

Each job is a function that takes a Spark session and the landing directory, with keyword
parameters for all other options. Jobs that write tables also accept an output location, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""
