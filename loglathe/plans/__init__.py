"""Batch jobs, grouped by purpose.

A job is a function that takes DataFrames. Its `run_<name>(spark, data_dir)` entry point runs it
with default settings on the tables in a data folder. Entry points that write files also take a
`work_dir`; without one they write to a temporary folder that is deleted when the application exits.
"""
