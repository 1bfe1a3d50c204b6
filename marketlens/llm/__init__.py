"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames. Python code
runs only inside tasks, on Arrow batches of bounded size; Spark partitions,
shuffles and stores everything between them.
"""
