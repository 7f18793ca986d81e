"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages or pieces;
``queries`` applies them to stored tables.  Python code runs on Arrow batches
inside Spark tasks; Spark partitions, shuffles and writes the data.
"""
