"""Operators that turn raw documents, web pages and embeddings into training data.

Each module holds one operator and a ``*_job(spark, tables_dir)`` function that applies it to a whole
stored table. Nothing else in the library imports this package.
"""
