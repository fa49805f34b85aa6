"""Operators that turn a document corpus into language-model training data.

Each module is one operator with a general DataFrame interface and a thin
``*_job(spark, tables_dir)`` runner over the ``documents`` or ``pages`` table.
"""
