"""Corpus preparation for language-model training data, as Spark jobs.

Each module holds one operator with its own general interface, and a thin
query of ``(spark, tables_folder)`` that applies it to a whole table.
"""
