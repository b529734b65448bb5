"""Text-corpus operators for preparing language-model training data.

Each module holds one operator with its own general interface, and one job
``(spark, tables_dir) -> DataFrame`` that applies it to the whole
``documents`` (or ``embeddings``) table.
"""
