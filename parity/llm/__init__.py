"""Operators for preparing language-model training text, and the queries that run them.

Nothing else in ``parity`` imports this package. Each module holds one
operator with a general interface, and one query taking ``(spark, tables_dir)``
that applies it to the table it is meant for.
"""
