"""Preparing text, web and chat data for language-model training, on Spark.

Each module holds one operator with its own general interface; ``jobs`` has
the ready-made jobs over a folder of tables. Nothing outside this package
imports it.
"""
