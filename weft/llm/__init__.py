"""Preparation of language-model training text: scoring, filtering, deduplication, mixing, encoding.

Every operator takes DataFrames and plain parameters. Next to each operator stands one function
of ``(spark, base_dir)`` that applies it to the whole landed ``documents`` or ``pages`` table.
"""
