"""Operators that turn a raw text corpus into training data.

Each module is one operator with a DataFrame in, DataFrame out interface:
``line_quality``, ``simhash``, ``packing``, ``line_runs``, ``reply_trees``,
``language``, ``substrings``, ``secret_scan``, ``nearest`` and ``mixing``.
``jobs`` applies them to whole tables.
"""
