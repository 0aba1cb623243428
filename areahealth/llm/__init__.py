"""Operators for preparing language-model training text.

Each module holds one operator with its own general interface; `queries` has the jobs that
apply them to whole tables. Nothing outside this package imports it.
"""
