"""Operators that turn a text corpus into training data for language models.

They filter, deduplicate, mix, tokenise and pack documents. Nothing else in the library depends on
this package. The package's ``README.md`` describes each operator, and ``queries.py`` applies each
one to its input table.

Every operator selects its required columns by name before adding new ones, so extra input columns
cannot cause name collisions.
"""
