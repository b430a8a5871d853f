"""Job definitions. Each job takes ``(spark, data)`` and returns a DataFrame.

``data`` is a directory of tables and landed files, or a mapping from their names to DataFrames. Jobs
that write also take a ``warehouse`` directory, and those that depend on the calendar or business
rules take ``settings``. A ``sql`` directory next to a job holds the equivalent SQL used in tests.
"""
