"""Column expressions for parsing raw strings.

All expressions use built-in Spark functions. They do not raise on invalid input (unparseable values
become null) and do not depend on the session time zone or ANSI mode.
"""
