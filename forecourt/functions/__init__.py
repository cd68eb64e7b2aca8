"""Column expressions for parsing partner data.

All expressions use Spark built-in functions. Malformed input returns null instead of raising an
error, and results are independent of the session time zone and ANSI mode.
"""
