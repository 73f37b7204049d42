"""Column expressions. All use Spark's built-in functions and return null instead of raising on invalid input.

The larger ones take a column name and are written as a single SQL expression. Building them with the Column API would
take hundreds of JVM calls for every column of every feed, which for a short job costs more than the execution itself.
"""
