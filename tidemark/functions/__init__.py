"""Column expressions: lenient coercion, time parsing, JSON and text helpers.

Every function here returns a ``Column`` built from Spark's own functions, so
it runs inside whole-stage code generation with no Python on the executors.
"""
