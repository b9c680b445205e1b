"""Column expressions: date keys, null fills, ids and the trade rating.

All are built from Spark's native functions, so they stay inside whole-stage
code generation and never leave the JVM.
"""
