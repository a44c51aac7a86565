"""Column-expression builders: pure functions from Columns to Columns.

Everything here compiles to Catalyst expressions (built-ins and higher-order
functions), so it stays inside whole-stage code generation on the JVM.
"""
