"""Scalar Spark SQL expression builders.

Each function takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where`` or
:func:`tillhouse.functions.sql.aliased_columns`. Rules and contracts are configuration that expands to thousands
of expression nodes; strings reach the JVM in one call instead of one call per node. The expressions never fail
on invalid input: values that cannot be parsed become null.
"""
