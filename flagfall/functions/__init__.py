"""Scalar expressions defined as Spark SQL strings.

SQL strings compose in ``selectExpr``, ``where`` and ``expr``, can be declared before a session
exists, and need only one JVM call, whereas a ``Column`` tree needs one per node.
"""
