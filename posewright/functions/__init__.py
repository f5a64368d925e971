"""Expression builders that return Spark SQL strings for ``selectExpr``, ``where`` or ``F.expr``.

The expressions run in the JVM. They are built as strings because assembling a 148-column projection
from Column objects takes thousands of Py4J calls before execution starts.
"""
