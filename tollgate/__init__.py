"""tollgate: data-readiness gates, data-quality checks and pipeline-state analytics on Spark.

Every operator is a function from DataFrames to DataFrames. Expectations (sensors, checks,
cursors) are rows, so one Spark job evaluates a whole table of them; verdicts are rows too,
with a ``status`` of ``success``, ``pending`` or ``error``.
"""

from tollgate.functions.verdict import ERROR, PENDING, SUCCESS, GateFailed, require

__all__ = ["SUCCESS", "PENDING", "ERROR", "GateFailed", "require"]
