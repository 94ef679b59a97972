"""Verdict vocabulary and the one action that turns failed verdicts into a failed job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUCCESS = "success"
PENDING = "pending"
ERROR = "error"


class GateFailed(RuntimeError):
    """Raised by :func:`require` when some verdict rows are ``error``."""

    def __init__(self, message: str, sample: list):
        super().__init__(message)
        self.sample = sample


def status_of(success: Column, error: Column | None = None) -> Column:
    """``error`` where ``error`` holds, else ``success`` where ``success`` holds, else ``pending``."""
    out = F.when(success, F.lit(SUCCESS)).otherwise(F.lit(PENDING))
    if error is not None:
        out = F.when(error, F.lit(ERROR)).otherwise(out)
    return out


def pass_fail(ok: Column) -> Column:
    """``success`` when ``ok`` is true, ``error`` when it is false or null."""
    return F.when(F.coalesce(ok, F.lit(False)), F.lit(SUCCESS)).otherwise(F.lit(ERROR))


def require(verdicts: DataFrame, status_col: str = "status", sample_size: int = 20) -> None:
    """Fail when any verdict is ``error``.

    Only a bounded sample of failing rows reaches the driver; the count is one aggregate.
    """
    failing = verdicts.filter(F.col(status_col) == ERROR)
    sample = failing.limit(sample_size).collect()
    if sample:
        n = failing.count()
        raise GateFailed(f"{n} verdict rows are {ERROR}", [r.asDict() for r in sample])
