"""Data-quality checks on query results: truthiness, expected value, change against an earlier day.

Each check tests every row of its input, with ``by`` naming the group columns that are copied
through and not checked. A one-row input gives the answer for a single query result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.verdict import ERROR, SUCCESS

# Text that Python's float() accepts: decimal and exponent forms, inf, infinity and nan, with
# surrounding white space. Spark's own cast accepts more (such as a trailing "d"), so cells are
# screened with this pattern first.
FLOAT_TEXT = r"^\s*[+-]?((\d+(_\d+)*)?\.?\d+(_\d+)*([eE][+-]?\d+)?|\d+\.|inf|infinity|nan)\s*$"


def _parses_as_float(value) -> bool:
    if isinstance(value, bool):
        return False
    try:
        float(value)
        return True
    except (TypeError, ValueError):
        return False


def truthy(col: Column, dtype: T.DataType) -> Column:
    """Python truthiness of a cell: null, numeric zero, false and empty text or containers are falsy.

    NaN and the strings ``"0"`` and ``"false"`` are truthy, as in Python.
    """
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(col, F.lit(False))
    if isinstance(dtype, T.NumericType):
        return F.coalesce(col != F.lit(0), F.lit(False))
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return F.coalesce(col != F.lit(""), F.lit(False))
    if isinstance(dtype, T.BinaryType):
        return F.coalesce(F.length(col) > 0, F.lit(False))
    if isinstance(dtype, (T.ArrayType, T.MapType)):
        return F.coalesce(F.size(col) > 0, F.lit(False))
    return col.isNotNull()


def check_truthy(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pass each row when every non-``by`` cell is truthy; adds ``status``."""
    fields = [f for f in df.schema.fields if f.name not in set(by)]
    ok = F.lit(True)
    for f in fields:
        ok = ok & truthy(F.col(f"`{f.name}`"), f.dataType)
    return df.withColumn("status", F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(ERROR)))


def _as_python_text(col: Column, dtype: T.DataType) -> Column:
    """The cell as Python's ``str()`` would write it: None for null, True/False for booleans."""
    if isinstance(dtype, T.BooleanType):
        text = F.when(col, F.lit("True")).otherwise(F.lit("False"))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit("None"))


def _as_number(col: Column, dtype: T.DataType) -> Column:
    """The cell as a double when Python's float() would accept it, else null."""
    if isinstance(dtype, T.BooleanType):
        return col.cast("double")
    if isinstance(dtype, T.NumericType):
        return col.cast("double")
    text = col.cast("string")
    return F.when(text.rlike("(?i)" + FLOAT_TEXT), F.regexp_replace(F.trim(text), "_", "").try_cast("double"))


def value_matches(col: Column, dtype: T.DataType, pass_value, tolerance: float | None = None) -> Column:
    """Whether one cell meets the expected value.

    When the expected value parses as a float the comparison is numeric; a null or unparseable
    cell then fails. Otherwise the cell, written as Python text, must equal the expected text.
    With a tolerance ``t`` the cell passes when ``p*(1-t) <= x <= p*(1+t)``; the bounds are kept
    as written, so a negative expected value lets nothing pass.
    """
    if _parses_as_float(pass_value):
        p = float(pass_value)
        x = _as_number(col, dtype)
        if tolerance:
            lo, hi = p * (1 - tolerance), p * (1 + tolerance)
            ok = (x >= F.lit(lo)) & (x <= F.lit(hi))
        else:
            ok = x == F.lit(p)
        return F.coalesce(ok, F.lit(False))
    return _as_python_text(col, dtype) == F.lit(str(pass_value))


def check_value(df: DataFrame, pass_value, by: Sequence[str] = (), tolerance: float | None = None) -> DataFrame:
    """Pass each row when every non-``by`` cell meets ``pass_value``; adds ``status``."""
    fields = [f for f in df.schema.fields if f.name not in set(by)]
    ok = F.lit(True)
    for f in fields:
        ok = ok & value_matches(F.col(f"`{f.name}`"), f.dataType, pass_value, tolerance)
    return df.withColumn("status", F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(ERROR)))


def _ratio(cur: Column, base: Column, formula: str) -> Column:
    both = (cur != 0) & (base != 0)
    if formula == "max_over_min":
        r = F.greatest(cur, base).cast("double") / F.least(cur, base).cast("double")
    elif formula == "relative_diff":
        r = F.abs(cur - base).cast("double") / base.cast("double")
    else:
        raise ValueError(f"unknown ratio formula {formula!r}")
    return F.when(both, r)


def check_interval(
    df: DataFrame,
    metrics: Mapping[str, tuple[Column, float]],
    day: Column,
    by: Sequence[str] = (),
    days_back: int = 7,
    ignore_zero: bool = True,
    ratio_formula: str = "max_over_min",
    day_name: str = "day",
    long_form: bool = True,
) -> DataFrame:
    """Compare each metric per group and day with its value ``days_back`` days earlier.

    ``metrics`` maps a name to an aggregate expression and its threshold. The baseline of a day
    with no rows is the metric on empty input, here 0. The ratio is null when either side is 0,
    and the verdict is then ``ignore_zero``; otherwise the metric passes when the ratio is
    strictly below its threshold.

    The daily aggregate is computed once; the baseline is read from it through a range frame of
    exactly ``days_back`` days, so the input is scanned once and no self-join is needed.
    """
    back = abs(days_back)
    by = list(by)
    daily = df.groupBy(*by, day.alias(day_name)).agg(*[agg.alias(name) for name, (agg, _) in metrics.items()])
    w = (Window.partitionBy(*by).orderBy(F.unix_date(F.col(day_name))).rangeBetween(-back, -back))
    cols = [F.col(c) for c in by] + [F.col(day_name)]
    if long_form:
        with_base = daily.select(
            *cols,
            *[F.col(name) for name in metrics],
            *[F.coalesce(F.first(F.col(name)).over(w), F.lit(0)).alias(f"__base_{name}") for name in metrics],
        )
        rows = [
            F.struct(
                F.lit(name).alias("metric"),
                F.col(name).cast("long").alias("cur"),
                F.col(f"__base_{name}").cast("long").alias("baseline"),
                F.lit(float(threshold)).alias("threshold"),
            )
            for name, (_, threshold) in metrics.items()
        ]
        out = with_base.select(*cols, F.explode(F.array(*rows)).alias("m")).select(*cols, "m.*")
        ratio = _ratio(F.col("cur"), F.col("baseline"), ratio_formula)
        out = out.withColumn("ratio", ratio)
        ok = F.when(F.col("ratio").isNull(), F.lit(ignore_zero)).otherwise(F.col("ratio") < F.col("threshold"))
        return out.withColumn("status", F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(ERROR))).drop("threshold")
    (name, (_, threshold)), = metrics.items()
    out = daily.select(
        *cols,
        F.col(name).cast("long").alias("cur"),
        F.coalesce(F.first(F.col(name)).over(w), F.lit(0)).cast("long").alias("baseline"),
    )
    out = out.withColumn("ratio", _ratio(F.col("cur"), F.col("baseline"), ratio_formula))
    ok = F.when(F.col("ratio").isNull(), F.lit(ignore_zero)).otherwise(F.col("ratio") < F.lit(float(threshold)))
    return out.withColumn("status", F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(ERROR)))


def check_expected_days(df: DataFrame, expected: DataFrame, day: Column, by: Sequence[str], threshold: float) -> DataFrame:
    """Compare row counts with the day before on every day that ``expected`` names.

    ``expected`` has the columns ``by`` and ``day``. A day without rows is an error; one whose
    previous day has none passes. The ratio of the larger to the smaller count must stay below
    ``threshold``. Each daily count serves its own day and the next one, so ``df`` is read once.
    """
    daily = df.groupBy(*by, day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    own = F.struct("day", F.col("n").alias("cur"), F.lit(0).cast("long").alias("baseline"))
    following = F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("long").alias("cur"), F.col("n").alias("baseline"))
    counts = daily.select(*by, F.explode(F.array(own, following)).alias("d")).select(*by, "d.*")
    counts = counts.groupBy(*by, "day").agg(F.sum("cur").alias("cur"), F.sum("baseline").alias("baseline"))
    out = expected.select(*by, "day").distinct().join(counts, [*by, "day"], "left").fillna(0, ["cur", "baseline"])
    out = out.withColumn("ratio", _ratio(F.col("cur"), F.col("baseline"), "max_over_min"))
    ok = (F.col("cur") > 0) & (F.col("ratio").isNull() | (F.col("ratio") < threshold))
    return out.withColumn("status", F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(ERROR)))
