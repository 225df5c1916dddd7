"""Column expressions used across Gold, audit and report operators.

Every helper returns a JVM-side ``Column`` so it stays inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-row lineage patterns: the ingest year is the 4 digits after the first
# "year=" followed by 4 digits, the ingest month the 2 digits after the first
# "month=" followed by 2 digits.
INGEST_YEAR_PATTERN = r"year=(\d{4})"
INGEST_MONTH_PATTERN = r"month=(\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def no_negative_zero(c: Column) -> Column:
    """Replace -0.0 by 0.0 so equal values compare and hash alike."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def half_up(c: Column | str, places: int = 2) -> Column:
    """Round a double half away from zero at ``places`` decimals.

    Spark rounds the shortest decimal text of the double, so an average such
    as 201/200 rounds to 1.01 like the exact rational would.
    """
    return no_negative_zero(F.round(_col(c).cast("double"), places))


def pct(num: Column | str, den: Column | str) -> Column:
    """100 * num / den rounded half-up to 2 places; NULL when den is 0.

    Both arguments are non-negative counts. The rounding is done in exact
    integer arithmetic: floor((20000 * num + den) / (2 * den)) / 100.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    q = n * 20000 + d
    two_d = d * 2
    hundredths = (q - q % two_d) / two_d
    return F.when(d > 0, hundredths / 100.0)


def signed_pct(num: Column | str, den: Column | str) -> Column:
    """Like :func:`pct` for a signed numerator, rounding half away from zero."""
    n = _col(num).cast("long")
    magnitude = pct(F.abs(n), den)
    return no_negative_zero(F.when(n < 0, -magnitude).otherwise(magnitude))


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` is TRUE (NULL counts as not TRUE), as bigint."""
    return F.count_if(cond)


def sum_when(cond: Column, value: Column | str) -> Column:
    return F.sum(F.when(cond, _col(value)))


def mean_when(cond: Column, value: Column | str, places: int = 2) -> Column:
    """Average of non-NULL ``value`` over rows where ``cond`` holds, rounded."""
    return half_up(F.avg(F.when(cond, _col(value))), places)


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of a month from year and month (strings or numbers).

    Invalid combinations give NULL instead of failing the query.
    """
    y = _col(year).cast("string").try_cast("int")
    m = _col(month).cast("string").try_cast("int")
    valid = y.between(1, 9999) & m.between(1, 12)
    return F.when(valid, F.make_date(y, m, F.lit(1)))


def ym_label(d: Column | str) -> Column:
    """``YYYY-MM`` text of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def ingest_year(path: Column | str) -> Column:
    """Ingest year from a file path; NULL (never empty) when absent."""
    return F.nullif(F.regexp_extract(_col(path), INGEST_YEAR_PATTERN, 1), F.lit(""))


def ingest_month(path: Column | str) -> Column:
    """Ingest month from a file path; NULL (never empty) when absent."""
    return F.nullif(F.regexp_extract(_col(path), INGEST_MONTH_PATTERN, 1), F.lit(""))


def attach_one_row(df, one_row):
    """Attach the columns of a one-row frame (a global aggregate) to every row.

    The one-row side is broadcast and matched on a constant key, so the join
    is a hash join against a single row.
    """
    key = "__one_row_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key, "inner")
            .drop(key))


def keep_if_any(df, one_row):
    """Rows of ``df`` when the one-row frame has a row, else nothing."""
    key = "__one_row_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.select(F.lit(1).alias(key))), key, "left_semi")
            .drop(key))
