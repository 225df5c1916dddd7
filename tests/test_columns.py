from fractions import Fraction

from pyspark.sql import functions as F

from contrail.functions.columns import pct, signed_pct


def half_up(n, d):
    value = Fraction(100 * n, d)
    sign = -1 if value < 0 else 1
    return sign * float(int(abs(value) * 100 + Fraction(1, 2))) / 100


def test_pct_is_exact_half_up(spark):
    pairs = [(n, d) for d in range(1, 201) for n in range(0, d + 1)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.p for r in df.select("n", "d", pct("n", "d").alias("p")).collect()}
    assert all(got[(n, d)] == half_up(n, d) for n, d in pairs)


def test_pct_null_for_zero_denominator(spark):
    df = spark.createDataFrame([(0, 0), (3, 0)], "n long, d long")
    assert [r.p for r in df.select(pct("n", "d").alias("p")).collect()] == [None, None]


def test_signed_pct_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(-1, 8), (1, 8), (-1, 3)], "n long, d long")
    got = [r.p for r in df.select(signed_pct("n", "d").alias("p")).collect()]
    assert got == [-12.5, 12.5, -33.33]
    assert all(str(v) != "-0.0" for v in got)
    zero = spark.createDataFrame([(0, 7)], "n long, d long").select(signed_pct("n", "d").alias("p")).first().p
    assert str(zero) == "0.0"
