"""Exact ratios against Python's decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from apura.functions.exact import exact_ratio, percent_of


def expected_ratio(a: int, b: int, scale: int) -> Decimal:
    q = Decimal(a) / Decimal(b)
    return q.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def test_ratio_matches_decimal_rounding(spark):
    pairs = [(201, 20000), (19799, 20000), (1, 3), (2, 3), (5, 8), (131, 3), (0, 7), (10**12 + 1, 3), (-5, 8), (7, -2)]
    df = spark.createDataFrame(pairs, "a long, b long")
    out = df.select(
        "a", "b",
        exact_ratio("a", "b", 0).alias("r0"),
        exact_ratio("a", "b", 1).alias("r1"),
        exact_ratio("a", "b", 2).alias("r2"),
        percent_of("a", "b").alias("p"),
    ).collect()
    for r in out:
        assert r.r0 == expected_ratio(r.a, r.b, 0)
        assert r.r1 == expected_ratio(r.a, r.b, 1)
        assert r.r2 == expected_ratio(r.a, r.b, 2)
        assert r.p == expected_ratio(100 * r.a, r.b, 2)


def test_share_of_201_in_20000_rounds_up(spark):
    df = spark.createDataFrame([(201, 20000)], "a long, b long")
    assert str(df.select(percent_of("a", "b")).first()[0]) == "1.01"


def test_zero_or_null_denominator_gives_null(spark):
    df = spark.createDataFrame([(1, 0), (1, None)], "a long, b long")
    assert [r[0] for r in df.select(exact_ratio("a", "b", 2)).collect()] == [None, None]


def test_result_type(spark):
    df = spark.createDataFrame([(1, 3)], "a long, b long")
    assert dict(df.select(percent_of("a", "b").alias("p")).dtypes)["p"] == "decimal(38,2)"
