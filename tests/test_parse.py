from pyspark.sql import functions as F

from skyroute.functions import parse


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_null_tokens_exact_match(spark):
    values = ["", "NA", "nan", "#N/A N/A", " nan", "Null", "NAN ", "JFK", None]
    got = _one_col(spark, values, parse.null_tokens)
    assert got == [None, None, None, None, " nan", "Null", "NAN ", "JFK", None]


def test_codes_strip_unicode_space_and_upper(spark):
    # tab, no-break space and ideographic space around the code
    values = [" jfk\t", " lax　", None, " ", "a b", "ǆx"]
    got = _one_col(spark, values, lambda c: parse.to_code(parse.null_tokens(c)))
    assert got[:5] == ["JFK", "LAX", "NAN", "", "A B"]
    assert got[5] == "ǅX".upper() or got[5] == "Ǆ" + "X"


def test_code_is_idempotent(spark):
    values = [" jfk\t", "NaN", " nan", "Abc"]
    once = _one_col(spark, values, lambda c: parse.to_code(parse.null_tokens(c)))
    twice = _one_col(spark, once, lambda c: parse.to_code(parse.null_tokens(c)))
    assert once == twice


def test_numbers_strict_syntax(spark):
    values = ["-9.00", "12", " 5 ", "1.", ".5", "+3e2", "30e-3", "1d", "2f", "$200", "1,024", "87%",
              "unknown", "****", "", "1e400", "NaN", "Infinity", None]
    got = _one_col(spark, values, parse.to_double)
    assert got == [-9.0, 12.0, 5.0, 1.0, 0.5, 300.0, 0.03, None, None, None, None, None,
                   None, None, None, None, None, None, None]


def test_only_digits_skip_the_strict_pattern(spark):
    plain, other = ["5", "-9.00", "+.5"], ["1-2", "1,5", "1_0", "1e5", " 5", "5d", "0x1p3", "9" * 300]
    assert _one_col(spark, plain + other, parse._digits_only) == [True] * len(plain) + [False] * len(other)


def test_white_space_around_plain_text_is_no_part_of_it(spark):
    edges = ["\n", "\t", "\u2028", "\u00a0"]
    assert _one_col(spark, ["5" + e for e in edges] + [e + "5" for e in edges], parse.to_double) == [5.0] * 8
    assert _one_col(spark, ["JFK" + e for e in edges] + [e + "JFK" for e in edges], parse.to_code) == ["JFK"] * 8


def test_whole_numbers(spark):
    values = ["2019", "2019.0", "19", "1.0", "1.5", "Q1", "", None, "-3"]
    assert _one_col(spark, values, parse.to_whole) == [2019, 2019, 19, 1, None, None, None, None, -3]


def test_clamp_flag(spark):
    values = [None, "-1", "0.5", "1", "2", "0.00", "1.00", "yes"]
    assert _one_col(spark, values, parse.clamp_flag) == [0, 0, 0, 1, 1, 0, 1, 0]


def test_truncate_flag(spark):
    values = [None, "0.9", "1.7", "2", "-1", "1.0", "true", "1e30"]
    got = _one_col(spark, values, parse.truncate_flag)
    assert got[:7] == [0, 0, 1, 2, -1, 1, 0]
    assert got[7] is not None


def test_iso_timestamps_only(spark):
    import datetime as dt

    values = ["2019-01-05", "2019-01-05 10:11:12", "2019-01-05T10:11:12", "2019-02-30", "3/2/2019",
              "2019-1-5", "2019", "not a date", "", None, "2019-01-05 24:00:00"]
    got = _one_col(spark, values, parse.to_timestamp_iso)
    assert got[:3] == [dt.datetime(2019, 1, 5), dt.datetime(2019, 1, 5, 10, 11, 12),
                       dt.datetime(2019, 1, 5, 10, 11, 12)]
    assert got[3:] == [None] * 8
