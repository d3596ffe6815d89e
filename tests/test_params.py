import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flatfold.functions import params as P
from helpers import entry, source_df, source_row


@pytest.fixture(scope="module")
def bags(spark):
    rows = [
        source_row("e", 1, [entry("a", s="x"), entry("n", i=5), entry("d", d=2.5), entry("t", s=" 12 ")]),
        source_row("e", 2, None),
        source_row("e", 3, []),
        source_row("e", 4, [entry(None, s="k"), entry("a", i=9), entry("t", s="007")]),
        source_row("e", 5, [entry("t", s="1.5"), entry("d", d=float("nan")), entry("A", s="upper")]),
    ]
    return source_df(spark, rows)


def values(df, col):
    return [r[0] for r in df.orderBy("event_timestamp").select(col).collect()]


def test_slot_lookups(bags):
    assert values(bags, P.param_string("a")) == ["x", None, None, None, None]
    assert values(bags, P.param_int("a")) == [None, None, None, 9, None]
    assert values(bags, P.param_int("n")) == [5, None, None, None, None]
    d = values(bags, P.param_double("d"))
    assert d[0] == 2.5 and d[1:4] == [None, None, None] and math.isnan(d[4])


def test_lookup_is_case_sensitive(bags):
    assert values(bags, P.param_string("A")) == [None, None, None, None, "upper"]


def test_cast_int_null_and_raise(bags):
    assert values(bags, P.param_cast_int("t", on_error="null")) == [12, None, None, 7, None]
    with pytest.raises(PySparkException):
        bags.select(P.param_cast_int("t", on_error="raise")).collect()


def test_repeated_key(spark):
    df = source_df(spark, [source_row("e", 1, [entry("k", s="first"), entry("k", s="second")])])
    assert df.select(P.param_string("k", on_duplicate="first")).first()[0] == "first"
    with pytest.raises(PySparkException):
        df.select(P.param_string("k", on_duplicate="raise")).collect()


def test_session_keys(spark):
    df = source_df(spark, [source_row("e", 1, [entry("ga_session_id", i=11), entry("ga_session_number", i=2)])])
    assert tuple(df.select(*P.session_keys()).first()) == (11, 2)


@pytest.mark.parametrize(
    "s,i,d,kind",
    [
        ("12", None, None, "cast_int_value"),
        (" -7 ", None, None, "cast_int_value"),
        ("", None, None, "string_value"),
        ("1.5", None, None, "string_value"),
        ("1_000", None, None, "string_value"),
        ("１２", None, None, "string_value"),
        ("99999999999999999999", None, None, "string_value"),
        (None, 3, None, "int_value"),
        (None, None, 0.5, "double_value"),
        (None, None, float("nan"), None),
        (None, None, None, None),
    ],
)
def test_classify_value(spark, s, i, d, kind):
    df = spark.createDataFrame([(s, i, d)], "s string, i bigint, d double")
    assert df.select(P.classify_value(F.col("s"), F.col("i"), F.col("d"))).first()[0] == kind


def test_lookup_stays_in_codegen(bags):
    plan = bags.select(P.param_string("a"), P.param_cast_int("t", on_error="null"))._jdf.queryExecution().executedPlan().toString()
    assert "WholeStageCodegen" in plan or "*(" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
