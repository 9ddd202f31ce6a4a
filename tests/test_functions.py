import datetime as dt

import pytest
from pyspark.sql import functions as F

from termvault.functions import canonical_text, content_hash, lenient_date, strip_label, strip_ws

GOLDEN = "b8c51b8a065d7b0564665a907d2ece4f61835c6b66c0453ac3b23ca1d4d53be1"
SCHEMA = (
    "termo string, descricao string, inicio_vigencia date, fim_vigencia date, "
    "fim_implantacao date"
)
COLS = ["termo", "descricao", "inicio_vigencia", "fim_vigencia", "fim_implantacao"]


def _hash(spark, *row):
    df = spark.createDataFrame([row], SCHEMA)
    return df.select(content_hash(COLS).alias("h")).first()["h"]


def test_golden_hash(spark):
    row = ("Consulta em consultório", None, dt.date(2009, 2, 13), None, dt.date(2010, 10, 15))
    assert _hash(spark, *row) == GOLDEN


def test_canonical_text(spark):
    row = ("Consulta em consultório", None, dt.date(2009, 2, 13), None, dt.date(2010, 10, 15))
    df = spark.createDataFrame([row], SCHEMA)
    text = df.select(canonical_text(COLS).alias("t")).first()["t"]
    assert text == "Consulta em consultório\x1f__NULL__\x1f2009-02-13\x1f__NULL__\x1f2010-10-15"


def test_padding_keeps_hash_and_content_changes_it(spark):
    base = ("Consulta em consultório", None, dt.date(2009, 2, 13), None, dt.date(2010, 10, 15))
    padded = ("\t Consulta em consultório 　",) + base[1:]
    empty_desc = (base[0], "") + base[2:]
    ended = base[:3] + (dt.date(2020, 1, 1),) + base[4:]
    literal_null = (base[0], "__NULL__") + base[2:]
    assert _hash(spark, *padded) == GOLDEN
    assert _hash(spark, *empty_desc) != GOLDEN
    assert _hash(spark, *ended) != GOLDEN
    assert _hash(spark, *literal_null) == GOLDEN


def test_strip_keeps_inner_spaces(spark):
    df = spark.createDataFrame([("\t  a  b  　\n",), ("\x1fx\x1c",)], "s string")
    out = [r[0] for r in df.select(strip_ws("s")).collect()]
    assert out == ["a  b", "\x1fx\x1c"]
    labels = [r[0] for r in df.select(strip_label("s")).collect()]
    assert labels == ["a  b", "x"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2012-10-10 00:00:00", dt.date(2012, 10, 10)),
        ("2012-10-10T00:00:00", dt.date(2012, 10, 10)),
        ("2012-10-10", dt.date(2012, 10, 10)),
        ("2012-1-5", dt.date(2012, 1, 5)),
        (None, None),
        ("", None),
        ("10/10/2012", None),
        ("41192", None),
        ("2012", None),
        ("2012-02-30", None),
        (" 2012-10-10", None),
        ("2012-13-01", None),
    ],
)
def test_lenient_date(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(lenient_date(F.col("raw")).alias("d")).first()["d"] == expected
