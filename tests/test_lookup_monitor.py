"""Counting lookup outcomes over a stream that stops and goes on. Requests are made up."""

import datetime as dt

from termvault.spec import CORE
from termvault.streaming.lookups import lookup_outcome_monitor
from tests.builders import rows_of

LOOKUPS = "lookup_id bigint, requested_at timestamp_ntz, tabela string, codigo string, as_of_date date"
FIRST, LATE = dt.datetime(2026, 3, 2, 9), dt.datetime(2026, 1, 5, 23, 59)


def test_late_requests_count_on_their_day_across_restarts(spark, workdir):
    valid, ended = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    terms = spark.createDataFrame(
        [("1", "22", "7", "A", None, valid, None, None, "h"), ("1", "22", "8", "B", None, valid, ended, None, "h")], CORE.schema
    )
    arrived = f"{workdir}/arrived"

    def arrive(*rows):
        spark.createDataFrame(rows, LOOKUPS).coalesce(1).write.mode("append").parquet(arrived)

    def counted():
        stream = spark.readStream.schema(LOOKUPS).option("maxFilesPerTrigger", 1).parquet(arrived)
        return rows_of(lookup_outcome_monitor(spark, stream, terms, f"{workdir}/work"))

    arrive((1, FIRST, "22", "7", None), (2, FIRST, "22", "8", None), (3, FIRST, "22", "8", valid))
    arrive((4, FIRST, None, "7", None), (5, FIRST, "22", None, None))
    march, none = ("22", FIRST.date(), 4, 1, 1), (None, FIRST.date(), 1, 1, 0)
    assert counted() == [march, none]
    assert counted() == [march, none]  # nothing new
    arrive((6, LATE, "22", "07", None), (7, FIRST, "22", "7", None))
    assert counted() == sorted([("22", LATE.date(), 1, 1, 0), ("22", FIRST.date(), 5, 1, 1), none], key=repr)
