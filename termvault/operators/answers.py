"""How lookups would have been answered by another state of the store.

Lookups are compared by their distinct keys first, so a code that takes a large share of the
requests costs no more than any other; each lookup then meets at most one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termvault.functions.text import strip_ws
from termvault.operators.merge import merge_by_hash
from termvault.operators.terms import lookup_day, newest_rows
from termvault.session import materialize
from termvault.spec import CORE


def _valid(row: str, day: str) -> F.Column:
    """Whether the term in a struct column is valid on a day; null if there is no term."""
    first, last = F.col(f"{row}.inicio_vigencia"), F.col(f"{row}.fim_vigencia")
    inside = first.isNotNull() & (first <= F.col(day)) & (last.isNull() | (last >= F.col(day)))
    return F.when(F.col(row).isNotNull(), inside)


def lookup_answer_changes(
    lookups: DataFrame, terms: DataFrame, staged: DataFrame, versao: str
) -> DataFrame:
    """Lookups that would get another answer once the ``staged`` core rows of a release are loaded.

    An answer is the newest row of the code. It changes if the code's validity on the requested day
    does, or its name by more than white space at the ends; a newer release alone changes nothing.
    Columns: ``lookup_id, day, tabela, codigo``, then ``versao, valid, termo`` each ``_before`` and
    ``_after``, null where the code is unknown. Only keys whose newest row changes are joined with
    the lookups. A lookup without table or code never has an answer, so it is never returned.
    """
    requested = lookups.select("tabela", "codigo").distinct()
    loaded = merge_by_hash(staged, terms, CORE, [versao]).drop("status")
    after = terms.where(F.col("versao") != versao).unionByName(loaded.select(*terms.columns))
    old, new = (
        newest_rows(rows, requested).select(
            "tabela", "codigo", F.col("found_versao").alias(f"versao_{when}"), F.col("row").alias(when)
        )
        for when, rows in (("before", terms), ("after", after))
    )
    moved = new.join(old, ["tabela", "codigo"], "left").where(~F.col("before").eqNullSafe(F.col("after")))
    answered = (
        lookups.select("lookup_id", lookup_day().alias("day"), "tabela", "codigo")
        .join(materialize(moved), ["tabela", "codigo"])
        .withColumns({"valid_before": _valid("before", "day"), "valid_after": _valid("after", "day")})
    )
    same_name = strip_ws(F.col("before.termo")).eqNullSafe(strip_ws(F.col("after.termo")))
    return answered.where(~F.col("valid_before").eqNullSafe(F.col("valid_after")) | ~same_name).select(
        "lookup_id", "day", "tabela", "codigo",
        "versao_before", "valid_before", F.col("before.termo").alias("termo_before"),
        "versao_after", "valid_after", F.col("after.termo").alias("termo_after"),
    )


def releases_in_force(days: DataFrame, terms: DataFrame) -> DataFrame:
    """``month, in_force`` for each month of ``days``: its newest release, or the first of all.

    Months and releases are ordered together; there are only as many rows as of both.
    """
    months = days.select(F.date_format("day", "yyyyMM").alias("month")).distinct()
    labels = terms.select(F.col("versao").alias("month"), F.col("versao").alias("label")).distinct()
    both = months.withColumn("label", F.lit(None).cast("string")).unionByName(labels)
    order = Window.orderBy("month")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = F.max("label").over(order)
    return (
        both.withColumn("in_force", F.coalesce(so_far, F.min("label").over(whole)))
        .where("label is null and month is not null")
        .select("month", "in_force")
    )


def lookup_as_published(lookups: DataFrame, terms: DataFrame) -> DataFrame:
    """Each lookup judged by the release that was in force on its day.

    Releases are cumulative, so days before the first one are judged by it. ``outcome`` is
    ``unknown`` (no release has the code), ``withdrawn`` (only earlier ones have it),
    ``unpublished`` (only later ones have it),
    ``not_valid`` on that day, or ``valid``. ``termo`` is the name in that release. Columns:
    ``lookup_id, day, in_force, outcome, termo``.
    """
    asked = lookups.select("lookup_id", lookup_day().alias("day"), "tabela", "codigo").withColumn(
        "month", F.date_format("day", "yyyyMM")
    )
    dated = asked.join(F.broadcast(releases_in_force(asked, terms)), "month", "left")
    keys = dated.select("tabela", "codigo", "in_force").distinct().where("tabela is not null and codigo is not null")
    first = (
        terms.join(keys, ["tabela", "codigo"], "left_semi").groupBy("tabela", "codigo").agg(F.min("versao").alias("first"))
    )
    held = terms.select(
        "tabela", "codigo", F.col("versao").alias("in_force"),
        F.struct("termo", "inicio_vigencia", "fim_vigencia").alias("row"),
    )
    known = keys.join(first, ["tabela", "codigo"]).join(held, ["tabela", "codigo", "in_force"], "left")
    outcome = (
        F.when(F.col("first").isNull(), "unknown")
        .when(F.col("row").isNull() & (F.col("first") < F.col("in_force")), "withdrawn")
        .when(F.col("row").isNull(), "unpublished")
        .when(_valid("row", "day"), "valid")
        .otherwise("not_valid")
    )
    return dated.join(materialize(known), ["tabela", "codigo", "in_force"], "left").select(
        "lookup_id", "day", "in_force", outcome.alias("outcome"), F.col("row.termo").alias("termo")
    )
