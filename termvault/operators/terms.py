"""Queries over the serving store: lookups, joins, counts, validity, history and audits.

All of them span every stored release unless a release is given. Keys and table numbers are
compared exactly as text: no trimming, case folding or zero padding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termvault.functions.hashing import content_hash
from termvault.functions.text import strip_ws
from termvault.session import materialize
from termvault.spec import KEY, TARGETS

# The procedure table, whose open-ended codes are the documented "active terms" report.
PROCEDURE_TABLE = "22"

_VIEW_COLUMNS = ("versao", "tabela", "codigo", "termo", "inicio_vigencia", "fim_vigencia")


def _for_release(terms: DataFrame, versao: str | None) -> DataFrame:
    return terms if versao is None else terms.where(F.col("versao") == F.lit(versao))


def valid_on(day) -> F.Column:
    """A term is valid on ``day`` from its start day through its end day inclusive."""
    d = F.lit(day) if isinstance(day, dt.date) else day
    return (
        F.col("inicio_vigencia").isNotNull()
        & (F.col("inicio_vigencia") <= d)
        & (F.col("fim_vigencia").isNull() | (F.col("fim_vigencia") >= d))
    )


def active_terms(terms: DataFrame, versao: str | None = None, tabela: str = PROCEDURE_TABLE) -> DataFrame:
    """Codes of one table with no end of validity: ``versao, codigo, termo`` as stored."""
    return (
        _for_release(terms, versao)
        .where((F.col("tabela") == F.lit(tabela)) & F.col("fim_vigencia").isNull())
        .select("versao", "codigo", "termo")
    )


def term_lookup(lookups: DataFrame, terms: DataFrame) -> DataFrame:
    """Every stored row matching a lookup's table and code exactly, in every release.

    The store is matched against the distinct requested keys first. That result is written once,
    so Spark knows its size in bytes: it is broadcast to the lookups below the session's
    threshold, else joined by a shuffle in which adaptive execution splits a hot code.
    """
    requested = lookups.select("lookup_id", "tabela", "codigo")
    matches = (
        requested.select("tabela", "codigo")
        .distinct()
        .join(terms.select("versao", "tabela", "codigo", "termo", "descricao"), ["tabela", "codigo"])
    )
    return requested.join(materialize(matches), ["tabela", "codigo"]).select(
        "lookup_id", "versao", "tabela", "codigo", "termo", "descricao"
    )


def core_join_medicamento(terms: DataFrame, medicamento: DataFrame) -> DataFrame:
    return terms.join(medicamento, list(KEY)).select(
        "versao", "codigo", "termo", "apresentacao", "laboratorio"
    )


def core_join_opme(terms: DataFrame, opme: DataFrame) -> DataFrame:
    return terms.join(opme, list(KEY)).select(
        "versao",
        "codigo",
        "termo",
        "modelo",
        "fabricante",
        "registro_anvisa",
        "classe_risco",
        "nome_tecnico",
    )


def terms_per_table(terms: DataFrame) -> DataFrame:
    """Stored rows per table over all releases, largest first."""
    return (
        terms.groupBy("tabela")
        .agg(F.count(F.lit(1)).alias("terms"))
        .orderBy(F.desc("terms"), "tabela")
    )


def terms_per_release_table(terms: DataFrame) -> DataFrame:
    return terms.groupBy("versao", "tabela").agg(F.count(F.lit(1)).alias("terms"))


def end_date_share(terms: DataFrame) -> DataFrame:
    """Per release and table: rows, rows with an end of validity, and their share."""
    return (
        terms.groupBy("versao", "tabela")
        .agg(
            F.count(F.lit(1)).alias("terms"),
            F.count_if(F.col("fim_vigencia").isNotNull()).alias("ended"),
        )
        .withColumn("share", F.col("ended").cast("double") / F.col("terms").cast("double"))
    )


def latest_versao(terms: DataFrame) -> DataFrame:
    """One row, ``latest``: the greatest release label compared as text."""
    return terms.agg(F.max("versao").alias("latest"))


def latest_release_terms(terms: DataFrame) -> DataFrame:
    """Rows of the most recent release only."""
    latest = latest_versao(terms)
    return (
        terms.join(F.broadcast(latest), F.col("versao") == F.col("latest"))
        .select(*_VIEW_COLUMNS)
    )


def terms_valid_on_date(terms: DataFrame, day: dt.date, versao: str | None = None) -> DataFrame:
    return _for_release(terms, versao).where(valid_on(day)).select(*_VIEW_COLUMNS)


def current_valid_terms(terms: DataFrame, day: dt.date) -> DataFrame:
    return latest_release_terms(terms).where(valid_on(day))


def discontinued_codes(terms: DataFrame) -> DataFrame:
    """Codes some release published that the latest release no longer holds."""
    idx = F.broadcast(release_index(terms).select(F.col("versao").alias("last_versao"), "is_last"))
    per_key = terms.groupBy("tabela", "codigo").agg(
        F.max("versao").alias("last_versao"), F.max_by("termo", "versao").alias("termo")
    )
    return (
        per_key.join(idx, "last_versao")
        .where(~F.col("is_last"))
        .select("tabela", "codigo", "last_versao", "termo")
    )


def _classify(a_in, b_in, hash_a, hash_b):
    return (
        F.when(a_in.isNull(), F.lit("added"))
        .when(b_in.isNull(), F.lit("removed"))
        .when(~hash_a.eqNullSafe(hash_b), F.lit("changed"))
    )


def release_diff(terms: DataFrame, a: str, b: str) -> DataFrame:
    """Codes added, removed or changed between releases ``a`` and ``b``."""
    side_a = terms.where(F.col("versao") == F.lit(a)).select(
        "tabela", "codigo", F.col("row_hash").alias("hash_a"),
        F.col("termo").alias("termo_a"), F.lit(True).alias("a_in"),
    )
    side_b = terms.where(F.col("versao") == F.lit(b)).select(
        "tabela", "codigo", F.col("row_hash").alias("hash_b"),
        F.col("termo").alias("termo_b"), F.lit(True).alias("b_in"),
    )
    joined = side_a.join(side_b, ["tabela", "codigo"], "full_outer")
    change = _classify(F.col("a_in"), F.col("b_in"), F.col("hash_a"), F.col("hash_b"))
    return (
        joined.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("tabela", "codigo", "change", "hash_a", "hash_b", "termo_a", "termo_b")
    )


def release_index(terms: DataFrame) -> DataFrame:
    """``versao, idx, is_last``: position of each distinct release sorted as text.

    One row per release, so the window over all of them is tiny.
    """
    w = Window.orderBy("versao")
    return (
        terms.select("versao")
        .distinct()
        .withColumn("idx", F.row_number().over(w) - 1)
        .withColumn("is_last", F.col("idx") == F.count(F.lit(1)).over(Window.partitionBy()) - 1)
    )


def release_change_summary(terms: DataFrame) -> DataFrame:
    """Per consecutive release pair and table: added, removed, changed, unchanged keys.

    Rows are compared with the same key's last and next rows, so the store is shuffled once, by
    key. A row tells what its own release did to the key, and whether the next one removed it.
    """
    in_order = Window.orderBy("versao")  # one row per release
    releases = terms.select("versao").distinct().select(
        "versao",
        F.lag("versao").over(in_order).alias("earlier"),
        F.lead("versao").over(in_order).alias("later"),
    )
    of_key = Window.partitionBy("tabela", "codigo").orderBy("versao")
    rows = (
        terms.select("versao", "tabela", "codigo", "row_hash")
        .join(F.broadcast(releases), "versao")
        .withColumn("last", F.lag(F.struct("versao", "row_hash")).over(of_key))
        .withColumn("next", F.lead("versao").over(of_key))
    )

    def step(from_versao: str, to_versao: str, change: F.Column) -> F.Column:
        return F.struct(
            F.col(from_versao).alias("from_versao"),
            F.col(to_versao).alias("to_versao"),
            change.alias("change"),
        )

    arrival = (
        F.when(~F.col("last.versao").eqNullSafe(F.col("earlier")), F.lit("added"))
        .when(~F.col("last.row_hash").eqNullSafe(F.col("row_hash")), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    steps = F.array(
        F.when(F.col("earlier").isNotNull(), step("earlier", "versao", arrival)),
        F.when(
            F.col("later").isNotNull() & ~F.col("next").eqNullSafe(F.col("later")),
            step("versao", "later", F.lit("removed")),
        ),
    )
    return (
        rows.select("tabela", F.inline(F.filter(steps, lambda x: x.isNotNull())))
        .groupBy("from_versao", "to_versao", "tabela")
        .agg(
            *[
                F.count_if(F.col("change") == c).alias(c)
                for c in ("added", "removed", "changed", "unchanged")
            ]
        )
    )


def term_version_history(terms: DataFrame) -> DataFrame:
    """Maximal runs of consecutive releases in which a key keeps the same hash.

    Gaps-and-islands: within (tabela, codigo, row_hash), release index minus row number is
    constant along a run of consecutive releases. Each window holds one key's rows, at most one
    per release, so no window partition can grow with the data.
    """
    idx = F.broadcast(release_index(terms))
    rows = terms.select("versao", "tabela", "codigo", "termo", "row_hash").join(
        idx.select("versao", "idx"), "versao"
    )
    w = Window.partitionBy("tabela", "codigo", "row_hash").orderBy("idx")
    runs = rows.withColumn("run", F.col("idx") - F.row_number().over(w))
    return runs.groupBy("tabela", "codigo", "row_hash", "run").agg(
        F.min("versao").alias("first_versao"),
        F.max("versao").alias("last_versao"),
        F.min_by("termo", "idx").alias("termo"),
        F.count(F.lit(1)).alias("releases"),
    ).select("tabela", "codigo", "first_versao", "last_versao", "row_hash", "termo", "releases")


def newest_rows(terms: DataFrame, requested: DataFrame) -> DataFrame:
    """Per requested table and code: the latest release that holds it, and its row there."""
    return (
        terms.join(requested, ["tabela", "codigo"], "left_semi")
        .groupBy("tabela", "codigo")
        .agg(
            F.max("versao").alias("found_versao"),
            F.max_by(F.struct("termo", "inicio_vigencia", "fim_vigencia"), "versao").alias("row"),
        )
    )


def lookup_day() -> F.Column:
    """The day a lookup asks about: the one it names, else the day of the request."""
    return F.coalesce(F.col("as_of_date"), F.to_date(F.col("requested_at")))


def lookup_validity_audit(lookups: DataFrame, terms: DataFrame) -> DataFrame:
    """Per lookup: the latest release holding the code, and whether it was valid that day.

    The store is reduced to one row per key (its latest release) and to the requested keys;
    each lookup then matches at most one row of that result, which is written once and, by its
    size in bytes, broadcast or joined by a shuffle.
    """
    requested = lookups.select("tabela", "codigo").distinct()
    joined = lookups.select("lookup_id", "tabela", "codigo", lookup_day().alias("day")).join(
        materialize(newest_rows(terms, requested)), ["tabela", "codigo"], "left"
    )
    valid = F.when(
        F.col("found_versao").isNotNull(),
        F.col("row.inicio_vigencia").isNotNull()
        & (F.col("row.inicio_vigencia") <= F.col("day"))
        & (F.col("row.fim_vigencia").isNull() | (F.col("row.fim_vigencia") >= F.col("day"))),
    )
    return joined.select(
        "lookup_id",
        "day",
        "found_versao",
        F.col("row.termo").alias("termo"),
        valid.alias("valid"),
    )


def stored_hash_mismatch(tables) -> DataFrame:
    """Stored rows whose ``row_hash`` differs from the hash of their own content."""
    parts = []
    for spec in TARGETS:
        df = tables.get(spec.name).withColumn("expected", content_hash(spec.hashed))
        parts.append(
            df.where(~F.col("row_hash").eqNullSafe(F.col("expected"))).select(
                F.lit(spec.name).alias("target"), *KEY, "row_hash", "expected"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reload_retained_keys(staged, tables, versao: str) -> DataFrame:
    """Stored keys of ``versao`` that the staged reload no longer contains, per target."""
    parts = []
    for spec in TARGETS:
        stored = tables.get(spec.name).where(F.col("versao") == F.lit(versao))
        keys = staged.get(spec.name).where(F.col("versao") == F.lit(versao)).select(
            "tabela", "codigo"
        )
        parts.append(
            stored.join(keys, ["tabela", "codigo"], "left_anti").select(
                F.lit(spec.name).alias("target"), "tabela", "codigo"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



def _loose(col) -> F.Column:
    """A key spelling with edge white space and leading zeros removed (one digit kept)."""
    return F.regexp_replace(strip_ws(col), r"^0+(?=.)", "")


def lookup_near_misses(lookups: DataFrame, terms: DataFrame) -> DataFrame:
    """Lookups that match no stored key exactly, with the stored spellings they may mean.

    A miss is a lookup with a table and a code that no stored row holds exactly. Its
    suggestions are the stored (tabela, codigo) keys equal to it once edge white space and
    leading zeros are removed from both parts, sorted; ``status`` is ``variant`` when there is
    one, else ``unknown``. Suggestions are computed once per distinct missed key and joined
    back, so a code requested very often costs one row in the matching step.
    """
    keys = terms.select("tabela", "codigo").distinct()
    requested = lookups.where(F.col("tabela").isNotNull() & F.col("codigo").isNotNull())
    missed = (
        requested.select("tabela", "codigo").distinct().join(keys, ["tabela", "codigo"], "left_anti")
    )
    loose_keys = keys.select(
        _loose(F.col("tabela")).alias("lt"),
        _loose(F.col("codigo")).alias("lc"),
        F.struct(F.col("tabela"), F.col("codigo")).alias("suggestion"),
    )
    suggestions = (
        missed.select("tabela", "codigo", _loose(F.col("tabela")).alias("lt"), _loose(F.col("codigo")).alias("lc"))
        .join(loose_keys, ["lt", "lc"], "left")
        .groupBy("tabela", "codigo")
        .agg(F.array_sort(F.collect_list("suggestion")).alias("suggestions"))
    )
    return requested.join(materialize(suggestions), ["tabela", "codigo"]).select(
        "lookup_id",
        "tabela",
        "codigo",
        "suggestions",
        F.when(F.size("suggestions") > 0, F.lit("variant")).otherwise(F.lit("unknown")).alias("status"),
    )


def requested_codes_top(lookups: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested codes per table and month of request.

    Requests are counted per (tabela, month, codigo) with partial aggregation, then ranked
    within (tabela, month) by count, ties broken by code. Lookups without a table or code are
    not counted. Columns ``tabela, month, codigo, requests, rank``.
    """
    counted = (
        lookups.where(F.col("tabela").isNotNull() & F.col("codigo").isNotNull())
        .select("tabela", "codigo", F.date_format("requested_at", "yyyy-MM").alias("month"))
        .groupBy("tabela", "month", "codigo")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    w = Window.partitionBy("tabela", "month").orderBy(F.desc("requests"), "codigo")
    return (
        counted.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("tabela", "month", "codigo", "requests", F.col("rank").cast("int").alias("rank"))
    )
