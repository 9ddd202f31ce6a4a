"""What became of each code: its documents, its changes and the codes that may follow it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termvault.functions.hashing import canonical_field
from termvault.operators.terms import discontinued_codes, latest_release_terms
from termvault.session import Scratch, materialize
from termvault.spec import CORE, EXTENSIONS, KEY, TARGETS

WORDS = r"[\p{L}\p{Nd}]+"


def term_documents(tables) -> DataFrame:
    """One document per code ever stored: its newest row, that row's attributes, all its releases.

    Attributes come from the same release as the row; where it has none the struct is null, even
    if an older release has some.
    """
    content = ["versao", *CORE.attributes]
    documents = (
        tables.termo.groupBy("tabela", "codigo")
        .agg(
            F.max_by(F.struct(*content), "versao").alias("newest"),
            F.sort_array(F.collect_set("versao")).alias("versoes"),
        )
        .select("tabela", "codigo", "newest.*", "versoes")
    )
    for spec in EXTENSIONS:
        own = tables.get(spec.name).select(*KEY, F.struct(*spec.attributes).alias(spec.name))
        documents = documents.join(own, list(KEY), "left")
    last = F.broadcast(tables.termo.agg(F.max("versao").alias("last")))
    return documents.join(last, F.col("versao") == F.col("last"), "left").select(
        "tabela", "codigo", "versao", F.col("last").isNotNull().alias("is_current"),
        "termo", "descricao", "inicio_vigencia", "fim_vigencia", "fim_implantacao",
        *(spec.name for spec in EXTENSIONS), "versoes",
    )


def attribute_change_log(tables) -> DataFrame:
    """Every column whose content differs between two consecutive releases of a code.

    White space around a text doesn't count, and neither do row hashes. Codes that only one of the
    two releases holds give no row. Each target is shuffled once, by code.
    """
    order = Window.orderBy("versao")  # one row per release
    releases = F.broadcast(
        tables.termo.select("versao").distinct().withColumn("from_versao", F.lag("versao").over(order))
    )
    by_code = Window.partitionBy("tabela", "codigo").orderBy("versao")
    log = None
    for spec in TARGETS:
        compared = F.array(
            *(
                F.when(
                    canonical_field(f"before.{c}") != canonical_field(c),
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col(f"before.{c}").cast("string").alias("old_value"),
                        F.col(c).cast("string").alias("new_value"),
                    ),
                )
                for c in spec.attributes
            )
        )
        own = (
            tables.get(spec.name)
            .join(releases, "versao")
            .withColumn("before", F.lag(F.struct("versao", *spec.attributes)).over(by_code))
            .where("before.versao = from_versao")
            .select(
                "from_versao",
                F.col("versao").alias("to_versao"),
                F.lit(spec.name).alias("target"),
                "tabela",
                "codigo",
                F.inline(F.array_compact(compared)),
            )
        )
        log = own if log is None else log.unionByName(own)
    return log


def _words(name: str) -> Column:
    """The distinct words of a name, sorted: runs of letters and digits in lower case."""
    found = F.regexp_extract_all(name, F.lit(WORDS), F.lit(0))
    return F.sort_array(F.array_distinct(F.transform(found, F.lower)))


def _best_matches(names: DataFrame, postings: DataFrame) -> DataFrame:
    """For names that look for matches under one ``word`` each: the best one and its likeness."""
    both = F.size(F.array_intersect("words", "other_words"))
    either = F.size("words") + F.size("other_words") - both
    # Sizes alone show that some can't reach the likeness already found.
    small, large = F.least("size", "other_size"), F.greatest("size", "other_size")
    return (
        names.join(postings, ["tabela", "word"])
        .where(small >= F.col("at_least") * large)
        .withColumn("similarity", both / either)
        .groupBy("tabela", "words")
        .agg(F.min(F.struct((-F.col("similarity")).alias("unlike"), "successor", "successor_termo")).alias("best"))
    )


def discontinued_code_successors(terms: DataFrame) -> DataFrame:
    """The current code of the same table with the most similar name, for each discontinued code.

    Names are compared as sets of words: those they share by those that either has; ties go to the
    smallest code. Names are looked up by their rarest known word first. What that finds is a lower
    bound, and whatever is better must hold one of a few more rare words: only these are looked up
    then, so common words matter only to names that have nothing better in common. Equal sets of
    words are compared once.
    """
    with Scratch(terms.sparkSession, "successors") as scratch:
        old = scratch.table(discontinued_codes(terms).select("tabela", "codigo", "termo", _words("termo").alias("words")))
        current = scratch.table(
            latest_release_terms(terms)
            .groupBy("tabela", _words("termo").alias("other_words"))
            .agg(F.min(F.struct("codigo", "termo")).alias("first"))
            .select(
                "tabela",
                "other_words",
                F.size("other_words").alias("other_size"),
                F.col("first.codigo").alias("successor"),
                F.col("first.termo").alias("successor_termo"),
            )
        )
        postings = current.withColumn("word", F.explode("other_words"))
        counts = postings.groupBy("tabela", "word").agg(F.count("successor").alias("uses"))
        rarity = Window.partitionBy("tabela", "words").orderBy("uses", "word")
        names = scratch.table(
            old.select("tabela", "words").distinct()
            .select("*", F.size("words").alias("size"), F.explode("words").alias("word"))
            .join(counts, ["tabela", "word"], "left")
            .withColumn("uses", F.coalesce("uses", F.lit(0)))
            .withColumn("place", F.row_number().over(rarity))
            .withColumn("first_known", F.min(F.when(F.col("uses") > 0, F.col("place"))).over(rarity.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        )
        first = _best_matches(
            names.where("place = first_known").withColumn("at_least", F.lit(0.0)), postings
        ).select("tabela", "words", (-F.col("best.unlike")).alias("at_least"))
        # A name this similar shares so many words that it holds one of the rarest few.
        needed = F.ceil(F.col("at_least") * F.col("size") - 1e-9)
        more = names.join(scratch.table(first), ["tabela", "words"]).where(
            (F.col("uses") > 0) & (F.col("place") <= F.col("size") - needed + 1)
        )
        best = _best_matches(more.withColumn("at_least", F.col("at_least") - 1e-9), postings)
        return materialize(
            old.join(best, ["tabela", "words"], "left").select(
                "tabela",
                "codigo",
                "termo",
                "best.successor",
                "best.successor_termo",
                F.coalesce(-F.col("best.unlike"), F.lit(0.0)).alias("similarity"),
            )
        )


def code_validity_timeline(terms: DataFrame, landed: DataFrame) -> DataFrame:
    """The days each stored code was valid by every edition of a release that holds it.

    ``terms`` are the stored editions, ``landed`` the core rows of landed releases; one that is
    stored already was republished. Columns ``tabela, codigo, versao, edition`` (``stored`` or
    ``landed``), ``valid_from`` and ``valid_until`` (null if open-ended; both null if no day
    counts), and ``moved``: on a republished code, whether either day differs from the stored
    edition, else null. Landed codes that were never stored are left out. Everything is found in
    one shuffle by code, whose groups hold at most two rows per release.
    """
    counts = F.col("inicio_vigencia").isNotNull() & (
        F.col("fim_vigencia").isNull() | (F.col("inicio_vigencia") <= F.col("fim_vigencia"))
    )
    days = [
        F.when(counts, F.col("inicio_vigencia")).alias("valid_from"),
        F.when(counts, F.col("fim_vigencia")).alias("valid_until"),
    ]
    stored, republished = (
        rows.select("tabela", "codigo", "versao", F.lit(edition).alias("edition"), *days)
        for edition, rows in (("stored", terms), ("landed", landed))
    )
    is_stored = F.col("edition") == "stored"
    stored_days = F.when(is_stored, F.struct("valid_from", "valid_until"))
    code = Window.partitionBy("tabela", "codigo")
    return (
        stored.unionByName(republished)
        .withColumn("ever_stored", F.max(is_stored).over(code))
        .where("ever_stored")
        .withColumn("before", F.max(stored_days).over(Window.partitionBy("tabela", "codigo", "versao")))
        .select(
            "tabela", "codigo", "versao", "edition", "valid_from", "valid_until",
            F.when(
                ~is_stored & F.col("before").isNotNull(),
                ~F.col("before").eqNullSafe(F.struct("valid_from", "valid_until")),
            ).alias("moved"),
        )
    )
