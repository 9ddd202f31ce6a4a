"""Quality rules whose cutoffs come with a bound on how many good documents they reject."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termvault.session import materialize

SPACES = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

# Share of a document that each rule looks at; a document above the rule's cutoff is rejected.
RULES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "long_words": "word_chars / greatest(n_words, 1) / 100",
}
CUTOFFS = [i / 50 for i in range(1, 41)]


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column) -> Column:
    """Words inside five-word windows that occur twice or more, the first occurrence included."""

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda x, i: F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW))
        )
        return F.aggregate(
            steps, F.lit(0).cast("long"), lambda total, s: total + F.least(s, F.lit(WINDOW))
        )

    def repeated(order: Column) -> Column:
        """Starts of windows that have an equal neighbour in the order of their hashes."""

        def same(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(order, i)["h"] == x["h"], F.lit(False))

        return F.array_sort(
            F.transform(
                F.filter(order, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]
            )
        )

    def count(windows: Column) -> Column:
        order = F.array_sort(
            F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        )
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            let(order, lambda o: let(repeated(o), covered))
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    windows = F.transform(
        starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))
    )
    return F.when(F.size(words) > WINDOW, let(windows, count)).otherwise(F.lit(0))


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id, lang and the counts that the rules use, from every whole text.

    n_words, word_chars (code points in words), n_symbols, n_lines (with a word), n_dup_lines
    (equal to an earlier line) and n_repeat_words. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = let(
        F.array_remove(F.split(text, SPACES + "+"), ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
        ),
    )
    of_lines = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    symbols = F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))
    return documents.select(
        "doc_id",
        "lang",
        measured.alias("_words"),
        of_lines.alias("_lines"),
        symbols.cast("long").alias("n_symbols"),
    ).select("doc_id", "lang", "_words.*", "_lines.*", "n_symbols")


def binomial_tail(hits: Column, trials: Column, chance: float) -> Column:
    """P(X <= hits) for X binomial in ``trials`` with ``chance``: exact, summed from logarithms."""
    odds = F.log(F.lit(chance / (1 - chance)))
    first = trials * F.log(F.lit(1 - chance))
    steps = F.when(hits > 0, F.sequence(F.lit(1).cast("long"), hits)).otherwise(
        F.array().cast("array<bigint>")
    )
    return F.aggregate(
        steps,
        F.struct(first.alias("term"), F.exp(first).alias("total")),
        lambda sofar, i: let(
            sofar["term"] + F.log((trials - i + 1) / i) + odds,
            lambda term: F.struct(term.alias("term"), (sofar["total"] + F.exp(term)).alias("total")),
        ),
        lambda x: F.least(x["total"], F.lit(1.0)),
    )


def safe_cutoffs(
    statistics: DataFrame,
    labels: DataFrame,
    false_rejections: float,
    with_few_labels: float,
    error: float,
) -> DataFrame:
    """The lowest provably safe cutoff of each rule in each language.

    Of the good documents in ``labels`` (quality 1), a cutoff would reject some. It is safe if
    so few would be that unlikely with a true rate of ``false_rejections`` or more: the exact
    binomial probability is at most ``error``, shared out over the rules and languages tried.
    A lower cutoff rejects all that a higher one does, so the cutoffs of a rule are tested from
    the highest down to the first failure, which needs no further share for each of them.
    Where labels are too few to prove that rate, a cutoff that rejects none of the good ones is
    safe if they prove the rate ``with_few_labels``.

    Returns lang (null where documents have none), rule, cutoff; no row where nothing is proven,
    as with few labels.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    rules = F.explode(
        F.array(*(F.struct(F.lit(k).alias("rule"), F.expr(v).alias("share")) for k, v in RULES.items()))
    )
    held = statistics.join(good, "doc_id", "left_semi").select("lang", rules.alias("r"))
    # The counts above all cutoffs come from one small histogram per language and rule.
    passed = F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: c < F.col("r.share")))
    histogram = materialize(held.groupBy("lang", "r.rule", passed.alias("passed")).count())
    tests = len(RULES) * max(1, histogram.select("lang").distinct().count())
    tried = (
        histogram.groupBy("lang", "rule")
        .agg(F.sum("count").alias("n"), F.collect_list(F.struct("passed", "count")).alias("steps"))
        .select("*", F.posexplode(F.array(*map(F.lit, CUTOFFS))).alias("i", "cutoff"))
    )
    above = F.aggregate(
        F.filter("steps", lambda s: s["passed"] > F.col("i")),
        F.lit(0).cast("long"),
        lambda total, s: total + s["count"],
    )
    proven = binomial_tail(above, F.col("n"), false_rejections) <= error / tests
    spotless = (above == 0) & (F.pow(F.lit(1 - with_few_labels), F.col("n")) <= error / tests)
    return (
        tried.where(proven | spotless)
        .groupBy("lang", "rule")
        .agg(F.min("cutoff").alias("cutoff"))
    )


def judge_quality(
    documents: DataFrame,
    labels: DataFrame,
    false_rejections: float = 0.005,
    with_few_labels: float = 0.02,
    error: float = 0.05,
) -> DataFrame:
    """Judge every document by fixed base rules and by cutoffs learned from labels.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (fewer than 10 words, or over a fifth of them in repeated five-word windows), rejected_by
    (names of the learned rules that the document breaks) and kept. With probability
    1 - ``error``, no learned rule rejects more than ``false_rejections`` of the good documents
    of a language, or ``with_few_labels`` where labels can't prove less. With four languages the
    defaults take 1,151 and 286 good labels in each; in a language with fewer only the base rules
    decide.

    A null text counts as empty, so it fails. Repeated rows are judged alike; columns besides
    doc_id, text and lang are ignored.
    """
    statistics = materialize(text_statistics(documents))
    cutoffs = safe_cutoffs(statistics, labels, false_rejections, with_few_labels, error)
    # One row per language.
    by_language = cutoffs.groupBy("lang").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )
    broken = F.array_compact(
        F.array(
            *(F.when(F.expr(share) > F.col("cutoffs")[F.lit(rule)], F.lit(rule)) for rule, share in RULES.items())
        )
    )
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = statistics.alias("s").join(
        by_language.alias("c"), F.col("s.lang").eqNullSafe(F.col("c.lang")), "left"
    )
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        F.coalesce(broken, F.array().cast("array<string>")).alias("rejected_by"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))
