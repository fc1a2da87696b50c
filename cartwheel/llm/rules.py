"""Quality rules whose cutoffs are certified on labelled documents.

A text is as *severe* as the worst of its measures, each in its own unit, and is
rejected beyond a cutoff. A cutoff is used only if labelled good documents
prove, with an exact binomial bound, that it rejects few good documents of its
stratum. Cutoffs are tested from the mildest on, up to the first that fails:
in such a fixed sequence every test may use the whole level. The level is shared
among the strata, so the chance of any wrong certificate stays below it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.frames import stored

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Candidate cutoffs of the severity.
CUTOFFS = [0.01, 0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
#: Shares of a text's characters, lines or words, and the share that counts as a severity of 1.
#: Prose has hardly any symbols or exclamation marks, but often some capitals and repeated lines.
MEASURES = {"symbols": 0.25, "capitals": 1.0, "exclamations": 0.25, "repeated_lines": 1.0, "repeated_words": 1.0}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also inside nested lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def without(text: Column, letters: str) -> Column:
    return F.translate(text, letters, "")


def repeated_words(words: Column, window: int = 8) -> Column:
    """Words inside runs of ``window`` words that occur twice or more in the array."""
    def hashes(codes: Column) -> Column:
        starts = F.when(F.size(codes) >= window, F.sequence(F.lit(1), F.size(codes) - (window - 1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(codes, i, window)))

    def starts_of_repeats(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))),
            lambda x: x["i"])))

    def width(starts: Column) -> Column:
        each = F.transform(starts, lambda at, k: F.coalesce(F.least(F.get(starts, k + 1) - at, F.lit(window)), F.lit(window)))
        return F.aggregate(each, F.lit(0), lambda a, b: a + b)

    runs = let(F.transform(words, lambda w: F.xxhash64(w)), hashes)
    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), let(starts_of_repeats(r), width)).otherwise(0))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """(doc_id, stratum, counts, base_failed, measures) for every text; null texts have no words."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(without(line, SPACE)) > 0)
    counted = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        F.coalesce(F.col(f"`{stratum_col}`").cast("string"), F.lit("")).alias("stratum"),
        F.length(without(text, SPACE)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(lines, F.size).alias("n_lines"),
        (F.length(text) - F.length(without(text, CAPITALS))).alias("n_capitals"),
        (F.length(text) - F.length(without(text, "!"))).alias("n_exclamations"),
        let(F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words"))).alias("words"),
    ).select("*", "words.*").drop("words")

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    parts = [share("n_symbols", "word_chars"), share("n_capitals", "word_chars"), share("n_exclamations", "word_chars"),
             share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words")]
    return counted.select(
        "doc_id", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"),
        F.struct(*(p.alias(m) for p, m in zip(parts, MEASURES))).alias("measures"))


def log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series at n + 8, exact to about 1e-13."""
    x = n + F.lit(9.0)
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x ** 5)
    for k in range(1, 9):
        series = series - F.log(n + F.lit(float(k)))
    return series


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X binomial(n, rate), for k below the mean; 1 from the mean on.

    Terms fall at least geometrically below k, so a number of them that grows
    with the root of the mean holds all but a part of 1e-16.
    """
    k, n = k.cast("double"), n.cast("double")
    top = log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * F.log(F.lit(rate)) + (n - k) * F.log1p(F.lit(-rate))
    steps = F.least(k, F.ceil(12 * F.sqrt(n * rate)) + 100).cast("int")

    def step(state: Column, j: Column) -> Column:
        at = k - j + 1
        term = state["term"] * at * (1 - rate) / ((n - at + 1) * rate)
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    sums = F.aggregate(F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>")),
                       F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")), step, lambda s: s["sum"])
    return F.when(k >= n * rate, F.lit(1.0)).otherwise(F.exp(top) * sums)


def severity() -> Column:
    """The largest measure of a text, each in units of its own."""
    return F.greatest(*(F.col("measures")[m] / unit for m, unit in MEASURES.items()))


def certified_cutoffs(measured: DataFrame, labels: DataFrame, false_rejection: float = 0.02, level: float = 0.05,
                      label_col: str = "quality") -> DataFrame:
    """(stratum, cutoff): the severity beyond which texts of each stratum may be rejected.

    With probability 1 - ``level``, at most ``false_rejection`` of the good
    documents of any stratum are rejected. Among the certified cutoffs, the one
    that catches the most bad documents for the fewest good ones is taken, and
    none if it catches no bad ones. Documents with null or conflicting labels
    are left out. About 220 good labels certify a cutoff that rejects none of them.
    """
    verdict = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label_col).alias("label")).groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("other")).filter("label = other and label in (0, 1)")
    labelled = measured.filter("not base_failed").join(verdict, "doc_id").select("stratum", "label", severity().alias("severity"))
    beyond = [F.count_if((F.col("severity") > c) & (F.col("label") == label)) for c in CUTOFFS for label in (1, 0)]
    tests = [F.struct(F.lit(c).alias("cutoff"), good.alias("good"), bad.alias("bad")) for c, good, bad in zip(CUTOFFS, beyond[::2], beyond[1::2])]
    totals = labelled.groupBy("stratum").agg(
        F.count_if(F.col("label") == 1).alias("n_good"), F.count_if(F.col("label") == 0).alias("n_bad"), F.array(*tests).alias("tests"))
    strata = totals.agg(F.count("*").alias("strata"))  # one row
    tried = totals.crossJoin(F.broadcast(strata)).select("stratum", "n_good", "n_bad", "strata", F.inline("tests")).withColumn(
        "chance", binomial_tail(F.col("good"), F.col("n_good"), false_rejection))
    milder = Window.partitionBy("stratum").orderBy(F.desc("cutoff"))
    gain = F.try_divide("bad", "n_bad") - 10 * F.try_divide("good", "n_good")
    return (
        tried.withColumn("worst", F.max("chance").over(milder))
        .filter((F.col("worst") <= level / F.col("strata")) & (F.col("bad") > 0) & (gain > 0))
        .groupBy("stratum").agg(F.max_by("cutoff", F.struct(gain, "cutoff")).alias("cutoff")))


def judge_quality(docs: DataFrame, labels: DataFrame, false_rejection: float = 0.02, level: float = 0.05,
                  id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """One verdict per document: its counts, ``base_failed`` and ``kept``.

    Fixed rules fail texts of fewer than 20 words and texts with over 30 percent
    of their words in repeated runs of eight. The others pass unless
    their severity exceeds the cutoff certified for their stratum; where labels
    are too few to certify one, nothing more is rejected. Null and empty texts fail; a null
    stratum is a stratum of its own; repeated rows are each judged.
    """
    measured = stored(text_measures(docs, id_col, text_col, stratum_col), "measures")
    cutoffs = certified_cutoffs(measured, labels, false_rejection, level)
    rejected = F.coalesce(severity() > F.col("cutoff"), F.lit(False))
    return measured.join(cutoffs, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~rejected).alias("kept"))
