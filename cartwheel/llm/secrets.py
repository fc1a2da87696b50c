"""Secret scans over all versions of all texts, with a ledger of what was scanned.

Content is addressed by its SHA-256, so a text that many paths or versions share
is scanned once, and a ledger remembers which rule versions each content was
scanned with. A later run scans only contents and rule versions it has not
seen, then joins the findings back to every path.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.frames import stored

SPAN = "struct<start:int,rank:int,rule:string,end:int>"
LEDGER = f"blob binary, rules array<string>, findings array<{SPAN}>"


@dataclass(frozen=True)
class Rule:
    """One kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Assignments of secrets, cloud access keys and long hex strings; then well-known token formats.
BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", "AKIA[A-Z0-9]+", least=18),
    Rule("hex", "[0-9a-f]{16,}"),
]
RULES = BASE_RULES + [
    Rule("private_key", "-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def each_once(items: Column) -> Column:
    """The distinct items, sorted. Equal ones are neighbours then, so one pass finds them."""
    return bound(F.array_sort(items), lambda s: F.filter(s, lambda x, i: (i == 0) | (x != F.get(s, i - 1))))


def scan(items: Column, carry: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]],
         last: Callable[[Column], Column] | None = None, block: int = 256) -> Column:
    """An array of type ``kind`` with what ``step`` gives for each item, as (next carry, output).

    ``last`` makes one more element of the final carry. Outputs are collected in
    blocks: adding each to one long array would copy all earlier ones every time.
    """
    empty, blocks = F.array().cast(f"array<{kind}>"), F.array().cast(f"array<array<{kind}>>")

    def add(state: Column, item: Column) -> Column:
        return bound(F.struct(*(c.alias(n) for c, n in zip(step(state["carry"], item), ("carry", "out")))),
                     lambda r: F.struct(r["carry"].alias("carry"), F.concat(state["out"], F.array(r["out"])).alias("out")))

    def add_block(state: Column, part: Column) -> Column:
        inner = F.aggregate(part, F.struct(state["carry"].alias("carry"), empty.alias("out")), add)
        return bound(inner, lambda r: F.struct(r["carry"].alias("carry"), F.concat(state["out"], F.array(r["out"])).alias("out")))

    def end(state: Column) -> Column:
        whole = F.flatten(state["out"])
        return whole if last is None else F.concat(whole, F.array(last(state["carry"])))

    parts = bound(items, lambda every: F.transform(F.sequence(F.lit(0), F.floor((F.size(every) - 1) / block).cast("int")),
                                                   lambda b: F.slice(every, b * block + 1, block)))
    return F.aggregate(parts, F.struct(carry.alias("carry"), blocks.alias("out")), add_block, end)


def spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of the rule's matches, leftmost first and without overlap, in code points."""
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    matched = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = matched if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    sizes = F.arrays_zip(*(F.transform(a, F.length).alias(n) for a, n in ((between, "before"), (matched, "all"), (judged, "judged"))))

    def step(at: Column, m: Column) -> tuple[Column, Column]:
        start = at + m["before"]
        end = start + F.coalesce(m["all"], F.lit(0))
        return end, F.when(m["judged"] >= rule.least, F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.key).alias("rule"), end.alias("end")))

    found = F.filter(scan(sizes, F.lit(0), SPAN, step), F.isnotnull)
    return F.when(text.rlike(rule.pattern), found).otherwise(F.from_json(F.lit("[]"), f"array<{SPAN}>"))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """All entries of a ledger folder; empty before its first run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(ledger)


def scanned(rows: DataFrame, text: Column, ledger: str, rules: list[Rule]) -> DataFrame:
    """(row, findings): each row as a struct beside the secrets found in its text."""
    spark = rows.sparkSession
    text = F.coalesce(text, F.lit(""))
    blob = F.unhex(F.sha2(text, 256)).alias("blob")
    wanted = F.array(*(F.lit(r.key) for r in rules))
    nothing = F.from_json(F.lit("[]"), f"array<{SPAN}>")
    # One copy of each text leaves each task, however many paths hold it.
    texts = rows.select(blob, text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    seen = read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
    unseen = (
        texts.join(seen, "blob", "left")
        .withColumn("rules", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
        .filter(F.size("rules") > 0)
    )
    found = [F.when(F.array_contains("rules", r.key), spans(F.col("text"), r, i)).otherwise(nothing)
             for i, r in enumerate(rules)]
    unseen.select("blob", "rules", F.concat(*found).alias("findings")).write.mode("append").parquet(ledger)

    current = F.filter("findings", lambda f: F.array_contains(wanted, f["rule"]))
    # Stored, so that the join below is free to split a text that very many paths hold.
    known = stored(
        read_ledger(spark, ledger).filter(F.size("findings") > 0)
        .groupBy("blob").agg(each_once(F.flatten(F.collect_list(current))).alias("findings")), "findings")
    whole = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row")
    return rows.select(whole, blob).join(known, "blob", "left").select(
        "row", F.coalesce("findings", nothing).alias("findings"))


def scan_secrets(versions: DataFrame, ledger: str, rules: list[Rule] = RULES, text_col: str = "text",
                 keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(*keys, findings): the secrets in every version of every text.

    ``versions`` has a row for each version of each path, told apart by
    ``keys``; other columns are not read. ``findings`` is sorted by start, then
    by the order of ``rules``, and holds (start, rank, rule, end) in code
    points. Null texts count as empty and have no findings; null keys and
    repeated rows are reported as they come. New scans are appended to the
    Parquet folder ``ledger``. A rule whose ``version`` was raised is scanned
    anew, and its older findings are no longer reported.
    """
    found = scanned(versions.select(*(F.col(f"`{c}`") for c in dict.fromkeys((*keys, text_col)))),
                    F.col(f"`{text_col}`"), ledger, rules)
    return found.select(*(F.col("row")[k].alias(k) for k in keys), "findings")


def redact_secrets(docs: DataFrame, ledger: str, rules: list[Rule] = RULES, text_col: str = "text",
                   mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mask``; null texts stay null.

    All columns are kept under their names, whatever these are.
    """
    text = F.col("row")[text_col]

    def masked(points: Column) -> Column:
        """The text, given as four bytes for each code point, with spans masked."""
        def between(start: Column, end: Column) -> Column:
            return F.decode(F.substring(points, start * 4 + 1, (end - start) * 4), "UTF-32")

        def step(at: Column, f: Column) -> tuple[Column, Column]:
            # An overlapping span continues the mask before it.
            return F.greatest(f["end"], at), F.when(f["start"] >= at, F.concat(between(at, f["start"]), F.lit(mask))).otherwise("")

        return F.array_join(scan(F.col("findings"), F.lit(0), "string", step, lambda at: between(at, (F.octet_length(points) / 4).cast("int"))), "")

    clean = F.when(F.size("findings") > 0, bound(F.encode(text, "UTF-32"), masked)).otherwise(text)
    return scanned(docs, F.col(f"`{text_col}`"), ledger, rules).select(
        *((clean if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))


def written_spans(findings: Column) -> Column:
    """Findings as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(
        ":", F.substring_index(f["rule"], "@", 1), f["start"], f["end"])), ",")


def secret_report(findings: DataFrame) -> DataFrame:
    """Counts per base rule, a digest of the base spans, and all spans as text."""
    def of(*rules: Rule) -> Column:
        return F.filter("findings", lambda f: f["rule"].isin([r.key for r in rules]))

    counts = [F.size(of(r)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return findings.select("doc_id", *counts, F.sha2(written_spans(of(*BASE_RULES)), 256).alias("base_sha256"),
                           written_spans(F.col("findings")).alias("spans"))
