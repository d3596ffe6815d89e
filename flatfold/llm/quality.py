"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. Its measurements and one failure bit per rule are the
ledger; a policy is a set of rules under a version, applied later by masking the bits. Changing a
policy, or asking what one rule costs, therefore never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatfold.llm.storage import stored
from flatfold.llm.words import WORD_BREAKS, split_words, without

SYMBOLS = "#*$%&|<>"

#: Failure condition of each rule over the measurements. A rule keeps its place for good, since
#: its place is its bit; new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * word_chars",
    "duplicate_lines": "n_lines >= 4 and 100 * n_dup_lines > 40 * n_lines",
    "long_words": "word_chars > 20 * n_words",
}
BASE_RULES = ("few_words", "repeated_windows")
#: The rules that reject a document, by policy version.
POLICIES = {1: BASE_RULES, 2: tuple(RULES)}
LATEST_POLICY = max(POLICIES)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def mask_of(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << place for place, rule in enumerate(RULES) if rule in rules)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value bound to a lambda, so that it is evaluated once wherever the
    optimizer moves the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _covered_words(windows: Column) -> Column:
    """Words inside the three-word windows whose hash occurs at least twice in ``windows``.

    Sorting (hash, place) brings equal windows together; each window found beside an equal one
    then covers the words up to the next such window, three at most.
    """
    placed = F.sort_array(F.transform(windows, lambda hashed, place: F.struct(hashed.alias("hashed"), place.alias("place"))))

    def repeats(around: Column) -> Column:
        return F.filter(
            around,
            lambda window, at: F.coalesce(F.get(around, at - 1)["hashed"] == window["hashed"], F.lit(False))
            | F.coalesce(F.get(around, at + 1)["hashed"] == window["hashed"], F.lit(False)),
        )

    def total(places: Column) -> Column:
        steps = F.transform(places, lambda place, at: F.least(F.lit(3), F.coalesce(F.get(places, at + 1) - place, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda covered, step: covered + step)

    return _once(placed, lambda around: _once(F.sort_array(F.transform(repeats(around), lambda window: window["place"])), total))


def _windows(hashes: Column) -> Column:
    """Hashes of all windows of three neighbours."""

    def shifted(by: int) -> Column:
        return F.slice(hashes, F.lit(1 + by), F.size(hashes))

    pairs = F.zip_with(hashes, shifted(1), lambda first, second: F.xxhash64(first, second))
    triples = F.zip_with(pairs, shifted(2), lambda pair, third: F.xxhash64(pair, third))
    return F.slice(triples, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements of each whole text as longs. A null text has no words or lines."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.transform(split_words(F.col(text)), lambda word: F.xxhash64(word))
    hashed = docs.drop(*MEASURES, "_lines", "_hashes", "_windows").withColumns({"_lines": lines, "_hashes": hashes})
    repeated = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), _covered_words(F.col("_windows"))).otherwise(0)
    return (
        hashed.withColumn("_windows", _windows(F.col("_hashes")))
        .withColumns(
            {
                "n_words": F.size("_hashes").cast("long"),
                "word_chars": F.length(without(whole, WORD_BREAKS)).cast("long"),
                "n_symbols": (F.length(whole) - F.length(without(whole, SYMBOLS))).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated.cast("long"),
            }
        )
        .drop("_lines", "_hashes", "_windows")
    )


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``failures``, one bit per failed rule."""
    bits = [F.when(F.expr(failed), F.lit(1 << place)).otherwise(F.lit(0)) for place, failed in enumerate(RULES.values())]
    return measure(docs, text).withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def fails(rules: tuple[str, ...]) -> Column:
    """Whether a ledger row fails any of the named rules."""
    return F.col("failures").bitwiseAND(F.lit(mask_of(rules))) != 0


def ablation(rows: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """What each rule of a policy costs, from a ledger: rule, documents failing it, and documents
    that only this rule rejects, which dropping the rule would bring back.

    The ledger is first counted by its failure bits, so at most 2^rules rows are looked at again.
    """
    chosen = POLICIES[version]
    counts = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask_of(chosen))).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(mask_of((rule,))).alias("bit")) for rule in chosen)))
    return (
        counts.select("bits", "count", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_rejected_alone"),
        )
    )


def passing(docs: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """The documents that the policy keeps, with their own columns. The ledger is stored before the policy reads it."""
    rows = ledger(docs.select(F.struct(*docs.columns).alias("document"), "text"))
    return stored(rows.select("document", "failures"), "ledger").where(~fails(POLICIES[version])).select("document.*")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The quality ledger of every document with the verdict of the latest policy."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(BASE_RULES).alias("base_failed"), (~fails(POLICIES[LATEST_POLICY])).alias("kept"), "n_lines", "failures",
    )
