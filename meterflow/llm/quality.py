"""Quality rules for documents, tried in the order that rejects most for the least work."""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.scratch import Scratch
from meterflow.sources.tables import table_path

WINDOW_WORDS = 8
MIN_WORDS = 20
#: Rows that costs and rejections are estimated on. The order of the rules follows from them, not what is kept.
SAMPLE_ROWS = 1000
#: How often a rule is tried on each row of the sample, so that its own work outweighs that of starting a job.
TRIALS = 10
SPACES = " \t\n\x0b\f\r"


def _letters(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))


def rules() -> dict[str, Column]:
    """Each rule's condition for rejecting a text, over the text and the counts of ``text_counts``."""
    text, words = F.col("text"), F.greatest("n_words", F.lit(1))
    return {
        "symbols": F.col("n_symbols") > 0.1 * words,
        "long_words": F.col("word_chars") > 25 * words,
        "repeated_lines": F.col("n_dup_lines") > 0.3 * F.size(F.split(text, "\n")),
        "few_letters": _letters(text) < 0.6 * F.col("word_chars"),
        "shouting": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) > 0.4 * F.col("word_chars"),
        "few_distinct_words": F.size(F.array_distinct(F.split(text, "[ \t-\r]+"))) < 0.1 * F.least(words, F.lit(1000)),
    }


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole text.

    Words are separated by ASCII white space. A word counts as repeated if it
    stands in a stretch of eight words that the text holds twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]"))
    hashes = F.transform(F.sequence(F.lit(1), F.size("_words") - WINDOW_WORDS + 1),
                         lambda i: F.xxhash64(F.slice("_words", i, WINDOW_WORDS)))
    counted = docs.withColumn("_words", F.array_remove(F.split(text, "[ \t-\r]+"), "")).withColumns({
        "_lines": lines,
        "_windows": F.when(F.size("_words") >= WINDOW_WORDS, hashes).otherwise(F.array().cast("array<bigint>")),
    }).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        # Most texts repeat nothing; only the others are sorted.
        "_sorted": F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
            F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))),
    }).drop("_words", "_lines", "_windows")
    twice = lambda w, i: F.when((w["h"] == F.get("_sorted", i - 1)["h"]) | (w["h"] == F.get("_sorted", i + 1)["h"]), w["at"])
    new_words = lambda at, i: F.least(F.coalesce(F.get("_starts", i + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))
    return counted.withColumn("_starts", F.sort_array(F.array_compact(F.transform("_sorted", twice)))).withColumn(
        "n_repeat_words", F.coalesce(F.aggregate(F.transform("_starts", new_words), F.lit(0), lambda a, b: a + b),
                                     F.lit(0)).cast("long")).drop("_sorted", "_starts")


def rule_costs(sample: DataFrame, conditions: dict[str, Column]) -> dict[str, float]:
    """Seconds that each condition takes on the sample, tried ``TRIALS`` times a row.

    What a job takes without any condition is subtracted. The faster of two runs
    counts, as the first one also compiles the condition.
    """
    repeated = sample.withColumn("_trial", F.explode(F.sequence(F.lit(1), F.lit(TRIALS))))

    def seconds(condition: Column) -> float:
        runs = []
        for _ in range(2):
            began = time.perf_counter()
            # A new frame each time: one that was collected before keeps its shuffled rows.
            repeated.agg(F.count_if(condition & (F.col("_trial") > 0))).collect()
            runs.append(time.perf_counter() - began)
        return min(runs)

    # Reads the text as the rules do, but does nothing with it.
    idle = seconds(F.col("text").isNotNull() & (F.col("n_words") + F.col("word_chars") + F.col("n_symbols") + F.col("n_dup_lines") >= 0))
    return {name: max(seconds(condition) - idle, 1e-3) for name, condition in conditions.items()}


def best_order(costs: dict[str, float], rejections: list[tuple[frozenset[str], int]]) -> list[str]:
    """Rules by what they reject for their cost, each judged on the rows that the ones before it leave.

    ``rejections`` counts the rows for each set of rules that reject them.
    """
    order = []
    while len(order) < len(costs):
        left = [(names, n) for names, n in rejections if names.isdisjoint(order)]
        worth = {name: (sum(n for names, n in left if name in names) / cost, -cost)
                 for name, cost in costs.items() if name not in order}
        order.append(max(worth, key=worth.get))
    return order


def cascade(sample: DataFrame, conditions: dict[str, Column]) -> list[str]:
    """Names of the conditions in the order that settles most of the sample for the least work."""
    verdicts = sample.select(*[F.coalesce(c, F.lit(False)).alias(name) for name, c in conditions.items()])
    # At most one row for each set of rules.
    groups = verdicts.groupBy(*conditions).agg(F.count(F.lit(1)).alias("_rows")).collect()
    return best_order(rule_costs(sample, conditions),
                      [(frozenset(name for name in conditions if g[name]), g["_rows"]) for g in groups])


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts for each document, and whether it is worth keeping.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text
    fails outright with fewer than 20 words or with more than 30 percent of its
    words repeated. The others are kept unless one of ``rules`` rejects them; a
    text that fails one rule is not tried on the next. Returns ``doc_id``,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` and ``kept``. Null texts count as empty;
    repeated rows and rows without an id are treated as any other.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    conditions = rules()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    sample = scratch.save(text_counts(docs.sample(0.05, seed=5).limit(SAMPLE_ROWS)))
    # Only once the counts are stored: a filter on computed ones would count anew for every word.
    order = cascade(sample.filter(~failed), conditions)
    scratch.drop(sample)
    rejected = reduce(lambda chain, name: chain.when(conditions[name], False), order, F.when(failed, False)).otherwise(True)
    return text_counts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                    failed.alias("base_failed"), rejected.alias("kept"))


def judge_quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all of ``documents``."""
    return judge_quality(spark.read.parquet(table_path(tables_dir, "documents")))
