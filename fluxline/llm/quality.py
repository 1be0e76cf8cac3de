"""Quality rules with a verdict per host.

Each document is measured by a few rules on its words, symbols and repeats.
Failures are added up per host, and each host's failure rate is shrunk towards
that of all hosts by a beta prior fitted to them, so that a host with few
documents is not judged by chance.  Documents that fail a base rule always go.
Those that fail only a softer rule stay on hosts that fail less than usual and go
elsewhere, and a host whose rate is far too high loses all its documents.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxline.llm.shared import broadcast_if_small, read_table, stored

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 3


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside any run of three words that the text holds twice or more."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))).alias("run"), i.alias("at")),
    )

    def starts(ordered: Column) -> Column:
        """Places of runs that equal the one before or after them in the order."""
        again = F.filter(
            ordered,
            lambda x, i: F.coalesce(F.get(ordered, i - 1)["run"] == x["run"], F.lit(False))
            | F.coalesce(F.get(ordered, i + 1)["run"] == x["run"], F.lit(False)),
        )
        return F.sort_array(F.transform(again, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda x, i: F.coalesce(F.least(F.lit(WINDOW), x - F.get(at, i - 1)), F.lit(WINDOW)))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    found = let(F.sort_array(runs), lambda ordered: let(starts(ordered), covered))
    return F.when(F.size(words) > WINDOW, found).otherwise(0).cast("long")


def measures(text: Column) -> Column:
    """The rules' measures of a whole text, as a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    repeats = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    of_words = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    return let(
        of_words,
        lambda m: F.struct(
            m["n_words"].alias("n_words"),
            m["word_chars"].alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            repeats.cast("long").alias("n_dup_lines"),
            m["n_repeat_words"].alias("n_repeat_words"),
        ),
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """Per host of (host, failed): its failure rate, shrunk by a beta prior, and that of all documents.

    The prior has the mean failure rate over all documents.  Its weight follows
    from how much the hosts' rates differ beyond what their sizes explain, and
    lies between 2 and 1,000 documents.
    """
    hosts = stored(judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failures")), "hosts")
    n, failures = hosts.agg(F.sum("n"), F.sum("failures")).first()
    mean = (failures or 0) / (n or 1)
    noise = mean * (1 - mean)
    apart = hosts.agg(F.avg((F.col("failures") / F.col("n") - mean) ** 2 - noise / F.col("n"))).first()[0] or 0.0
    weight = min(1000.0, max(2.0, noise / apart - 1)) if apart > 0 else 1000.0
    rate = (F.col("failures") + weight * mean) / (F.col("n") + weight)
    return hosts.select("host", rate.alias("host_rate"), F.lit(mean).alias("usual_rate"))


def judge_documents(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Measures, rule results and verdict per document row.

    ``base_failed``: under 50 words, or more than half of them in repeated runs.
    ``rule_failed`` adds: more than one symbol to five words, more than 3 in 10
    lines repeated, or words of over 15 letters on average.  Rule failures make
    up the host's rate.  ``kept`` is false for a failed base rule, for another
    failed rule on a host over the usual rate, and for hosts over ``max_rate``.  A null host is a host of its own, and repeated rows are
    documents of their own.
    """
    measured = stored(
        docs.select("doc_id", F.col(host).alias("host"), measures(F.col("text")).alias("m"),
                    F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("n_lines"))
        .select("doc_id", "host", "n_lines", "m.*"), "quality-measures",
    )
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    others = (
        (5 * F.col("n_symbols") > F.col("n_words"))
        | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))
        | (F.col("word_chars") > 15 * F.col("n_words"))
    )
    judged = measured.withColumn("base_failed", base_failed).withColumn("rule_failed", F.col("base_failed") | others)
    rates = stored(host_rates(judged.select("host", F.col("rule_failed").alias("failed"))), "host-rates").withColumnRenamed("host", "rated_host")
    joined = judged.join(broadcast_if_small(rates, "rated_host"), F.col("host").eqNullSafe(F.col("rated_host")))
    # A host at the usual rate may differ from it in the last digits.
    trusted = F.col("host_rate") <= F.col("usual_rate") * (1 + 1e-9)
    kept = ~F.col("base_failed") & (F.col("host_rate") <= max_rate) & (~F.col("rule_failed") | trusted)
    return joined.withColumn("kept", kept).drop("rated_host", "usual_rate")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with its source as the host."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule_failed", "host_rate"]
    return judge_documents(read_table(spark, data_dir, "documents")).select(*columns)
