"""Quality rules as weak supervision.

Every rule votes for or against a document or abstains. Nobody knows how
reliable a rule is, so expectation-maximisation estimates it from how the rules
agree over the whole corpus, and a document stays if its posterior probability
of being good is high enough. No single rule decides. All of it is DataFrame
expressions; the estimation sees only the counts of the vote patterns.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.llm.common import read_table, stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ROUNDS = 15


def measure_texts(docs: DataFrame) -> DataFrame:
    """Word and line figures of every text, by ``doc_id``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words`` (words in three-word windows
    found twice or more in the text, the first included) and some counts of marks.

    Null texts have no words. Repeated rows are measured each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+"))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    windows = F.when(
        F.size("words") > 3,
        F.slice(
            F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))),
            F.lit(1),
            F.size("words") - 2,
        ),
    )
    # Only texts in which some window repeats have their windows sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    starts = F.transform(
        F.filter(
            F.transform(
                "ordered",
                lambda x, i: F.struct(
                    x["i"].alias("i"),
                    (
                        x["h"].eqNullSafe(F.get("ordered", i - 1)["h"]) | x["h"].eqNullSafe(F.get("ordered", i + 1)["h"])
                    ).alias("again"),
                ),
            ),
            lambda x: x["again"],
        ),
        lambda x: x["i"],
    )
    # A repeated window covers three words, or those up to the next one.
    covered = F.aggregate(
        F.transform("starts", lambda s, j: F.least(F.lit(3), F.coalesce(F.get("starts", j + 1) - s, F.lit(3)))),
        F.lit(0),
        lambda a, b: a + b,
    )

    def count_of(characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    return (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            words.alias("words"),
            lines.alias("lines"),
            (F.length(text) - count_of(SPACES)).cast("long").alias("word_chars"),
            count_of(SYMBOLS).cast("long").alias("n_symbols"),
            (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_shouts"),
            count_of(CAPITALS).cast("long").alias("n_capitals"),
        )
        .withColumn("windows", windows)
        .withColumn("ordered", ordered)
        .withColumn("starts", F.sort_array(starts))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            "word_chars",
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
            "n_shouts",
            "n_capitals",
            F.size("lines").cast("long").alias("n_lines"),
            F.size(F.filter("lines", lambda x: x.rlike(f"[{SYMBOLS}]"))).cast("long").alias("n_symbol_lines"),
        )
    )


def _vote(against: Column, in_favour: Column) -> Column:
    return F.when(against, F.lit(-1)).when(in_favour, F.lit(1)).otherwise(F.lit(0))


def rule_votes() -> dict[str, Column]:
    """Votes of the rules over the columns of ``measure_texts``: -1, 0 or 1."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    length = F.col("word_chars") / words

    def share(name: str, of: Column = words) -> Column:
        return F.col(name) / of

    lines = F.greatest(F.col("n_lines"), F.lit(1))
    repeats = F.greatest(share("n_repeat_words"), share("n_dup_lines", lines))
    return {
        "word_length": _vote((length < 2.5) | (length > 14), (length > 3.5) & (length < 11)),
        "symbols": _vote(share("n_symbols") > 0.1, share("n_symbols") < 0.02),
        "symbol_lines": _vote(share("n_symbol_lines", lines) > 0.3, share("n_symbol_lines", lines) < 0.1),
        "shouting": _vote(share("n_shouts") > 0.2, share("n_shouts") < 0.05),
        "capitals": _vote(share("n_capitals") > 1.5, share("n_capitals") < 0.5),
        "repetition": _vote(repeats > 0.4, repeats < 0.1),
    }


def fit_rules(votes: DataFrame, rules: list[str], rounds: int = ROUNDS) -> Column:
    """Log odds that a document is good, as an expression over the vote columns.

    Dawid and Skene's model: given the true class, rules vote independently,
    each with its own chance of every vote. Expectation-maximisation runs on
    the counts of vote patterns (at most 3 to the number of rules). It starts
    from the belief that rules in agreement are right.
    """
    patterns = stored(votes.groupBy(*rules).agg(F.count("*").alias("n")))
    against = reduce(Column.__add__, ((F.col(r) == -1).cast("int") for r in rules))
    odds = F.when(against == 0, F.lit(3.0)).otherwise(F.lit(-1.0) * against)
    kinds = [(r, v) for r in rules for v in (-1, 0, 1)]
    sums = [F.sum(y).alias(f"all_{y}") for y in "gb"]
    sums += [F.sum(F.when(F.col(r) == v, F.col(y)).otherwise(0.0)).alias(f"{r}{v}{y}") for r, v in kinds for y in "gb"]
    found = 0.0
    for _ in range(rounds):
        good = F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))
        row = patterns.select(*rules, (F.col("n") * good).alias("g"), (F.col("n") * (1 - good)).alias("b")).agg(*sums).first()
        if row["all_g"] is None or abs(row["all_g"] - found) < 1e-5 * row["all_g"]:  # an empty table, or no more change
            break
        found = row["all_g"]

        def weight(rule: str, vote: int, row=row) -> float:
            """Log odds that a vote adds; half a document is added to each count."""
            chances = [(row[f"{rule}{vote}{y}"] + 0.5) / (row[f"all_{y}"] + 1.5) for y in "gb"]
            return math.log(chances[0] / chances[1])

        # Looked up by vote in an array, the numbers stay out of the generated
        # code, which is then compiled once for all rounds.
        odds = F.get(F.lit([math.log((row["all_g"] + 1) / (row["all_b"] + 1))]), F.col(rules[0]) * 0)
        for rule in rules:
            odds = odds + F.get(F.lit([weight(rule, vote) for vote in (-1, 0, 1)]), F.col(rule) + 1)
    return odds


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Figures of ``measure_texts`` with ``posterior`` and ``kept`` per document.

    ``base_failed`` marks texts under 50 words or with more than half their
    words in repeated windows; they go whatever the posterior. Null and empty
    texts fail so. An empty table gives no rows.
    """
    rules = rule_votes()
    measured = stored(measure_texts(docs)).withColumns(rules)
    odds = fit_rules(measured, list(rules))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measured.withColumn("posterior", F.lit(1.0) / (F.lit(1.0) + F.exp(-odds)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= threshold))
        .drop(*rules)
    )


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return judge_quality(read_table(spark, sf_dir, "documents"))
