"""Quality rules whose cutoffs carry a guarantee on good documents.

Every rule rejects a document when one of its measures exceeds a cutoff. A
labelled holdout counts, per stratum, how many good documents the candidate
cutoffs would reject, and an exact binomial test shows whether the
false-rejection rate is below the allowed risk. Half of the error level goes to
each of two ways to choose the cutoffs:

- together: the rules are tightened step by step in a fixed order. Each step is
  tested on the documents that any rule rejects, at the whole risk. Testing stops
  at the first failure, so every step may use the whole level, and some 260 good
  documents are enough.
- alone: each cutoff is tested by itself, at its rule's share of the risk and a
  level divided by the number of tests (Bonferroni). This takes over 2,000 good
  documents, but a rule that does not suit a stratum leaves the others in force.

Both hold with the stated confidence, so each stratum uses the one that tightens
its rules by more steps. A rule without an admitted cutoff rejects nothing there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import let, repeated_window_words, words_of
from ledgerline.sources.workspace import RunFolder

#: Candidate cutoffs per rule; a document is rejected above the cutoff.
CUTOFFS = {
    "symbols_per_char": (0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3, 0.5),
    "duplicate_lines": (0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7),
    "repeated_words": (0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45),
    "mean_word_chars": (7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0),
    "capitals_per_char": (0.1, 0.15, 0.2, 0.3, 0.4, 0.6, 0.8),
}
#: Rules on characters; good prose seldom comes near their cutoffs, but it may repeat itself.
CHARACTER_RULES = ("symbols_per_char", "mean_word_chars", "capitals_per_char")
LANGUAGES = ("en", "de", "fr", "es")


def measures(text: Column) -> Column:
    """The word, symbol and repetition measures of one text, as a struct. NULL is an empty text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        let(
            words_of(text),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_window_words(w, 3).alias("n_repeat_words"),
            ),
        ).alias("words"),
        let(
            lines,
            lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            ),
        ).alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")))
        .cast("long")
        .alias("n_symbols"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[A-Z]+", "")))
        .cast("long")
        .alias("n_capitals"),
    )


def base_failed(m: Column) -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    words = m["words"]
    return (words["n_words"] < 50) | (100 * words["n_repeat_words"] > 50 * words["n_words"])


def rule_values(m: Column) -> dict[str, Column]:
    """The value each rule compares with its cutoff."""
    chars = F.greatest(m["words"]["word_chars"], F.lit(1))
    words = F.greatest(m["words"]["n_words"], F.lit(1))
    return {
        "symbols_per_char": m["n_symbols"] / chars,
        "duplicate_lines": m["lines"]["n_dup_lines"] / F.greatest(m["lines"]["n_lines"], F.lit(1)),
        "repeated_words": m["words"]["n_repeat_words"] / words,
        "mean_word_chars": m["words"]["word_chars"] / words,
        "capitals_per_char": m["n_capitals"] / chars,
    }


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, rate), summed exactly in log space.

    This is the p-value of "the true rate is at least ``rate``". Above the
    expected count it cannot be small, so 1 stands for it there.
    """
    odds = F.log(F.lit(rate / (1 - rate)))
    first = n * F.log(F.lit(1 - rate))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + odds
        return F.struct(
            term.alias("term"),
            (F.greatest(acc["sum"], term) + F.log1p(F.exp(-F.abs(acc["sum"] - term)))).alias("sum"),
        )

    steps = F.when(k >= 1, F.sequence(F.lit(1).cast("long"), k)).otherwise(
        F.array().cast("array<bigint>")
    )
    total = F.aggregate(
        steps, F.struct(first.alias("term"), first.alias("sum")), add, lambda acc: F.exp(acc["sum"])
    )
    return F.when(k > n * rate, F.lit(1.0)).otherwise(total)


def joint_steps() -> list[tuple[str, float]]:
    """All (rule, cutoff) in the order in which the rules are tightened together.

    The loosest third of every rule comes first, then the other cutoffs on
    characters and last those on repetition, the rules taking turns.
    """

    def place(step: tuple[str, int]) -> tuple[int, int]:
        rule, turn = step
        return (0 if turn < len(CUTOFFS[rule]) // 3 else 1 if rule in CHARACTER_RULES else 2), turn

    steps = sorted(((rule, i) for rule in CUTOFFS for i in range(len(CUTOFFS[rule]))), key=place)
    return [(rule, CUTOFFS[rule][-1 - i]) for rule, i in steps]


def risk_controlled_cutoffs(
    holdout: DataFrame, strata: int, risk: float, confidence: float
) -> DataFrame:
    """The cutoffs used per stratum, one row (stratum, rule to cutoff map) for each; NULL rejects nothing.

    ``holdout`` has a row (stratum, measures) per good document. The rules
    together reject at most ``risk`` of the good documents of a stratum, with the
    given confidence over all strata.
    """
    values = rule_values(F.col("measures"))
    steps = joint_steps()
    # The first step that rejects the document; all later ones do so too.
    rejected_at = F.least(
        *[F.when(values[rule] > cutoff, F.lit(i)) for i, (rule, cutoff) in enumerate(steps)]
    )
    counted = (
        holdout.groupBy("stratum", rejected_at.alias("rejected_at"))
        .agg(
            F.count("*").alias("n"),
            *[F.count_if(values[rule] > cutoff).alias(f"alone{i}") for i, (rule, cutoff) in enumerate(steps)],
        )
        .groupBy("stratum")
        .agg(
            F.sum("n").alias("n"),
            *[F.sum(f"alone{i}").alias(f"alone{i}") for i in range(len(steps))],
            *[
                F.sum(F.when(F.col("rejected_at") <= i, F.col("n")).otherwise(0)).alias(f"together{i}")
                for i in range(len(steps))
            ],
        )
    )
    tested = counted.select(
        "stratum",
        "n",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(way == "together").alias("together"),
                        F.lit(rule).alias("rule"),
                        F.lit(cutoff).alias("cutoff"),
                        F.col(f"{way}{i}").alias("k"),
                    )
                    for way in ("alone", "together")
                    for i, (rule, cutoff) in enumerate(steps)
                ]
            )
        ),
    )
    level = (1 - confidence) / (2 * strata)
    # Counts only grow along the steps, so those that pass are the ones before the first failure.
    admitted = F.when(
        F.col("together"), binomial_tail(F.col("k"), F.col("n"), risk) <= level
    ).otherwise(binomial_tail(F.col("k"), F.col("n"), risk / len(CUTOFFS)) <= level / len(steps))
    return (
        tested.withColumn("admitted", admitted)
        .groupBy("stratum", "together", "rule")
        .agg(
            F.min(F.when(F.col("admitted"), F.col("cutoff"))).alias("cutoff"),
            F.count_if("admitted").alias("steps"),
        )
        .groupBy("stratum", "together")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"),
            F.sum("steps").alias("steps"),
        )
        .groupBy("stratum")
        .agg(F.max_by("cutoffs", F.struct("steps", "together")).alias("cutoffs"))
    )


def judge_documents(
    documents: DataFrame,
    labels: DataFrame,
    run: RunFolder,
    text: str = "text",
    keep: Sequence[str] | None = None,
    languages: Sequence[str] = LANGUAGES,
    risk: float = 0.02,
    confidence: float = 0.95,
) -> DataFrame:
    """Each document as (``document`` struct, ``measures``, ``base_failed``, ``kept``).

    ``labels`` has (doc_id, quality), 1 for good. Strata are the named
    languages and one for all others or none, so the cutoffs are a handful of
    rows. Documents are found by ``doc_id``; a repeated or unlabelled one is judged
    like any other, and conflicting labels of an id count as bad. Without good labelled documents only the base
    rules reject. ``keep`` names the columns to carry (all by default).
    """
    carried = documents.columns if keep is None else list(keep)
    lang = F.col("lang")
    measured = run.store(
        documents.select(
            F.struct(*[F.col(f"`{c}`") for c in carried]).alias("document"),
            F.col("doc_id").alias("id"),
            F.when(lang.isin(*languages), lang).otherwise(F.lit("other")).alias("stratum"),
            measures(F.col(f"`{text}`")).alias("measures"),
        ),
        "measured",
    )
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    holdout = (
        measured.select("id", "stratum", "measures")
        .where(~base_failed(F.col("measures")))
        .join(good.select(F.col("doc_id").alias("id")), "id", "left_semi")
    )
    # One row per stratum: at most len(languages) + 1.
    cutoffs = F.broadcast(
        run.store(
            risk_controlled_cutoffs(holdout, len(languages) + 1, risk, confidence), "cutoffs"
        )
    )
    exceeds = [
        F.coalesce(value > F.col("cutoffs")[rule], F.lit(False))
        for rule, value in rule_values(F.col("measures")).items()
    ]
    rejected = exceeds[0]
    for e in exceeds[1:]:
        rejected = rejected | e
    failed = base_failed(F.col("measures"))
    return measured.join(cutoffs, "stratum", "left").select(
        "document", "measures", failed.alias("base_failed"), (~failed & ~rejected).alias("kept")
    )
