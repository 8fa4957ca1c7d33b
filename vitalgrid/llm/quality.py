"""Document quality rules with short-circuit evaluation, using only Spark SQL functions.

A document is rejected by the first rule it fails, so rule order affects the cost but never which
documents pass. For independent rules, the cheapest order is by rejections per unit of cost.
Rejection rate and cost are both profiled on a sample of the table being filtered.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions.columns import bind_once
from vitalgrid.llm.documents import WORD_PATTERN, unwrap_rows, wrap_rows

Metrics = Mapping[str, Column]

SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class QualityRule:
    """A named rule. `fails` is a predicate on the `build_text_metrics` output; null counts as a pass."""

    name: str
    fails: Callable[[Metrics], Column]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and evaluation time per document, measured on a sample."""

    rule: QualityRule
    rejected: float
    nanoseconds: float


BASE_RULES = (
    QualityRule("too_short", lambda m: m["n_words"] < 50),
    QualityRule("repeated_phrases", lambda m: 2 * m["n_repeat_words"] > m["n_words"]),
)
STANDARD_RULES = (
    *BASE_RULES,
    QualityRule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    QualityRule("symbols", lambda m: 25 * m["n_symbols"] > m["n_chars"]),
    QualityRule("capitals", lambda m: 3 * m["n_capitals"] > m["n_chars"]),
    QualityRule("digits", lambda m: 3 * m["n_digits"] > m["n_chars"]),
    QualityRule("overlong_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
)


def build_text_metrics(text: Column) -> dict[str, Column]:
    """Return the metric expressions available to rules, plus the text. Each is evaluated only if used.

    Lines without a word are ignored, and `n_dup_lines` counts the lines equal to an earlier one.
    `n_repeat_words` counts the words covered by a trigram that occurs more than once in the text.
    """
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_chars": F.length(text),
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_lines": F.size(lines),
        "n_dup_lines": bind_once(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": bind_once(words, _count_repeated_words),
    }
    return {"text": text} | {name: count.cast("long") for name, count in counts.items()}


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `kept`, `rejected_by` and the metrics listed in `report` to every row of `docs`.

    Reported metrics are computed once per document and reused by the rules. All other metrics are
    computed only for documents that reach a rule that needs them. If a document fails several
    rules, `rejected_by` depends on the profiled timings; `kept` never does.

    Rows are evaluated independently, so null ids and duplicate rows are safe. A null text is
    treated as empty and fails the standard rules. Other columns pass through unless an output
    column has the same name. Texts are never truncated, and empty input gives an empty result.
    """
    ordered_rules = [
        profile.rule for profile in profile_rules(docs, rules, report, sample_rows)
    ]
    metrics_df, metrics = _with_metrics(wrap_rows(docs), report)
    first_failure = reduce(
        lambda acc, rule: acc.when(rule.fails(metrics), rule.name),
        ordered_rules,
        F.when(F.lit(False), ""),
    )
    return unwrap_rows(
        metrics_df.withColumn("rejected_by", first_failure),
        **{name: F.col(name) for name in report},
        kept=F.isnull("rejected_by"),
        rejected_by=F.col("rejected_by"),
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = STANDARD_RULES
) -> DataFrame:
    """Return the rows of `docs` that pass all rules, with their columns unchanged."""
    wrapped_df = wrap_rows(docs).select("document.doc_id", "text", "row")
    return unwrap_rows(apply_quality_rules(wrapped_df, rules).filter("kept"))


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Profile each rule on about `sample_rows` documents and sort by ascending cost per rejection.

    Rejection counts are smoothed by adding 0.5, so rules that reject nothing are ordered by cost.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample_df, metrics = _with_metrics(wrap_rows(docs.sample(fraction, seed=0)), report)
    outcomes = F.array(*(_time_condition(rule.fails(metrics)) for rule in rules))
    timed_df = sample_df.select(outcomes.alias("outcomes"))
    aggregations = (
        F.array(
            F.count_if(outcome["fails"]),
            F.coalesce(F.sum(outcome["nanoseconds"]), F.lit(0)),
        )
        for outcome in (timed_df.outcomes[index] for index in range(len(rules)))
    )
    smoothed_size, *rule_totals = timed_df.agg(F.count("*") + 1, *aggregations).first()
    profiles = (
        RuleProfile(
            rule,
            (rejections + 0.5) / smoothed_size,
            max(nanoseconds, 1) / smoothed_size,
        )
        for rule, (rejections, nanoseconds) in zip(rules, rule_totals, strict=True)
    )
    return sorted(profiles, key=lambda profile: profile.nanoseconds / profile.rejected)


def _with_metrics(
    wrapped_df: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, Metrics]:
    metrics = build_text_metrics(F.col("text"))
    metrics_df = wrapped_df.withColumns({name: metrics[name] for name in report})
    return metrics_df, metrics | {name: F.col(name) for name in report}


def _time_condition(condition: Column) -> Column:
    """Return a condition's value and duration, timed on the executor to exclude job overhead."""
    nano_time = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def build_outcome(start: Column, fails: Column) -> Column:
        return F.struct(fails.alias("fails"), (nano_time - start).alias("nanoseconds"))

    return bind_once(
        nano_time,
        lambda start: bind_once(condition, lambda fails: build_outcome(start, fails)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Trigrams are suffixed with their position and sorted, which makes duplicates adjacent.
    """
    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    entries = F.transform(
        first_words,
        lambda word, i: F.concat_ws(" ", word, words[i + 1], words[i + 2], i),
    )

    def get_covered_positions(sorted_entries: Column) -> Column:
        def filter_repeated(trigrams: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda _, i: trigrams[i].isin(
                    F.get(trigrams, i - 1), F.get(trigrams, i + 1)
                ),
            )

        repeats = bind_once(
            F.transform(sorted_entries, lambda x: F.substring_index(x, " ", 3)),
            filter_repeated,
        )
        start_positions = F.transform(
            repeats, lambda x: F.substring_index(x, " ", -1).cast("int")
        )
        return F.flatten(
            F.transform(start_positions, lambda i: F.array(i, i + 1, i + 2))
        )

    return F.size(
        F.array_distinct(bind_once(F.sort_array(entries), get_covered_positions))
    )
