"""Rule-based quality filtering as a short-circuit cascade, using only built-in Spark expressions.

Each rule's runtime and rejection rate are estimated on a sample. The rules then become nested ``CASE``
branches, with the most rejections per unit of time first, so expensive rules run only on rows that
pass the earlier ones.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    btrim,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    greatest,
    java_method,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from dealmill.functions.columns import named
from dealmill.llm.documents import (
    WHITESPACE,
    WORD_PATTERN,
    once,
    coalesce_empty,
    deterministic_uniform,
    word_count,
)

SAMPLE_ROWS = 1_000
REPEAT_WINDOW = 3


def _count_word_chars(text: Column) -> Column:
    return length(reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: btrim(line, lit(WHITESPACE)) != "")


def _count_duplicate_lines(text: Column) -> Column:
    return once(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(text: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are encoded as "word word word start" and sorted, which makes duplicates adjacent in O(n log n).
    """

    def build_sorted_ngrams(words: Column) -> Column:
        def encode_ngram(_: Column, start: Column) -> Column:
            return concat_ws(
                " ", *(words[start + offset] for offset in range(REPEAT_WINDOW)), start
            )

        first_words = F.slice(
            words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))
        )
        return sort_array(transform(first_words, encode_ngram))

    def keep_repeated(ngrams: Column) -> Column:
        return once(
            transform(ngrams, lambda ngram: substring_index(ngram, " ", REPEAT_WINDOW)),
            lambda keys: F.filter(
                ngrams, lambda _, i: keys[i].isin(get(keys, i - 1), get(keys, i + 1))
            ),
        )

    ngrams = once(
        once(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_sorted_ngrams),
        keep_repeated,
    )
    starts = transform(
        ngrams, lambda ngram: substring_index(ngram, " ", -1).cast("int")
    )
    positions = transform(
        starts,
        lambda start: array(*(start + offset for offset in range(REPEAT_WINDOW))),
    )
    return size(array_distinct(flatten(positions)))


def _repeated_words_upper_bound(text: Column) -> Column:
    """Return a cheap upper bound on the number of repeated words.

    Each duplicate hash accounts for at most the words of its n-gram and of the earlier occurrence.
    """

    def count_duplicate_hashes(words: Column) -> Column:
        hashes = transform(
            words,
            lambda _, i: xxhash64(*(get(words, i + n) for n in range(REPEAT_WINDOW))),
        )
        return size(words) - size(array_distinct(hashes))

    return (
        2
        * REPEAT_WINDOW
        * once(
            regexp_extract_all(text, lit(WORD_PATTERN), 0), count_duplicate_hashes
        ).cast("long")
    )


# Text metrics available to rules. Blank lines are ignored, and a word counts as repeated if it
# belongs to a word trigram that occurs more than once.
METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": word_count,
    "word_chars": _count_word_chars,
    "n_symbols": lambda text: regexp_count(text, lit("[#*$%&|<>]")),
    "n_capital_runs": lambda text: regexp_count(text, lit(r"\p{Lu}\p{Lu}+")),
    "n_lines": lambda text: size(_non_blank_lines(text)),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
    "most_repeat_words": _repeated_words_upper_bound,
}


@dataclass(frozen=True)
class Rule:
    """A quality rule whose ``rejects`` predicate takes the metrics named in ``measures``.

    The optional ``screen`` is a cheaper prefilter that must flag every text the rule would reject.
    The full rule is skipped for texts that the prefilter doesn't flag.
    """

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]
    screen: "Rule | None" = None

    def on_text(self, text: Column, metric_cols: Sequence[str] = ()) -> Column:
        """Return the rejection condition, reading ``metric_cols`` from existing columns and computing the rest."""
        return self.given(text, {name: col(name) for name in metric_cols})

    def given(self, text: Column, metrics: Mapping[str, Column]) -> Column:
        rejected = self.rejects(
            *(
                metrics[name] if name in metrics else compute_metric(name, text)
                for name in self.measures
            )
        )
        return (
            rejected
            if self.first_test(metrics) is self
            else when(self.screen.given(text, metrics), rejected)
        )

    def first_test(self, metrics: Mapping[str, Column]) -> "Rule":
        """Return the prefilter, or this rule if it has no prefilter or all its metrics are already computed."""
        return (
            self.screen
            if self.screen and not metrics.keys() >= set(self.measures)
            else self
        )


def _is_over_half(part: Column, whole: Column) -> Column:
    return 2 * part > whole


_MAYBE_REPETITIVE = Rule(
    "maybe_repetitive", ("most_repeat_words", "n_words"), _is_over_half
)
BASE_RULES = (
    Rule("too_short", ("n_words",), lambda words: words < 50),
    Rule("repetitive", ("n_repeat_words", "n_words"), _is_over_half, _MAYBE_REPETITIVE),
)
RULES = (
    *BASE_RULES,
    Rule(
        "symbol_heavy",
        ("n_symbols", "n_words"),
        lambda symbols, words: 4 * symbols > words,
    ),
    Rule("shouting", ("n_capital_runs", "n_words"), _is_over_half),
    Rule("duplicate_lines", ("n_dup_lines", "n_lines"), _is_over_half),
    Rule(
        "odd_word_length",
        ("word_chars", "n_words"),
        lambda chars, words: ~try_divide(chars, words).between(2, 20),
    ),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and mean runtime per document, measured on a sample."""

    rule: Rule
    rejection_rate: float
    nanoseconds: float


def compute_metric(name: str, text: Column) -> Column:
    return METRICS[name](text).cast("long")


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Estimate each rule's rejection rate and executor runtime on about ``sample_rows`` untruncated texts."""

    def now_ns() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def time_rules(text: Column) -> Column:
        # Inside a lambda, fields are evaluated in order and rules don't share subexpression results.
        return array(
            *(
                struct(
                    *named(began=now_ns(), rejects=rule.on_text(text), ended=now_ns())
                )
                for rule in rules
            )
        )

    if not rules:
        return []
    sample = docs.filter(
        deterministic_uniform("doc_id", "text") < sample_rows / max(docs.count(), 1)
    )
    timings = sample.select(
        posexplode(once(coalesce_empty("text"), time_rules)).alias("rule", "trial")
    ).select("rule", "trial.*")
    means = timings.groupBy("rule").agg(
        count_if("rejects") / count("*"), avg(col("ended") - col("began"))
    )
    stats_by_rule = {
        index: (rate, duration_ns) for index, rate, duration_ns in means.collect()
    }
    return [
        RuleEstimate(rule, *stats_by_rule.get(index, (0.0, 0.0)))
        for index, rule in enumerate(rules)
    ]


def order_rules_by_efficiency(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Sort rules by descending rejections per unit of time, breaking ties by lower runtime."""
    ranked = sorted(
        estimates,
        key=lambda est: (
            -est.rejection_rate / max(est.nanoseconds, 1),
            est.nanoseconds,
        ),
    )
    return [estimate.rule for estimate in ranked]


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Add ``rejected_by``, the name of the first rule to reject the text, and a ``kept`` flag.

    Evaluation stops at the first rejection. Each metric is computed once, when a rule first needs it.
    """

    def build_cascade(rules: Sequence[Rule], metrics: dict[str, Column]) -> Column:
        if not rules:
            return lit(None).cast("string")
        rule, *remaining_rules = rules
        if name := next(
            (name for name in rule.first_test(metrics).measures if name not in metrics),
            None,
        ):
            return once(
                compute_metric(name, text),
                lambda value: build_cascade(rules, {**metrics, name: value}),
            )
        return when(rule.given(text, metrics), rule.name).otherwise(
            build_cascade(remaining_rules, metrics)
        )

    text = coalesce_empty("text")
    cascade = build_cascade(rules, {name: col(name) for name in report})
    with_metrics = docs.withColumns(
        {name: compute_metric(name, text) for name in report}
    )
    return with_metrics.withColumn("rejected_by", cascade).withColumn(
        "kept", col("rejected_by").isNull()
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` columns without a shuffle.

    The sample determines only the rule order, so it never affects ``kept``. However, ``rejected_by``
    may name any of the rules that a text fails. Null text is treated as empty, a rule that evaluates
    to null doesn't reject, and duplicate rows are evaluated independently. Empty input returns no
    rows, and existing columns with the same names as the added ones are overwritten.

    Args:
        report: Names from ``METRICS`` to add as columns. These are computed for every text.
    """
    return apply_cascade(
        docs,
        order_rules_by_efficiency(estimate_rules(docs, rules, sample_rows)),
        report,
    )
