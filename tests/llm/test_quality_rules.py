import random
import re

from pyspark.sql.functions import assert_true, isnotnull, lit

from dealmill.llm.quality_rules import (
    BASE_RULES,
    Rule,
    RuleEstimate,
    apply_cascade,
    order_rules_by_efficiency,
    estimate_rules,
    evaluate_quality,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_other_columns_are_kept,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, final_plan, values

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_metrics_match_brute_force_on_edge_case_and_random_rows(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "a\x01", "1", "é#", " ", " ", "\n", "\r\n", "\t", "😀|"]
    rows = edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=rng.randint(0, 90))))
        for n in range(300)
    ]
    rows.append((999, "again " * 50_000))
    result_df = evaluate_quality(
        with_clashing_columns(documents(spark, rows)), report=METRIC_COLUMNS
    )
    expected = [(doc_id, *brute_force.quality_measures(text)) for doc_id, text in rows]
    assert_same_rows(values(result_df, "doc_id", *METRIC_COLUMNS), expected)
    assert_other_columns_are_kept(result_df, ["n_words", "kept"])


def test_prefilter_skips_exact_count_for_most_texts_without_changing_results(spark):
    rng = random.Random(2)
    repetition_rule = BASE_RULES[1]
    texts = [
        " ".join(rng.choices(random_text(0, rng.randint(1, 40)).split(), k=n % 90))
        for n in range(600)
    ]
    metrics = map(brute_force.quality_measures, texts)
    docs_df = documents(spark, enumerate(texts))
    expected = [2 * repeated <= words for words, *_, repeated in metrics]
    assert values(apply_cascade(docs_df, [repetition_rule]), "doc_id", "kept") == list(
        enumerate(expected)
    )
    assert (
        400
        < apply_cascade(docs_df, [repetition_rule.screen]).where("kept").count()
        < sum(expected)
        < 580
    )


def test_each_rule_rejects_its_target_text_and_prose_passes(spark):
    words = random_text(1, 80).split()
    texts = {
        None: " ".join(words[:50]),
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words + words[:27]),
        "symbol_heavy": " | ".join(words),
        "shouting": " ".join(words).upper(),
        "duplicate_lines": "\n".join([" ".join(words), *["more"] * 4]),
        "odd_word_length": " ".join(word * 9 for word in words),
    }
    result_df = evaluate_quality(documents(spark, enumerate(texts.values())))
    assert values(result_df, "doc_id", "rejected_by", "kept") == [
        (n, rule, not rule) for n, rule in enumerate(texts)
    ]


def test_orders_rules_by_rejection_rate_per_unit_cost():
    rules = [
        Rule(name, (), lit)
        for name in ("strict but slow", "cheap", "idle and slow", "idle")
    ]
    rule_stats = [(0.5, 1000), (0.1, 10), (0, 500), (0, 5)]
    ordered = order_rules_by_efficiency(
        [RuleEstimate(rule, *stats) for rule, stats in zip(rules, rule_stats)]
    )
    assert [rule.name for rule in ordered] == [
        "cheap",
        "strict but slow",
        "idle",
        "idle and slow",
    ]


def test_estimates_rule_selectivity_and_cost(spark):
    docs_df = documents(
        spark, [(n, random_text(n, 4000 if n % 4 else 10)) for n in range(40)]
    )
    slow = Rule(
        "slow",
        ("n_repeat_words", "n_words"),
        lambda repeated, words: repeated + words < 50,
    )
    fast = Rule("fast", ("n_lines",), lambda lines: lines < 2)
    estimates = estimate_rules(docs_df, [slow, fast])
    assert [estimate.rejection_rate for estimate in estimates] == [0.25, 0.25]
    assert order_rules_by_efficiency(estimates) == [fast, slow]


def test_cascade_short_circuits_on_first_rejection(spark):
    empty_rule = Rule("empty", ("n_words",), lambda words: words == 0)
    raising_rule = Rule(
        "fragile", ("word_chars",), lambda chars: isnotnull(assert_true(chars > 0))
    )
    result_df = apply_cascade(
        documents(spark, [(1, None), (2, "word")]).repartition(1),
        [empty_rule, raising_rule],
    )
    assert values(result_df, "doc_id", "rejected_by") == [(1, "empty"), (2, None)]


def test_empty_input_or_rule_list_rejects_nothing(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
    assert values(
        evaluate_quality(documents(spark, [(1, None)]), rules=()), "kept"
    ) == [True]


def test_plan_has_no_python_udf_or_shuffle(spark, datasets):
    result_df = evaluate_quality(
        spark.read.parquet(f"{datasets['tiny']}/documents.parquet")
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", final_plan(result_df))
