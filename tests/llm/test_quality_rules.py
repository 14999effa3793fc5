"""Tests for quality ledger metrics and the policies and ablations derived from its bitmask."""

import random
import re
from collections import Counter

import pytest

from garoa.llm import quality_rules, queries
from garoa.llm.quality_rules import POLICIES, Rule, build_ledger, build_rule_mask
from garoa.llm.tables import read_table
from garoa.llm.text_stats import measure
from garoa.schemas import LONG, build_schema
from garoa.session import create_small_df
from tests.compare import tuples
from tests.llm.texts import (
    FRAGMENTS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(doc_id, text):
    def split(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split(text or "")
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    n_chars = sum(map(len, words))
    return (
        doc_id,
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_for_edge_cases_and_repetitive_text(spark):
    rng = random.Random(0)
    vocabs = [
        FRAGMENTS + list("#*$%&"),
        ["a ", "b ", "b\n"],
        ["a ", "a\t", "b ", "c\r\n", "\n"],
    ]
    samples = [
        "".join(rng.choices(vocabs[i % 3], k=rng.randint(0, 70))) for i in range(300)
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(samples + ["again " * 100_000], 100))
    ledger = build_ledger(documents(spark, rows))
    assert tuples(ledger, *BASE_COLUMNS) == sort_rows(
        reference_counts(*row) for row in rows
    )


def test_each_rule_sets_its_own_bit(spark):
    clean = generate_text(90, "clean")
    lines = clean.split("\n")
    failing = {
        "too_few_words": generate_text(9, "few"),
        "repeated_phrases": clean + " " + lines[0],
        "repeated_lines": clean + "\nMenu" * 4,
        "many_symbols": clean.replace(" ", "# "),
        "short_words": " ".join(clean),
        "long_words": clean.replace(" ", ""),
        "many_digits": clean.replace(" ", "2024 "),
        "many_capitals": clean.upper(),
        "no_sentences": clean.replace(".", ""),
        "bullet_list": "\n".join(f" - {line}" for line in lines),
        "trailing_off": "..\n".join(lines),
        "short_text": generate_text(49, "short"),
    }
    ledger = build_ledger(documents(spark, [*failing.values(), clean]))
    *masks, clean_mask = (mask for _, mask in tuples(ledger, "doc_id", "failed_rules"))
    assert list(failing) == [rule.name for rule in quality_rules.RULES]
    assert (
        all(mask & build_rule_mask([name]) for mask, name in zip(masks, failing))
        and not clean_mask
    )


@pytest.fixture
def ledger(spark):
    failures = [
        [],
        ["short_text"],
        ["short_text", "no_sentences"],
        ["many_symbols"],
        ["many_symbols", "repeated_phrases"],
        ["too_few_words", "short_text"],
    ]
    rows = [(i, 10**i, build_rule_mask(names)) for i, names in enumerate(failures)]
    return create_small_df(
        spark, rows, build_schema(doc_id=LONG, n_words=LONG, failed_rules=LONG)
    )


def test_policies_differ_by_version(ledger):
    def get_kept_ids(version):
        verdicts = quality_rules.apply_policy(ledger, POLICIES[version]).filter("kept")
        return [doc_id for doc_id, _ in tuples(verdicts, "doc_id", "policy_version")]

    assert [get_kept_ids(1), get_kept_ids(2), get_kept_ids(3)] == [
        [0, 1, 2, 3],
        [0, 1, 2],
        [0, 1],
    ]
    changes = quality_rules.compare_policies(ledger, POLICIES[1], POLICIES[3])
    assert (
        True,
        False,
        2,
        1100,
        ["many_symbols", "no_sentences", "short_text"],
    ) in tuples(changes)


def test_ablations_report_marginal_impact_per_rule(ledger):
    assert tuples(
        quality_rules.compute_ablations(ledger).filter("docs_failing > 0").drop("bit")
    ) == [
        ("many_symbols", 2, 11_000, 1, 1000, []),
        ("no_sentences", 1, 100, 1, 100, ["short_text"]),
        ("repeated_phrases", 1, 10_000, 0, 0, ["many_symbols"]),
        ("short_text", 3, 100_110, 1, 100, []),
        ("too_few_words", 1, 100_000, 1, 100_000, ["short_text"]),
    ]


def test_ledger_accepts_empty_input_and_rejects_duplicate_rule_bits(spark):
    assert quality_rules.compute_ablations(build_ledger(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="bit of its own"):
        build_ledger(
            documents(spark, []), rules=[Rule(1, "a", "true"), Rule(1, "b", "true")]
        )


def test_measure_plan_has_no_python_udf_or_shuffle(spark, data_dir, capsys):
    measure(read_table(spark, data_dir, "documents"), "doc_id").filter(
        "n_words > 9"
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Exchange", plan)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_quality_verdicts_match_reference_counts_and_labels(spark, data_dir):
    verdicts = queries.quality_verdicts(spark, data_dir)
    docs = tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    rows = [reference_counts(*doc) for doc in docs]
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in rows]
    assert tuples(verdicts, *BASE_COLUMNS, "base_failed") == expected
    labelled = verdicts.join(read_table(spark, data_dir, "labels"), "doc_id")
    assert labelled.filter("kept != (quality = 1 AND NOT base_failed)").count() <= 4
