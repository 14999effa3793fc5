"""Rule-based quality filtering using a ledger of failure bitmasks, in pure Spark SQL.

Scanning the texts is the expensive step, so it is done once: the ledger holds each document's
metrics and a bitmask with one bit per failed rule. Policies, comparisons between policy versions
and ablations are bitwise operations on that mask, and never rescan the texts.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from garoa.llm.corpus import stored
from garoa.llm.text_stats import measure


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the metrics that is true when a document fails.

    Persisted ledgers outlive code versions, so never reuse a bit: give a changed rule a new one.
    """

    bit: int
    name: str
    fails_when: str


RULES = (
    Rule(0, "too_few_words", "n_words < 10"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(3, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(4, "short_words", "word_chars < 2 * n_words"),
    Rule(5, "long_words", "word_chars > 15 * n_words"),
    Rule(6, "many_digits", "100 * n_digits > 25 * word_chars"),
    Rule(7, "many_capitals", "100 * n_capitals > 40 * word_chars"),
    Rule(8, "no_sentences", "n_sentence_ends = 0"),
    Rule(9, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(10, "trailing_off", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(11, "short_text", "n_words < 50"),
)


def build_rule_mask(names: Iterable[str], rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask of the named rules."""
    masks_by_name = {rule.name: 1 << rule.bit for rule in rules}
    return sum({masks_by_name[name] for name in names})


def fails_any(mask: int) -> Column:
    """Return whether a ledger row failed any of the rules in ``mask``."""
    return col("failed_rules").bitwiseAND(mask) != 0


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``hard`` rule or more than ``tolerated`` ``soft`` rules."""

    version: int
    hard: int
    soft: int = 0
    tolerated: int = 0

    def keeps(self, failed_mask: Column) -> Column:
        """Return whether the policy accepts a document with this bitmask of failed rules."""
        n_soft_failures = bit_count(failed_mask.bitwiseAND(self.soft))
        return (failed_mask.bitwiseAND(self.hard) == 0) & (
            n_soft_failures <= self.tolerated
        )


BASE_RULES = build_rule_mask(["too_few_words", "repeated_phrases"])
_NOISE_RULES = build_rule_mask(
    ["many_symbols", "short_words", "long_words", "many_digits", "many_capitals"]
)
_LAYOUT_RULES = build_rule_mask(
    ["repeated_lines", "no_sentences", "bullet_list", "trailing_off", "short_text"]
)

POLICIES = {
    1: Policy(1, hard=BASE_RULES),
    2: Policy(2, hard=BASE_RULES | _NOISE_RULES),
    3: Policy(3, hard=BASE_RULES | _NOISE_RULES, soft=_LAYOUT_RULES, tolerated=1),
}
CURRENT_POLICY = POLICIES[3]


def build_ledger(
    docs: DataFrame, path: str | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write ``doc_id``, the metrics and ``failed_rules`` to ``path`` or the shared directory.

    Each input row produces one output row, including duplicates and rows with a null id. A null or
    empty text has no words and fails ``too_few_words``. Long texts are never truncated.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    failure_bits = (
        when(expr(rule.fails_when), 1 << rule.bit).otherwise(0) for rule in rules
    )
    failed_mask = sum(failure_bits, lit(0).cast("long"))
    return stored(measure(docs, "doc_id").withColumn("failed_rules", failed_mask), path)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it to the ledger."""
    is_kept = policy.keeps(col("failed_rules"))
    return ledger.withColumns({"kept": is_kept, "policy_version": lit(policy.version)})


def rule_names(mask: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Return the names of the rules set in a bitmask."""
    names = (when(mask.bitwiseAND(1 << rule.bit) != 0, rule.name) for rule in rules)
    return array_compact(array(*names))


def _aggregate_by_mask(ledger: DataFrame) -> DataFrame:
    """Count documents and words per failure bitmask. The result is small at any corpus size."""
    totals = count("*").alias("docs"), F.sum("n_words").alias("words")
    return ledger.groupBy("failed_rules").agg(*totals)


def compute_ablations(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count the documents and words that fail each rule, and those recovered by disabling it.

    ``always_with`` lists the other rules that all of the failing documents also fail, any of which
    subsumes this one. An empty ledger produces no rows.
    """
    rule_structs = (
        struct(lit(r.name).alias("rule"), lit(r.bit).alias("bit")) for r in rules
    )
    failed_mask = col("failed_rules")
    rule_mask = expr("shiftleft(1L, bit)")
    fails_rule = failed_mask.bitwiseAND(rule_mask) != 0
    other_failures = failed_mask.bitwiseAND(bitwise_not(rule_mask))
    is_recovered = policy.keeps(other_failures) & ~policy.keeps(failed_mask)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        _aggregate_by_mask(ledger)
        .select("*", inline(array(*rule_structs)))
        .groupBy("bit", "rule")
        .agg(
            sum_if("docs", fails_rule).alias("docs_failing"),
            sum_if("words", fails_rule).alias("words_failing"),
            sum_if("docs", is_recovered).alias("docs_regained"),
            sum_if("words", is_recovered).alias("words_regained"),
            rule_names(bit_and(when(fails_rule, other_failures)), rules).alias(
                "always_with"
            ),
        )
    )


def compare_policies(
    ledger: DataFrame, before: Policy, after: Policy, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count documents and words by both policies' decisions, listing each group's failed rules."""
    failed_mask = col("failed_rules")
    return (
        _aggregate_by_mask(ledger)
        .groupBy(
            before.keeps(failed_mask).alias("kept_before"),
            after.keeps(failed_mask).alias("kept_after"),
        )
        .agg(
            F.sum("docs").alias("docs"),
            F.sum("words").alias("words"),
            rule_names(bit_or(failed_mask), rules).alias("rules_failed"),
        )
    )
