"""Tests that a part is compared with another block only if it holds a candidate source excerpt."""

import random

import numpy as np
import pyarrow as pa

from garoa.llm import further_sources
from garoa.llm.excerpt_block import ExcerptBlock
from garoa.llm.excerpts import PassageSettings
from garoa.llm.passages import remove_passages
from garoa.llm.source_needs import has_eligible_source, compute_source_requirements
from tests.compare import tuples
from tests.llm.texts import documents

SETTINGS = PassageSettings()


def line(count: int, prefix: str) -> str:
    """Return a line of ``count`` distinct synthetic words."""
    return " ".join(f"{prefix}{i}" for i in range(count))


def make_excerpts(texts: dict[int, str]) -> pa.Table:
    offsets = dict.fromkeys(["first_word", "first_byte"], [0] * len(texts))
    return pa.table({"doc_id": list(texts), "text": list(texts.values()), **offsets})


def meets_source_needs(target: str, n_removed: int, candidates: dict[int, str]) -> bool:
    block = ExcerptBlock(make_excerpts({9: target}), SETTINGS)
    codes = block.code[block.places]
    removed_mask = np.arange(len(block.cut)) < n_removed
    reqs = compute_source_requirements(
        codes, np.ones(len(codes), bool), removed_mask, SETTINGS
    )
    part = {
        "probes": [block.tokens[reqs.probes]],
        "roles": [reqs.roles],
        "least": [reqs.least],
    }
    return has_eligible_source(
        pa.table({"doc_id": [9], **part}), make_excerpts(candidates), SETTINGS
    ).item()


def test_source_must_be_one_earlier_excerpt_containing_both_ends():
    notice, footer = line(70, "n"), line(5, "f")
    target = f"{notice} mine {footer}"
    source = f"{notice} yours {footer}"
    assert meets_source_needs(target, 70, {1: source})
    assert not meets_source_needs(target, 70, {10: source})
    assert not meets_source_needs(
        target, 70, {1: notice, 2: f"{line(60, 'x')} {footer}"}
    )
    assert not meets_source_needs(target, 70, {1: f"{line(8, 'n')} {footer}"})


def test_single_periodic_token_yields_no_source_requirements():
    codes = np.arange(200) % 30
    assert (
        compute_source_requirements(codes, codes == 3, np.zeros(204, bool), SETTINGS)
        is None
    )


def test_source_filter_has_no_false_negatives():
    rng, n_matches = random.Random(5), 0
    for _ in range(300):
        target = [
            f"w{i % period}" for period in [rng.choice([1, 7, 200])] for i in range(90)
        ]
        source = [
            word if rng.random() > 0.02 else "other"
            for word in target[rng.randrange(45) :]
        ]
        target, source, n_removed = (
            " ".join(target),
            " ".join(source),
            rng.randrange(89),
        )
        block = ExcerptBlock(make_excerpts({1: source, 9: target}), SETTINGS)
        block.cut[: block.offsets[1] + n_removed] = True
        if block.find_matches()[1].as_py():
            n_matches += 1
            assert meets_source_needs(target, n_removed, {1: source})
    assert n_matches > 100


def test_skips_blocks_with_common_lines_in_separate_excerpts(spark, monkeypatch):
    visit_counts = []
    original_visit = further_sources._visit

    def spy_visit(parts, visits, *args):
        visit_counts.append(visits.count())
        return original_visit(parts, visits, *args)

    monkeypatch.setattr(further_sources, "_visit", spy_visit)
    notice = line(70, "n")
    other = line(70, "o")
    footer = line(5, "f")
    partial_matches = [
        text for _ in range(30) for text in (notice, f"{other} {footer}")
    ]
    corpus = [f"{text} {line(9, f'u{i}x')}" for i, text in enumerate(partial_matches)]
    docs = documents(spark, [*corpus, f"{notice} mine {footer}"])
    deduped = dict(
        tuples(
            remove_passages(docs, PassageSettings(block_words=150)), "doc_id", "text"
        )
    )
    assert deduped[60] == f"mine {footer}"
    assert visit_counts[1:] == [0]


def test_parts_are_not_paired_with_every_block_sharing_a_line(spark, monkeypatch):
    row_counts = {}
    original_stored = further_sources.stored

    def spy_stored(df, path):
        df = original_stored(df, path)
        row_counts[path.rpartition("/")[2]] = df.count()
        return df

    monkeypatch.setattr(further_sources, "stored", spy_stored)
    notice = line(70, "n")
    other = line(70, "o")
    footer = line(5, "f")
    partial_matches = [
        text for _ in range(30) for text in (notice, f"{other} {footer}")
    ]
    corpus = [f"{text} {line(9, f'u{i}x')}" for i, text in enumerate(partial_matches)]
    docs = documents(spark, [*corpus, f"{notice} mine {footer}"])
    remove_passages(docs, PassageSettings(block_words=150))
    assert row_counts["open-64"] > 0 and row_counts["visits-64"] == 0


def test_finds_single_source_among_hundreds_of_excerpts():
    notice, footer = line(70, "n"), line(5, "f")
    partial_matches = {-i: [notice, footer][i % 2] for i in range(300)}
    assert not meets_source_needs(f"{notice} mine {footer}", 70, partial_matches)
    for i in (0, -63, -64, -299):
        assert meets_source_needs(
            f"{notice} mine {footer}",
            70,
            partial_matches | {i: f"{notice} yours {footer}"},
        )
