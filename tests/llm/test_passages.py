"""Substring deduplication removes all repeated passages, and only those similar to earlier text."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from garoa.llm import excerpt_block, queries
from garoa.llm.arrays import lengths_to_offsets
from garoa.llm.compact_windows import compact_windows, passage_ranges
from garoa.llm.excerpts import PassageSettings, _build_span_batch
from garoa.llm.passages import (
    find_matches,
    find_passages,
    remove_passages,
    report_passages,
)
from garoa.llm.tables import read_table
from tests.compare import records, tuples
from tests.llm import texts
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    jaccard,
    split_words,
    generate_text,
    shingles,
)


def find_duplicate_words(docs: dict[int, str], ngram_size: int) -> set[tuple[int, int]]:
    """Return (doc_id, position) for each word in an n-gram shared with an earlier document."""
    first_seen, duplicates = {}, set()
    for doc_id in sorted(docs):
        tokens = split_words(docs[doc_id])
        for start in range(len(tokens) - ngram_size + 1):
            if (
                first_seen.setdefault(
                    hash(tuple(tokens[start : start + ngram_size])), doc_id
                )
                < doc_id
            ):
                duplicates.update(
                    (doc_id, pos) for pos in range(start, start + ngram_size)
                )
    return duplicates


def assert_complete_and_sound(
    docs: dict[int, str], passages: list[tuple[int, int, int]]
) -> None:
    removed = {
        (doc_id, pos) for doc_id, start, end in passages for pos in range(start, end)
    }
    assert find_duplicate_words(docs, 50) <= removed
    passages_by_doc = defaultdict(list)
    seen_shingles = set()
    for doc_id, start, end in passages:
        passages_by_doc[doc_id].append(slice(start, end))
    for doc_id in sorted(docs):
        tokens = split_words(docs[doc_id])
        for passage in passages_by_doc[doc_id]:
            shingle_set = shingles(tokens[passage])
            assert len(tokens[passage]) >= 50 and len(
                shingle_set & seen_shingles
            ) >= 0.8 * len(shingle_set)
        seen_shingles |= shingles(tokens)


def unique(count: int, prefix: str) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def similar_words(target: list[str], source: list[str]) -> set[int]:
    """Brute-force word positions in target spans similar to a source span with the same end shingles."""
    target, source = (
        list(zip(*(words[offset:] for offset in range(5))))
        for words in (target, source)
    )
    anchors = [
        (i, j) for i, a in enumerate(target) for j, b in enumerate(source) if a == b
    ]
    positions = set()
    for first, source_first in anchors:
        for last, source_last in reversed(anchors):
            if last - first < 45 or positions.issuperset(range(first, last + 5)):
                break
            shingle_sets = set(target[first : last + 1]), set(
                source[source_first : source_last + 1]
            )
            if jaccard(*shingle_sets) >= 0.8:
                positions.update(range(first, last + 5))
    return positions


def make_edited_versions(count: int, seed) -> list[str]:
    """Return shuffled versions of a text with a repeated phrase, each edited from an earlier one."""
    rng = random.Random(str(seed))
    repeated_phrase = texts.words(9, (seed, "refrain"))
    sections = (
        texts.words(rng.randint(10, 40), (seed, i)) + repeated_phrase for i in range(3)
    )
    versions = [sum(sections, [])]
    while len(versions) < count:
        words = list(rng.choice(versions))
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 3)] = texts.words(
                rng.randint(0, 3), rng.random()
            )
        versions.append(words)
    return [" ".join(words) for words in rng.sample(versions, count)]


def removed_word_positions(matches: list[dict]) -> set[tuple[int, int]]:
    return {
        (m["doc_id"], pos)
        for m in matches
        for pos in range(m["first_word"], m["end_word"])
    }


def assert_similar_to_sources(docs: dict[int, str], matches: list[dict]) -> None:
    words = {doc_id: split_words(text) for doc_id, text in docs.items()}
    for match in matches:
        target = words[match["doc_id"]][match["first_word"] : match["end_word"]]
        source = words[match["source_id"]][
            match["source_first_word"] : match["source_end_word"]
        ]
        matched_text = (
            docs[match["doc_id"]]
            .encode()[match["first_byte"] : match["end_byte"]]
            .decode()
        )
        assert (
            match["source_id"] < match["doc_id"] and split_words(matched_text) == target
        )
        assert len(target) >= 50 and jaccard(shingles(target), shingles(source)) >= 0.8


@given(
    st.lists(st.lists(st.integers(0, 6), max_size=25), max_size=3), st.integers(1, 6)
)
def test_each_long_subsequence_belongs_only_to_its_min_hash_window(rows, width):
    hashes, offsets = np.array(sum(rows, []), np.uint64), lengths_to_offsets(
        [len(row) for row in rows]
    )
    hashes <<= 47
    subsequences = [
        (start, end, centre)
        for left, centre, right in compact_windows(hashes, offsets, width).T
        for start in range(left, centre + 1)
        for end in range(max(centre + 1, start + width), right + 1)
    ]
    assert sorted(subsequences) == [
        (start, end, start + hashes[start:end].argmin())
        for low, high in zip(offsets, offsets[1:])
        for start in range(low, high)
        for end in range(start + width, high + 1)
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 900), st.integers(1, 300), st.integers(0, 3)),
        min_size=1,
    )
)
@example([(0, 300, 1), (290, 20, 2)])
def test_each_passage_with_enough_collisions_is_covered_by_one_span(windows):
    window_type = pa.struct(dict.fromkeys(("low", "starts", "first_id"), pa.int64()))
    window_array = pa.array([windows] * 2, pa.list_(window_type))
    docs = pa.record_batch(
        {"doc_id": [5, 6], "extent": [1350] * 2, "windows": window_array}
    )
    spans = _build_span_batch(docs, PassageSettings()).to_pylist()
    collision_counts = Counter(
        pos for low, starts, _ in windows for pos in range(low, low + starts)
    )
    for start in (pos for pos, count in collision_counts.items() if count >= 2):
        doc_ids = [
            s["doc_id"] for s in spans if s["first_word"] <= start <= s["end_word"] - 50
        ]
        assert doc_ids == [5, 6]


def test_removes_later_occurrences_of_a_passage_at_exact_boundaries(spark):
    passage = unique(50, "café")
    short = unique(49, "s")
    self_repeat = unique(60, "own")
    long = generate_text(150, "nearly")
    doc_texts = [
        f"Early words. {passage}. {long} Then {short}",
        f"Olá, mundo!\n{passage.upper()}.\nThe rest.",
        f"Only {short} here",
        f"{self_repeat} and again {self_repeat}",
        f"Begin {replace_words(long, 40, 100)} finish",
        passage,
    ]
    report = report_passages(documents(spark, doc_texts))
    assert tuples(report, "doc_id", "text") == list(
        enumerate(
            [
                doc_texts[0],
                "Olá, mundo!\nThe rest.",
                doc_texts[2],
                doc_texts[3],
                "Begin finish",
                "",
            ]
        )
    )


def test_matches_whole_passage_despite_substitutions_insertions_and_deletions(spark):
    # Each case is (original word count, edit position, words deleted, words inserted).
    similar = [
        (100, 49, 2, 2),
        (90, 45, 0, 2),
        (90, 44, 2, 0),
        (60, 8, 0, 1),
        (3000, 1300, 300, 300),
    ]
    dissimilar = [(60, 29, 4, 4), (80, 40, 0, 20), (100, 40, 20, 0)]
    doc_texts, expected = [], []
    for case, (size, pos, n_deleted, n_inserted) in enumerate(similar + dissimilar):
        original = unique(size, f"c{case}w").split()
        edited = (
            original[:pos]
            + unique(n_inserted, f"c{case}new").split()
            + original[pos + n_deleted :]
        )
        assert (jaccard(shingles(original), shingles(edited)) >= 0.8) == (
            case < len(similar)
        )
        doc_texts += [" ".join(original), " ".join(edited)]
        if case < len(similar):
            expected.append((2 * case + 1, 0, len(edited), 2 * case))
    passages = find_passages(documents(spark, doc_texts))
    assert tuples(passages, "doc_id", "first_word", "end_word", "source_id") == expected


def test_finds_near_duplicate_despite_earlier_variants_and_fragments(spark):
    doc_texts, expected = [], set()
    for case in range(12):
        original = unique(50, f"c{case}w")
        if case % 2:
            doc_texts.append(replace_words(original, 15))
        else:
            parts = [
                " ".join(original.split()[start : start + 20]) for start in (0, 15, 30)
            ]
            doc_texts += [
                f"{part} {unique(30, f'c{case}p{i}w')}" for i, part in enumerate(parts)
            ]
        doc_texts += [original, original, replace_words(original, 35)]
        expected.add((len(doc_texts) - 1, 0, 50, len(doc_texts) - 3))
    passages = find_passages(documents(spark, doc_texts))
    assert expected <= set(
        tuples(passages, "doc_id", "first_word", "end_word", "source_id")
    )


def test_near_duplicates_with_repeated_shingles_match_brute_force(spark):
    doc_texts = [text for seed in range(40) for text in make_edited_versions(5, seed)]
    expected = {
        (doc_id, pos)
        for doc_id, text in enumerate(doc_texts)
        for source in doc_texts[doc_id - doc_id % 5 : doc_id]
        for pos in similar_words(text.split(), source.split())
    }
    matches = records(find_matches(documents(spark, doc_texts)))
    assert_similar_to_sources(dict(enumerate(doc_texts)), matches)
    assert (
        removed_word_positions(matches) <= expected
        and len(removed_word_positions(matches)) >= 0.99 * len(expected) > 10_000
    )


def test_removes_same_words_when_a_cluster_spans_many_blocks(spark):
    doc_texts = [
        f"{generate_text(20, i)} {text} {generate_text(20, -i)}"
        for i, text in enumerate(make_edited_versions(150, 0))
    ]
    docs = documents(spark, doc_texts)
    small_block_matches = records(
        find_matches(docs, PassageSettings(block_words=2_000))
    )
    assert_similar_to_sources(dict(enumerate(doc_texts)), small_block_matches)
    assert removed_word_positions(small_block_matches) == removed_word_positions(
        records(find_matches(docs))
    )


def test_verification_count_scales_linearly_with_passage_variants(monkeypatch):
    calls, verify = [], excerpt_block.similar_spans
    monkeypatch.setattr(
        excerpt_block, "similar_spans", lambda *args: calls.append(1) or verify(*args)
    )
    rng = random.Random(3)
    passage = unique(80, "w")
    calls_per_doc = []
    for count in (200, 400, 800):
        variants = (
            replace_words(passage, *rng.sample(range(80), 2)) for _ in range(count)
        )
        doc_texts = [text.replace("new", f"own{i}x") for i, text in enumerate(variants)]
        zero_offsets = dict.fromkeys(("first_word", "first_byte"), [0] * count)
        table = pa.table({"doc_id": range(count), "text": doc_texts, **zero_offsets})
        calls.clear()
        matches = excerpt_block.ExcerptBlock(table, PassageSettings()).find_matches()
        assert sum(map(bool, matches.to_pylist())) > 0.9 * count
        calls_per_doc.append(len(calls) / count)
    assert max(calls_per_doc) < 3 and calls_per_doc[-1] < 1.25 * calls_per_doc[0]


def test_finds_all_exact_duplicates_in_overlapping_excerpts(spark):
    """Short excerpts come first so they become candidate sources for passages they do not contain."""
    rng = random.Random(1)
    source_words = texts.words(2600, "book") + ["echo"] * 200
    lengths = [45] * 250 + [rng.randint(40, 90) for _ in range(120)]
    starts = [rng.randrange(len(source_words)) for _ in lengths]
    doc_texts = [
        f"{generate_text(5, i)} {' '.join(source_words[start : start + length])} {generate_text(5, -i)}"
        for i, (start, length) in enumerate(zip(starts, lengths))
    ]
    doc_texts += [" ".join(source_words), "preface " + " ".join(source_words[3:])]
    passages = tuples(
        find_passages(documents(spark, doc_texts, 3)),
        "doc_id",
        "first_word",
        "end_word",
    )
    assert_complete_and_sound(dict(enumerate(doc_texts)), passages)


@pytest.mark.parametrize("period", [1, 3, 20])
def test_periodic_text_yields_few_windows_covering_every_start(period):
    hashes = np.resize(np.random.default_rng(0).permutation(period), 5000).astype(
        np.uint64
    )
    _, low, high = passage_ranges(hashes, np.array([0, 5000]), 46)
    assert len(low) <= 3 and [0, *high] == [*low, 5000 - 45]


def test_finds_all_exact_duplicates_in_periodic_excerpts(spark):
    rng, doc_texts = random.Random(2), []
    for seed in range(300):
        source_words = []
        for part in range(4):
            source_words += texts.words(rng.randint(1, 25), (seed, part)) * rng.randint(
                1, 9
            )
        for _ in range(4):
            start = rng.randrange(len(source_words) // 2)
            doc_texts.append(
                " ".join(source_words[start : start + rng.randint(50, 130)])
            )
    passages = tuples(
        find_passages(documents(spark, doc_texts, 3)),
        "doc_id",
        "first_word",
        "end_word",
    )
    assert_complete_and_sound(dict(enumerate(doc_texts)), passages)


def test_single_word_runs_match_their_sources_across_small_blocks(spark):
    rng = random.Random(4)
    word_lists = (rng.sample("abcdef", 4) for _ in range(120))
    docs = dict(
        enumerate(
            "".join(f"{w} " * rng.randint(9, 60) for w in words) for words in word_lists
        )
    )
    settings = PassageSettings(block_words=300)
    matches = records(find_matches(documents(spark, list(docs.values()), 3), settings))
    assert_similar_to_sources(docs, matches)
    assert find_duplicate_words(docs, 50) <= removed_word_positions(matches)


def test_edge_case_rows_keep_columns_and_emptied_documents_are_dropped(spark):
    suffix = " ".join(texts.LONG_TEXT.split()[-60:])
    extra_rows = [(8, generate_text(80, "twice")), (2**41, f"Quoted: {suffix}")]
    docs = documents(spark, EDGE_CASE_ROWS + extra_rows)
    deduped_df = remove_passages(docs)
    assert deduped_df.columns == docs.columns
    expected = dict(texts.sort_rows(row for row in EDGE_CASE_ROWS if row[0])) | {
        2**41: "Quoted: "
    }
    assert tuples(deduped_df, "doc_id", "text") == sorted(expected.items())


def test_empty_input_returns_no_rows(spark):
    assert tuples(remove_passages(documents(spark, []))) == []


def test_query_removes_all_duplicates_and_preserves_other_texts(spark, data_dir):
    docs = dict(tuples(read_table(spark, data_dir, "documents"), "doc_id", "text"))
    rows = records(queries.repeated_passages(spark, data_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(docs)
    passages = [
        (r["doc_id"], p["first_word"], p["end_word"])
        for r in rows
        for p in r["passages"]
    ]
    assert_complete_and_sound(docs, passages)
    for row in rows:
        text = docs[row["doc_id"]]
        assert (row["text"] != text) == row["has_repeats"]
        assert (
            len(split_words(row["text"]))
            == len(split_words(text)) - row["n_words_removed"]
        )


def test_every_corpus_match_is_similar_to_its_reported_source(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    assert_similar_to_sources(
        dict(tuples(docs, "doc_id", "text")), records(find_matches(docs))
    )
