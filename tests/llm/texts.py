"""Small test corpora and text helpers. All texts are synthetic."""

import random
import re

from hypothesis import strategies as st

from garoa.llm.corpus import tokenizer_path
from garoa.schemas import LONG, TEXT, build_schema
from garoa.session import create_small_df

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "class_id",
    "passages",
    "doc",
    "row",
    "n_words",
    "ids",
    "a.`b",
)

# Text fragments that tokenizers, normalizers and word splitters are known to handle differently.
FRAGMENTS = [
    *[
        "the",
        "Then",
        "ing",
        "aaaa",
        "a",
        "e",
        "s",
        "re",
        "ll",
        "7",
        "42",
        "'",
        "'re",
        "'ll",
        "'s",
    ],
    *[
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
    ],
    *[
        ".",
        ",",
        "!",
        "<",
        "|",
        ">",
        "</w>",
        "<s>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<0x41>",
    ],
    *[
        "\u2581",
        "é",
        "\u0301",
        "\u0323",
        "\u0338",
        "İ",
        "Σ",
        "ß",
        "\u212a",
        "\u1100",
        "\u1161",
    ],
    *["\u11a8", "日本語", "\u0e44\u0e21\u0e48", "\U0001f327", "\U0001d4b3", "\ufffd"],
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def tokenizer_file(name: str) -> bytes:
    with open(tokenizer_path(name), "rb") as file:
        return file.read()


def words(count: int, seed) -> list[str]:
    """Generate synthetic words. Different seeds almost never share a 5-gram."""
    rng = random.Random(str(seed))
    syllables = [
        "ba",
        "ke",
        "mi",
        "no",
        "su",
        "tré",
        "vol",
        "zan",
        "ri",
        "du",
        "po",
        "lu",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed) -> str:
    """Generate a text of ``count`` synthetic words, with 10 per sentence and 30 per line."""
    separators = [
        ".\n" if i % 30 == 29 else ". " if i % 10 == 9 else " " for i in range(count)
    ]
    return "".join(
        word + sep for word, sep in zip(words(count, seed), separators)
    ).rstrip()


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at the given positions replaced."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def shingles(tokens: list[str], size: int = 5) -> set[tuple]:
    return set(zip(*(tokens[offset:] for offset in range(size))))


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


LONG_TEXT = generate_text(400_000, "long")
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "".join(FRAGMENTS)),
    (5, generate_text(80, "twice")),
    (5, generate_text(80, "twice")),
    (6, generate_text(70, "one version")),
    (6, generate_text(70, "another version")),
    (None, generate_text(60, "no id")),
    (-7, "x" * 20_000),
    (2**40, LONG_TEXT),
]


def documents(spark, rows, num_partitions: int = 2):
    """Build a documents DataFrame that also includes ``CONFLICTING_COLUMNS``.

    Each row is a ``(doc_id, text)`` tuple or a bare text, whose zero-based index becomes its ID.
    """
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    schema = build_schema(
        doc_id=LONG, text=TEXT, **dict.fromkeys(CONFLICTING_COLUMNS, TEXT)
    )
    extra_values = ["other", None] * len(CONFLICTING_COLUMNS)
    padded_rows = [(*row, *extra_values[: len(CONFLICTING_COLUMNS)]) for row in rows]
    return create_small_df(spark, padded_rows, schema).repartition(num_partitions)


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of ``tests.compare.tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
