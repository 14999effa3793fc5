"""Each pipeline stage handles injected bad documents and edge-case rows."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from garoa.llm.corpus import stored, tokenizer_path
from garoa.llm.pieces import decode_pieces
from garoa.schemas import INT, LONG, TEXT, build_schema
from garoa.session import create_small_df
from tests.compare import tuples
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    PIECE_MODEL,
    documents,
    replace_words,
    generate_text,
)

# The toxic word and the benchmark item are synthetic test data.
INSULT = "grobnitz"
ITEM = generate_text(25, "item")
PASSAGE = generate_text(60, "passage")
CLEAN = {doc_id: generate_text(120, doc_id) for doc_id in range(100, 160)} | {
    200: f"{generate_text(90, 'a')}\n{PASSAGE}"
}
TOXIC = {doc_id: f"{generate_text(40, doc_id)} {INSULT}" for doc_id in range(160, 180)}
PLANTED = {
    201: CLEAN[100],
    202: replace_words(CLEAN[101], 50),
    203: f"{PASSAGE}\nUnique {generate_text(90, 'b')}",
    204: f"{generate_text(90, 'c')} {ITEM}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in CLEAN | TOXIC]
    tables = {
        "documents": documents(spark, (CLEAN | TOXIC | PLANTED).items()),
        "labels": create_small_df(
            spark, labels, build_schema(doc_id=LONG, quality=INT, toxic=INT)
        ),
        "benchmark": create_small_df(
            spark, [(1, ITEM)], build_schema(item_id=LONG, text=TEXT)
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_removes_injected_cases_and_preserves_clean_documents(spark, folder):
    decoded = decode_pieces(
        corpus_pipeline.run(spark, folder), tokenizer_path(PIECE_MODEL)
    )
    assert dict(tuples(decoded)) == CLEAN | {203: f"Unique {generate_text(90, 'b')}"}


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        (EDGE_CASE_ROWS + [(200, CLEAN[200]), (203, PLANTED[203])], [10, 9, 9, 9, 9]),
        ([], [0] * 5),
    ],
    ids=["odd", "empty"],
)
def test_stages_preserve_input_schema(spark, folder, rows, kept):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], folder)))
    assert [result.count() for result in results[1:]] == kept
    for result in results[1:-1]:
        assert result.dtypes == docs.dtypes
        assert result.filter("n_chars != length(text)").isEmpty()
