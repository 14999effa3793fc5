"""Finding and dropping training documents that quote a benchmark, through the phrase index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
)

from garoa.llm.corpus import deduplicate_by_id, scratch_dir, stored
from garoa.llm.phrase_index import PhraseIndex, build_index, extract_terms
from garoa.operators.relational import broadcast_if_small, lookup_join

WINDOW_WORDS = 10


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``item_id`` and ``terms`` for each distinct run of ``size`` words in an item's text.

    A shorter item is one window, and an item without words has none.
    """
    words = col("words")
    starts = sequence(lit(1), greatest(F.size(words) - size + 1, lit(1)))
    windows = array_distinct(
        transform(starts, lambda start: F.slice(words, start, size))
    )
    # A generator keeps the text from being split anew for every window.
    return (
        benchmark.select(
            "item_id", explode_outer(array(extract_terms("text"))).alias("words")
        )
        .filter(F.size(words) > 0)
        .select("item_id", explode(windows).alias("terms"))
    )


def measure_contamination(
    index: PhraseIndex, benchmark: DataFrame, size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """For every indexed row: ``doc_id``, ``n_words``, ``n_hit`` and the sorted ``item_ids``.

    ``n_hit`` counts the words inside any occurrence of a window, and ``item_ids`` are the items
    whose windows occur. A null or empty text has no words and no hits. Items that share an id
    count as one; an item without an id makes hits but is not listed. An empty benchmark hits
    nothing. With ``slop``, a window also occurs where its words are that far out of place.

    A window is searched once however many items have it, and items are listed once for all the
    documents that quote the same windows.
    """
    windows = benchmark_windows(benchmark, size)
    phrases = _distinct_phrases(windows)
    spans = collect_set(struct("start", "length"))
    places = transform(
        spans, lambda at: sequence(at["start"], at["start"] + at["length"] - 1)
    )
    quoting = stored(
        index.search(phrases, slop)
        .groupBy("segment", "slot")
        .agg(
            F.size(array_distinct(flatten(places))).alias("n_hit"),
            sort_array(collect_set("phrase_id")).alias("phrase_ids"),
        )
        .withColumn("quotes", unhex(sha2(to_json("phrase_ids"), 256)))
    )
    items = (
        quoting.select("quotes", "phrase_ids")
        .distinct()
        .select("quotes", explode("phrase_ids").alias("phrase_id"))
        .join(windows.join(phrases, "terms").drop("terms"), "phrase_id")
        .groupBy("quotes")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    hits = lookup_join(quoting, items, ["quotes"])
    return (
        index.documents()
        .join(hits, ["segment", "slot"], "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``contamination`` through an index that is built for this one search and removed after it."""
    with scratch_dir(docs.sparkSession) as folder:
        return stored(
            measure_contamination(
                build_index(docs, f"{folder}/index"), benchmark, **options
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """The documents in which no window occurs, one row per id as ``identified`` chooses it."""
    docs = deduplicate_by_id(docs)
    phrases = _distinct_phrases(benchmark_windows(benchmark, size))
    with scratch_dir(docs.sparkSession) as folder:
        matches = build_index(docs, f"{folder}/index").search(phrases, slop)
        quoting = stored(matches.select("doc_id").distinct())
    return docs.join(broadcast_if_small(quoting), "doc_id", "left_anti")


def _distinct_phrases(windows: DataFrame) -> DataFrame:
    distinct = windows.select("terms").distinct()
    return stored(distinct.withColumn("phrase_id", monotonically_increasing_id()))
