"""Picking, joining and spreading rows in ways that hold up when one key has much of the data."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# At up to a few hundred bytes per key, this many rows make a broadcast of some tens of megabytes.
MAX_BROADCAST_KEYS = 200_000
# So do this many eight-byte hashes.
MAX_BROADCAST_HASHES = 1_000_000
# A sieve has as many words of 64 bits. A key sets those that these places of its hash name.
_SIEVE_WORDS = 1_000_000
_SIEVE_PLACES = (40, 46, 52, 58)


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` itself, or a ``ValueError`` naming the columns it lacks. Runs no job."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """All rows of a few tables with the same columns, matched by name. Repeats stay."""
    return reduce(lambda left, right: left.unionByName(right), tables)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Each key's whole row that comes last by ``order``."""
    # An aggregate, unlike a ranking window, sends at most one row per key from each task.
    rest = struct(*(name for name in df.columns if name not in keys))
    winners = df.groupBy(*keys).agg(max_by(rest, struct(*order)).alias("_winner"))
    return winners.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )


def count_by_station(df: DataFrame, name: str) -> DataFrame:
    """Each ``station_id`` with the number of its rows, under ``name``."""
    return df.groupBy("station_id").agg(F.count("*").alias(name))


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join many ``facts`` to an aggregate with one row per key, however hot a key is.

    Adaptive execution broadcasts ``lookup`` when it measures it as small, and otherwise cuts an
    oversized partition of ``facts`` into pieces. It only cuts when both sides come straight from a
    shuffle, which an aggregate grouped by the join keys does not; rebalancing it sees to that.
    """
    return facts.join(lookup.hint("rebalance"), list(keys), how)


def broadcast_if_small(keys: DataFrame, count: int | None = None) -> DataFrame:
    """Mark a narrow table of keys for broadcast, but only if it counts few enough rows.

    For joining a large table, whose shuffle would already be under way by the time adaptive
    execution learned that the keys are few. The mark carries through a later aggregation. Pass
    ``count`` if it is known already.
    """
    rows = keys.count() if count is None else count
    return broadcast(keys) if rows <= MAX_BROADCAST_KEYS else keys


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """At least the ``rows`` whose key is in ``wanted``, and few others if that is cheap to arrange.

    A semi-join ahead of an aggregation could send all of a hot key's rows to one task. This never
    shuffles ``rows``: it broadcasts hashes of the wanted keys, or keeps every row if they are many.
    """
    digests = _broadcast_key_hashes_if_small(wanted, keys)
    if digests is None:
        return rows
    return rows.join(digests, xxhash64(*keys) == col("_digest"), "left_semi")


def bloom_filter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`prefiltered`, for wanted keys that may be many and still few among the ``rows``.

    It broadcasts a Bloom filter of bounded size, which lets ever more other rows pass as it fills.
    """
    digest = xxhash64(*keys)
    one = lit(1).cast("long")
    word = pmod(digest, lit(_SIEVE_WORDS))
    places = (shiftright(digest, at).bitwiseAND(63).cast("int") for at in _SIEVE_PLACES)
    each = (call_function("shiftleft", one, place) for place in places)
    bits = reduce(lambda ours, theirs: ours.bitwiseOR(theirs), each)
    sieve = wanted.groupBy(word.alias("_word")).agg(bit_or(bits).alias("_bits"))
    passes = (word == col("_word")) & (bits.bitwiseAND(col("_bits")) == bits)
    return rows.join(broadcast(sieve), passes, "left_semi")


def join_with_prefilter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """An inner join with a narrow, stored table. Few ``rows`` without a partner are shuffled."""
    if wanted.count() <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(wanted), list(keys))
    return bloom_filter_by_keys(rows, wanted, keys).join(wanted, list(keys))


def with_prefilter_flag(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """All ``rows``, with a ``flag`` that is true for those which :func:`prefiltered` keeps."""
    digests = _broadcast_key_hashes_if_small(wanted, keys)
    if digests is None:
        return rows.withColumn(flag, lit(True))
    joined = rows.join(digests, xxhash64(*keys) == col("_digest"), "left")
    return joined.withColumn(flag, isnotnull("_digest")).drop("_digest")


def _broadcast_key_hashes_if_small(
    wanted: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    digests = wanted.select(xxhash64(*keys).alias("_digest")).distinct()
    return broadcast(digests) if digests.count() <= MAX_BROADCAST_HASHES else None


def spread(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Share ``df`` among all cores ahead of costly work, if it is read in too few splits for that.

    An input with splits for half the cores is left where it is, whatever its size. Naming the
    ``source`` that ``df`` derives from row by row saves planning all of ``df`` to count them.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = (df if source is None else source).rdd.getNumPartitions()
    return df.repartition(cores) if 2 * splits < cores else df
