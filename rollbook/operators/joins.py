"""Skew-aware joins that keep partitions balanced when one key has a large share of the rows."""

from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rollbook.functions.values import holds
from rollbook.operators import skew
from rollbook.operators.columns import suffix_colliding_columns
from rollbook.scratch import materialize

SALT = "_salt"

_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# The Bloom filter is stored as a table of indexed 64-bit words. Each key sets a few bits in a single word.
_BYTES_PER_WORD_ROW, _BITS_PER_KEY = 24, 5


class ChildTable(NamedTuple):
    """The many side of a one-to-many join, with the columns that uniquely identify a row within a key."""

    rows: DataFrame
    row_id: Sequence[str]


class KeyMatches(NamedTuple):
    """Counts of matched rows and distinct matched keys. `spared` holds the Bloom filter's false-positive keys."""

    row_count: int
    key_count: int
    spared: DataFrame | None = None


def prepare_skew_join(
    facts: DataFrame, dimension: DataFrame, key: str, row_id: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Prepare a possibly skewed fact table and a dimension with one row per key for a join on `key` and `SALT`.

    The dimension is broadcast only if its estimated size, or failing that its measured size, is within Spark's
    broadcast threshold. Otherwise, fact rows with a hot key are salted with a hash of `row_id`, which is deterministic
    across task retries, and the key's dimension row is replicated to every salt. A constant salt is optimized away.
    A side that must be profiled and comes from a join or an aggregate is materialized to avoid recomputing it.
    """
    fact_salt = dimension_salt = F.lit(0)
    broadcast_threshold = skew.get_broadcast_threshold(facts.sparkSession)
    if skew.estimate_size_bytes(dimension) > broadcast_threshold:
        is_broadcastable = False
        if broadcast_threshold > 0 and not skew.is_plain_scan(dimension):
            dimension = skew.materialize_if_shuffled(dimension)
            is_broadcastable = skew.measured_bytes(dimension) <= broadcast_threshold
            dimension = dimension.hint("broadcast" if is_broadcastable else "merge")
        if not is_broadcastable and list(row_id) != [key]:
            facts = skew.materialize_if_shuffled(facts)
            if hot_keys := skew.find_hot_keys(facts, key):
                fact_salt = _row_salt(key, hot_keys, row_id)
                dimension_salt = _explode_salts(key, hot_keys)
    return facts.withColumn(SALT, fact_salt), dimension.withColumn(SALT, dimension_salt)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    row_id: Sequence[str],
    match_nulls: bool = False,
) -> DataFrame:
    """Join facts to a dimension with one row per key, using the strategy chosen by `prepare_skew_join`."""
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"a lookup is one of {_LOOKUP_JOIN_TYPES}, not {how!r}")
    facts, dimension = prepare_skew_join(facts, dimension, key, row_id)
    dimension = dimension.withColumnsRenamed({key: "_its_key", SALT: "_its_salt"})
    key_condition = (
        F.equal_null(key, "_its_key")
        if match_nulls
        else F.col(key) == F.col("_its_key")
    )
    joined = facts.join(
        dimension, key_condition & (F.col(SALT) == F.col("_its_salt")), how
    )
    return joined.drop(SALT, "_its_key", "_its_salt")


def join_children(
    parents: DataFrame, children: Sequence[ChildTable], key: str
) -> DataFrame:
    """Left-join a table with one row per key to several children, producing every combination of a key's child rows.

    Hot keys are salted over a grid with one axis per salted child. A child row is hashed to one bucket on its own axis
    and replicated along the others, so each combination is produced in exactly one cell (Afrati and Ullman,
    "Optimizing joins in a map-reduce environment", 2010). All joins share their keys, so each table is shuffled once.
    For example, a student's million days and three grades may become 64 cells, each with all three grades and a 64th
    of the days. Pass the largest child last so that its rows go through only one join. Salting is skipped if every
    child's `row_id` is the join key itself.
    """
    one_to_one = all(list(child.row_id) == [key] for child in children)
    num_partitions, salt_buckets = (
        (None, [])
        if one_to_one
        else skew.plan_skew_join([child.rows for child in children], key)
    )
    salt_columns = {
        i: f"_axis_{i}" for i, hot_keys in enumerate(salt_buckets) if hot_keys
    }
    join_keys = [key, *salt_columns.values()]

    def salt_and_repartition(df: DataFrame, child_index: int | None) -> DataFrame:
        for i, salt_column in salt_columns.items():
            salt = (
                _row_salt(key, salt_buckets[i], children[i].row_id)
                if i == child_index
                else _explode_salts(key, salt_buckets[i])
            )
            df = df.withColumn(salt_column, salt)
        return df.repartition(num_partitions, *join_keys) if num_partitions else df

    joined = salt_and_repartition(parents, None)
    for i, child in enumerate(children):
        child_df = salt_and_repartition(child.rows.dropna(subset=[key]), i).withColumn(
            "_found", F.lit(True)
        )
        joined = joined.join(child_df.hint("merge"), join_keys, "left")
        if i in salt_columns:
            # A salted key always has child rows, so an empty bucket must not add a null-padded row.
            joined = joined.where(
                F.col("_found")
                | (skew.get_salt_bucket_count(key, salt_buckets[i]) == 1)
            )
        joined = joined.drop("_found")
    return joined.drop(*salt_columns.values())


def find_orphans(
    children: DataFrame, parents: DataFrame, key: str, *, row_id: Sequence[str]
) -> DataFrame:
    """Return child rows with no matching parent. Rows with a null foreign key are not considered orphans."""
    return lookup_join(
        children.dropna(subset=[key]),
        parents.select(key),
        key,
        "left_anti",
        row_id=row_id,
    )


def flag_members(
    df: DataFrame,
    members: DataFrame,
    key: str,
    flag_column: str,
    *,
    row_id: Sequence[str],
) -> DataFrame:
    """Add a non-null flag for whether the row's key is in `members`. Duplicate members do not multiply rows."""
    member_keys = (
        members.select(key).dropna().distinct().withColumn(flag_column, F.lit(True))
    )
    return lookup_join(df, member_keys, key, "left", row_id=row_id).withColumn(
        flag_column, holds(F.col(flag_column))
    )


def build_bloom_filter(keys: DataFrame, key: str) -> DataFrame | None:
    """Build a materialized Bloom filter of integer keys that fits the broadcast threshold for any number of keys.

    Return None if the keys themselves can be broadcast, or if the threshold rules out broadcasting altogether.
    """
    num_words = _bloom_word_count(keys)
    if num_words < 1 or _can_broadcast(keys):
        return None
    word_index, bitmask = _bloom_position(key, num_words)
    return materialize(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )


def flag_candidates(
    df: DataFrame,
    keys: DataFrame,
    key: str,
    flag_column: str,
    *,
    bloom: DataFrame | None = None,
) -> DataFrame:
    """Flag every row whose integer key is in `keys`, allowing false positives.

    `df` is not shuffled. The flag is exact if `keys` can be broadcast. Larger key sets use `build_bloom_filter`, or a
    prebuilt filter passed as `bloom`. If broadcasting is disabled, all rows with a non-null key are flagged.
    """
    if _can_broadcast(keys):
        return df.withColumn(flag_column, holds(F.col(key).isin(keys.select(key))))
    bloom = bloom or build_bloom_filter(keys, key)
    has_key = F.col(key).isNotNull()
    if bloom is None:
        return df.withColumn(flag_column, has_key)
    word_index, bitmask = _bloom_position(key, _bloom_word_count(keys))
    probed = df.join(bloom.hint("broadcast"), word_index == F.col("_word"), "left")
    return probed.withColumn(
        flag_column, has_key & holds(F.col("_bits").bitwiseAND(bitmask) == bitmask)
    ).drop("_word", "_bits")


def match_keys(
    df: DataFrame, keys: DataFrame, key: str, *, bloom: DataFrame | None = None
) -> KeyMatches:
    """Count the rows whose integer key is in the materialized, distinct `keys`, in one pass over the key column.

    If a Bloom filter is used, the same pass materializes its false-positive keys.
    """
    bloom = bloom or build_bloom_filter(keys, key)
    candidates = (
        flag_candidates(df, keys, key, "_candidate", bloom=bloom)
        .where("_candidate")
        .groupBy(key)
        .count()
    )
    if bloom is None:
        matched = candidates if _can_broadcast(keys) else candidates.join(keys, key)
        return KeyMatches(
            *matched.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
        )

    # An anti join would drop the matches being counted, and Spark could shuffle all rows of a hot key to one task.
    joined = candidates.join(
        keys.select(key, F.lit(True).alias("_listed")), key, "left"
    )
    is_match = F.col("_listed")
    observation = Observation()
    metrics = F.sum(F.when(is_match, F.col("count"))).alias("rows"), F.count(
        is_match
    ).alias("keys")
    false_positives = materialize(
        joined.observe(observation, *metrics)
        .where(is_match.isNull())
        .select(key, F.lit(True).alias("_spared"))
    )
    return KeyMatches(
        *(observation.get.get(name) or 0 for name in ("rows", "keys")), false_positives
    )


def anti_join_keys(
    df: DataFrame,
    keys: DataFrame,
    key: str,
    *,
    row_id: Sequence[str],
    bloom: DataFrame | None = None,
    matches: KeyMatches | None = None,
) -> DataFrame:
    """Return exactly the rows whose integer key is null or not in the materialized, distinct `keys`.

    If `keys` is too large to broadcast, `match_keys` finds the false positives of `flag_candidates`, unless the caller
    passes `matches` computed for the same `df`. There are far fewer false positives than keys, and broadcasting them
    lets each task filter locally. `df` is shuffled only if they are also too large to broadcast.
    """
    bloom = bloom or build_bloom_filter(keys, key)
    if bloom is not None:
        false_positives = (matches or match_keys(df, keys, key, bloom=bloom)).spared
        if _can_broadcast(false_positives):
            flagged = flag_candidates(df, keys, key, "_candidate", bloom=bloom)
            joined = lookup_join(flagged, false_positives, key, "left", row_id=row_id)
            return joined.where(~F.col("_candidate") | holds(F.col("_spared"))).drop(
                "_candidate", "_spared"
            )
    return lookup_join(df, keys, key, "left_anti", row_id=row_id)


def reconcile(left: DataFrame, right: DataFrame, key: str, suffix: str) -> DataFrame:
    """Full outer join two tables that each have one row per key.

    Colliding right-side column names get `suffix`. The `in_left` and `in_right` flags show which sides have the key.
    """
    right = suffix_colliding_columns(right, left.columns, key, suffix).withColumn(
        "in_right", F.lit(True)
    )
    joined = left.withColumn("in_left", F.lit(True)).join(right, key, "full")
    return joined.fillna(False, ["in_left", "in_right"])


def _can_broadcast(df: DataFrame) -> bool:
    return skew.estimate_size_bytes(df) <= skew.get_broadcast_threshold(df.sparkSession)


def _bloom_word_count(keys: DataFrame) -> int:
    return skew.get_broadcast_threshold(keys.sparkSession) // _BYTES_PER_WORD_ROW


def _bloom_position(key: str, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bitmask within that word."""
    bit_positions = (
        f"int(xxhash64(bigint(`{key}`), {i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    return F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(num_words)), bitmask


def _row_salt(
    key: str, hot_keys: Mapping[Hashable, int], row_id: Sequence[str]
) -> Column:
    return F.pmod(F.xxhash64(*row_id), skew.get_salt_bucket_count(key, hot_keys)).cast(
        "int"
    )


def _explode_salts(key: str, hot_keys: Mapping[Hashable, int]) -> Column:
    return F.explode(
        F.sequence(F.lit(0), skew.get_salt_bucket_count(key, hot_keys) - 1)
    )
