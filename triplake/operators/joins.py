"""Join helpers for nullable or skewed keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from triplake.operators.frames import alias_columns
from triplake.session import get_shuffle_partitions
from triplake.sources.scratch import ScratchFolder

MIN_SALTS = 256


class DuplicateKeyStats(NamedTuple):
    """The number of duplicated keys and one example key."""

    keys: int
    example: str | None

    @staticmethod
    def measures(key_col: str, count_col: str) -> dict[str, Column]:
        """Return aggregates that compute these stats from the per-key row counts in `count_col`."""
        duplicate_key = when(col(count_col) > 1, col(key_col))
        return {"keys": count(duplicate_key), "example": F.min(duplicate_key)}


def join_groups(df: DataFrame, groups_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join group-level columns onto each row. Keys are compared null-safely, as in `groupBy`.

    Both sides are reshuffled on a struct of the keys. This plan shape lets adaptive query
    execution split a skewed group across tasks.
    """
    join_key = struct(*keys)
    keyed_groups = groups_df.withColumn("_group", join_key).drop(*keys).hint("merge")
    return df.withColumn("_group", join_key).join(keyed_groups, "_group").drop("_group")


def salted_semi_join(
    df: DataFrame, keys_df: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in `keys_df`, salting the semi join to avoid skew.

    The salt is a hash of `salt_cols`. An initial column-pruned pass finds the salts that occur for
    each key, so the keys in `keys_df` are replicated only for those salts.
    """
    salted_df = _with_salt(df, salt_cols)
    distinct_keys = keys_df.select(key).distinct()
    salted_keys = (
        salted_df.select(key, "_salt").distinct().join(distinct_keys, key, "left_semi")
    )
    # Build the hash table on the narrow side to avoid sorting the wide rows.
    return salted_df.join(
        salted_keys.hint("shuffle_hash"), [key, "_salt"], "left_semi"
    ).drop("_salt")


def look_up(
    requests: DataFrame, lookup_df: DataFrame, key: str, request_id_col: str
) -> tuple[DataFrame, DuplicateKeyStats]:
    """Add an `answer` struct to each request: the `lookup_df` row for its key, or null.

    Requests are salted to distribute hot keys across tasks. Lookup rows are replicated only for
    the salts in use, so rare keys add no overhead. If a key has several lookup rows, the maximum
    row is used and the key is counted in the returned duplicate stats. `lookup_df` is read once,
    eagerly.
    """
    salted_df = _with_salt(requests, [request_id_col])
    matches, metrics = ScratchFolder(requests.sparkSession).keep_and_measure(
        lookup_df.selectExpr(key, "struct(*) AS answer")
        .join(salted_df.groupBy(key).agg(collect_set("_salt").alias("salts")), key)
        .groupBy(key)
        .agg(
            *alias_columns(
                answer=F.max("answer"), salts=first("salts"), rows=count("*")
            )
        ),
        **DuplicateKeyStats.measures(key, "rows"),
    )
    salted_matches = matches.select(key, "answer", explode("salts").alias("_salt"))
    return salted_df.join(salted_matches, [key, "_salt"], "left").drop(
        "_salt"
    ), DuplicateKeyStats(**metrics)


def _with_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    num_salts = max(MIN_SALTS, get_shuffle_partitions(df.sparkSession))
    return df.withColumn("_salt", pmod(xxhash64(*salt_cols), lit(num_salts)))
