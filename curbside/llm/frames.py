"""DataFrame helpers for the corpus operators: row keys, skewed joins and bounded samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from curbside.sources.scratch import materialize

NUM_SALTS = 4096

_UNIFORM_HASH_BUCKETS = 1 << 53
_TEXT_TO_DIGEST_RATIO = 32


def row_key(id_col: str, text_col: str) -> Column:
    """Build the document `key`, a struct of its `id` and a hash of its text.

    Struct equality treats null fields as equal, so joining on the key also matches rows with a null ID.
    """
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash")).alias(
        "key"
    )


def select_keyed_texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select each row's `key` and `text`."""
    return df.select(
        row_key(id_col, text_col), col(text_col).cast("string").alias("text")
    )


def select_keyed_rows(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select each row's `key`, nesting the original columns in a `row` struct to avoid name collisions."""
    keyed_df = df.select(row_key(id_col, text_col), struct("*").alias("row"))
    # Materialized keys have nullable fields. Cast now, as an implicit cast in a join would add a shuffle.
    return keyed_df.withColumn(
        "key", col("key").cast(keyed_df.schema["key"].dataType.toNullable())
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compact_partitions(df: DataFrame) -> DataFrame:
    """Coalesce shuffled narrow rows (hashes, IDs, counts) into fewer partitions, targeting at least one per core.

    The session's shuffle partition count is tuned for full texts and would produce many small files for such rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(cores, get_shuffle_partitions(df) // _TEXT_TO_DIGEST_RATIO))


def materialize_compacted(df: DataFrame, label: str) -> DataFrame:
    """Coalesce narrow rows with `compact_partitions`, then materialize them."""
    return materialize(compact_partitions(df), label)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `skewed_df` to `lookup_df`, using salting to handle skew in the join key `on`.

    The salt is a hash of the `spread_by` column, and each lookup row is replicated only to the salts that
    occur for its key. `skewed_df` is read twice, so it should be materialized or cheap to recompute.
    """
    salted_df = skewed_df.withColumn("salt", pmod(F.hash(spread_by), lit(NUM_SALTS)))
    replicated_df = salted_df.select(on, "salt").distinct().join(lookup_df, on)
    return salted_df.join(replicated_df, [on, "salt"], how).drop("salt")


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(_UNIFORM_HASH_BUCKETS)) / _UNIFORM_HASH_BUCKETS


def bounded_sample(
    df: DataFrame, key_col: str, limit: int, total_rows: int
) -> DataFrame:
    """Sample at most `limit` rows uniformly by a hash of `key_col`, keeping all rows if `total_rows <= limit`."""
    return (
        df.filter(hash_to_uniform(key_col) * total_rows < limit)
        .orderBy(hash_to_uniform(key_col))
        .limit(limit)
    )
