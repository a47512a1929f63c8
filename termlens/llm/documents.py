"""The document table abstraction and the conventions shared by all operators.

- Every row is a document. Repeated rows are duplicates, and rows with a null id are still processed.
- Documents are ordered by `doc_id` with nulls last, and ties are broken by text.
- Null text is treated as empty, unless an operator specifies otherwise.
- Extra input columns never collide with an operator's internal columns, regardless of their names.
- Empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    crc32,
    lit,
    octet_length,
    struct,
)

from termlens.operators.ranking import add_row_numbers

# Word delimiters: the space and the control characters from tab to carriage return.
SPACES = r"\x20\x09-\x0D"

_SMALL_BYTES_PER_CORE = 4 << 20


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit("")).alias("text")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo `n_folds` is `fold`. Null ids match no fold."""
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return remainder.eqNullSafe(fold)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores, since one task would otherwise read it all."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if estimated_bytes > n_cores * _SMALL_BYTES_PER_CORE:
        return df
    # Sort so that row order is deterministic across task retries.
    return df.repartition(n_cores).sortWithinPartitions("doc_id", "text")


def shuffle_hash_join(
    texts_df: DataFrame, metadata_df: DataFrame, how: str, on: str | list = "key"
) -> DataFrame:
    """Join texts with their metadata using a shuffle hash join, with the metadata as the build side.

    This avoids sorting the texts. It also prevents Spark from broadcasting the metadata based on
    its file size, which greatly underestimates its size in memory.
    """
    return texts_df.join(metadata_df.hint("shuffle_hash"), on, how)


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


@dataclass(frozen=True)
class Documents:
    """A table whose rows have a unique `key` that increases in document order.

    `rows` has `key`, `doc_id`, `text`, and the table's other columns in the struct `others`.
    """

    rows: DataFrame
    columns: tuple[str, ...]
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame | Documents) -> Documents:
        """Assign each row a key: `doc_id` if it is unique and non-null, otherwise a row number."""
        if isinstance(df, Documents):
            return df
        n_rows, n_distinct_ids = df.agg(count("*"), count_distinct("doc_id")).first()
        other_cols = [
            _quoted_col(name) for name in df.columns if name not in ("doc_id", "text")
        ]
        packed_cols = ["doc_id", "text", struct(*other_cols).alias("others")]
        if n_distinct_ids == n_rows:
            keyed_df = repartition_if_small(df).select(
                *packed_cols, col("doc_id").cast("long").alias("key")
            )
        else:
            keyed_df = add_row_numbers(
                df.select(*packed_cols), [asc_nulls_last("doc_id"), "text"], "key"
            )
        return cls(keyed_df, tuple(df.columns), n_rows)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    @property
    def texts(self) -> DataFrame:
        """The `key`, `doc_id` and `text` columns, with null text replaced by the empty string."""
        return self.rows.select("key", col("doc_id").cast("long"), text_or_empty())

    def count_bytes(self) -> int:
        """Return the total size of all texts in UTF-8 bytes."""
        return self.rows.agg(F.sum(octet_length("text"))).first()[0] or 0

    def only(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose `key` is in `keys_df`, with the original columns."""
        return self._restore(
            shuffle_hash_join(self.rows, keys_df.select("key"), "left_semi")
        )

    def rewritten(self, updates_df: DataFrame) -> DataFrame:
        """Return the table with `text` replaced wherever `updates_df` has a non-null one for the `key`."""
        joined_df = shuffle_hash_join(
            self.rows, updates_df.selectExpr("key", "text AS new_text"), "left"
        )
        return self._restore(joined_df.withColumn("text", coalesce("new_text", "text")))

    def _restore(self, df: DataFrame) -> DataFrame:
        top_level_cols = {"doc_id": col("doc_id"), "text": col("text")}
        return df.select(
            *[
                top_level_cols.get(name, col("others")[name]).alias(name)
                for name in self.columns
            ]
        )
