"""Size thresholds at which operators fall back from a fast path to a fully distributed plan.

Both plans return the same rows. Each threshold can be overridden in the Spark session config.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark config setting with a default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum measured size of a table that may be broadcast.
BROADCAST_BYTES = Limit("spark.termlens.broadcastBytes", 64 * 1024 * 1024)

# Maximum length of a word list inlined into the plan as a hash set; longer lists are joined.
INLINE_WORDS = Limit("spark.termlens.inlineWords", 100_000)

# Maximum number of labels for which all rows of a term may share one window partition.
WINDOW_LABELS = Limit("spark.termlens.windowLabels", 100_000)

# Maximum number of candidate terms to broadcast; above this, all terms are scored.
MAX_CANDIDATES = Limit("spark.termlens.contenders", 250_000)

# Target rows per task when repartitioning counts that are replicated across many corpora.
# Also the target number of weights and review terms per task when applying part of a large model.
TASK_ROWS = Limit("spark.termlens.taskRows", 1_000_000)

# Maximum number of categories for hierarchical clustering on an in-memory similarity matrix.
MATRIX_CATEGORIES = Limit("spark.termlens.matrixCategories", 500)
