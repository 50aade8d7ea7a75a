"""Reproducible cross-validation folds that do not depend on partitioning.

A row's fold is a hash of the seed and a grouping key (for example the
invoice key), so rows of one key share a fold, reruns with the same seed give
the same folds, and no random generator state depends on how rows are split
across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from purchaselens.constants import CV_FOLDS, CV_SEED


def fold_of(key: Column | str, k: int = CV_FOLDS, seed: int = CV_SEED) -> Column:
    """Fold in 0..k-1: first 8 hex digits of md5(seed|key) as a number, modulo k."""
    col = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws("|", F.lit(str(seed)), F.coalesce(col.cast("string"), F.lit("\u0000null")))
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % F.lit(k)).cast("int")
