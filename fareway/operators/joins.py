"""Fact-to-dimension joins.

Spark chooses how to join by the size of the dimension in bytes: it broadcasts a
small one, and shuffles both sides for a larger one, where adaptive execution can
split skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def attach_lookup(fact: DataFrame, dim: DataFrame, fact_key: str | Column, dim_key: str,
                  columns: Mapping[str, str] | Sequence[str], how: str = "left") -> DataFrame:
    """Join ``dim`` onto ``fact`` by key and add the chosen dimension columns.

    ``columns`` maps dimension column to output name (a list keeps names).
    ``how="left"`` keeps facts with no match, with NULLs; ``"inner"`` drops
    them. Dimension keys are expected unique; a repeated key would repeat facts.
    """
    if not isinstance(columns, Mapping):
        columns = {c: c for c in columns}
    key = "__lookup_key"
    slim = dim.select(F.col(dim_key).alias(key),
                      *[F.col(src).alias(dst) for src, dst in columns.items()])
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    return fact.join(slim, fk == slim[key], how).drop(key)


def flag_known(incoming: DataFrame, existing: DataFrame, key: str, flag: str = "is_known") -> DataFrame:
    """Every incoming row once, with a boolean saying whether its key is in ``existing``.

    The existing side is reduced to its distinct keys before the join, so
    the join cannot multiply incoming rows.
    """
    marker = "__known"
    keys = (existing.select(key).where(F.col(key).isNotNull()).distinct()
            .withColumn(marker, F.lit(True)))
    joined = incoming.join(keys, key, "left")
    return (joined.withColumn(flag, F.coalesce(F.col(marker), F.lit(False)))
            .select(*incoming.columns, flag))
