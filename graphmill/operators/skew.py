"""Joins that split hot keys explicitly.

A key holding a large share of one side of a join (a popular link target, a root concept) would
send all its rows to one shuffle partition and one task. The probe side's hot keys are found
first from a sample whose counts combine map-side; a key counts as hot when its estimated rows
reach `spark.graphmill.hotKeyRows`. Rows of a hot key are spread over `salts` sub-keys by a hash of
the whole row, which is deterministic, so a task re-run after a lost executor sends every row to the
same place; the other side's rows of that key are repeated once per sub-key. Every other key joins
as usual. The probe side is read twice, so callers write it to shared storage first.

The repeated side must be the side whose rows are not preserved by the join type: inner, left
outer (probe preserved), left semi and left anti joins with the probe on the left are supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_CONF = "spark.graphmill.hotKeyRows"
# Estimated rows from which a key is split: about what one task should hold.
HOT_KEY_ROWS = 2_000_000
SAMPLE_FRACTION = 0.01
SALTS = 64

_SALT, _HOT = "_salt", "_hot"
_SUPPORTED = {"inner", "left", "left_outer", "left_semi", "left_anti"}


def hot_key_rows(df: DataFrame) -> int:
    """The session's hot-key threshold in rows."""
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(HOT_KEY_ROWS)))


def hot_keys(df: DataFrame, col: str, min_rows: int | None = None, fraction: float = SAMPLE_FRACTION, seed: int = 7) -> DataFrame:
    """All values of `col` estimated to occur in at least `min_rows` rows of `df`, one row each.

    Thresholds too low for a sample to tell are counted over all rows.
    """
    min_rows = hot_key_rows(df) if min_rows is None else min_rows
    keys = df.select(col).filter(F.col(col).isNotNull())
    if min_rows * fraction >= 100:
        keys, min_rows = keys.sample(fraction=fraction, seed=seed), min_rows * fraction
    return keys.groupBy(col).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_rows).select(col)


def salted_join(
    probe: DataFrame, build: DataFrame, on: list[str], how: str, hot_col: str, hot: DataFrame, salts: int = SALTS
) -> DataFrame:
    """`probe.join(build, on, how)`, with the rows of each value in `hot` split `salts` ways.

    `hot` has the one column `hot_col`, which is also one of the join columns `on`.
    """
    if how not in _SUPPORTED:
        raise ValueError(f"join type {how!r} cannot split hot keys; use one of {sorted(_SUPPORTED)}")
    if hot_col not in on:
        raise ValueError(f"{hot_col!r} is not a join column")
    # At most one key for every `hotKeyRows` rows of the probe side, so this table is always small.
    marks = F.broadcast(hot.withColumn(_HOT, F.lit(True)))
    row_hash = F.xxhash64(*[F.col(f.name) for f in probe.schema.fields if f.dataType.typeName() != "map"])
    salt = F.when(F.col(_HOT), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0).cast("long"))
    salted_probe = probe.join(marks, hot_col, "left").withColumn(_SALT, salt).select(*probe.columns, _SALT)
    copies = F.sequence(F.lit(0).cast("long"), F.when(F.col(_HOT), salts - 1).otherwise(0).cast("long"))
    salted_build = build.join(marks, hot_col, "left").withColumn(_SALT, F.explode(copies)).select(*build.columns, _SALT)
    return salted_probe.join(salted_build, [*on, _SALT], how).drop(_SALT)
