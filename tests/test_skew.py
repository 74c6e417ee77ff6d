"""Hot-key splitting: the split joins must equal plain joins, whatever keys are hot."""

from __future__ import annotations

import pytest
from graphmill.operators.skew import HOT_KEY_ROWS_CONF, hot_keys, salted_join


def _probe_build(spark):
    # Made-up rows: key "hub" holds most probe rows, plus repeats, a NULL key and a key
    # missing from the build side.
    probe = [("hub", i % 7, f"v{i}") for i in range(300)] + [("hub", 1, "v1")] * 5
    probe += [("a", 1, "x"), ("a", 2, "y"), (None, 1, "n"), ("lonely", 3, "z")]
    build = [("hub", 1, "B1"), ("hub", 2, "B2"), ("a", 1, "A1"), ("a", 1, "A1b"), (None, 1, "N"), ("other", 9, "O")]
    p = spark.createDataFrame(probe, "k string, g int, v string")
    b = spark.createDataFrame(build, "k string, g int, w string")
    return p, b


def _keys(df):
    return sorted(r[0] for r in df.collect())


def test_hot_keys_finds_every_heavy_key(spark):
    p, _ = _probe_build(spark)
    assert _keys(hot_keys(p, "k", min_rows=50)) == ["hub"]
    assert _keys(hot_keys(p, "k", min_rows=10_000)) == []
    assert _keys(hot_keys(p, "k", min_rows=1)) == ["a", "hub", "lonely"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("on", [["k"], ["k", "g"]])
def test_salted_join_equals_plain_join(spark, how, on):
    p, b = _probe_build(spark)
    if how in ("left_semi", "left_anti"):
        b = b.select(*on).distinct() if on == ["k", "g"] else b.select("k", "w")
    plain = p.join(b, on, how)
    split = salted_join(p, b, on, how, "k", spark.createDataFrame([("hub",), ("a",)], "k string"), salts=5)
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert split.columns == plain.columns


def test_salted_join_rejects_preserved_build_side(spark):
    p, b = _probe_build(spark)
    with pytest.raises(ValueError):
        salted_join(p, b, ["k"], "full", "k", p.select("k"))


@pytest.fixture
def every_key_hot(spark):
    spark.conf.set(HOT_KEY_ROWS_CONF, "1")
    yield
    spark.conf.unset(HOT_KEY_ROWS_CONF)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)
