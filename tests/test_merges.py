"""Upsert, change feed and type-2 history on small made-up tables."""

from pyspark.sql import functions as F

from trendhouse.operators.merge import latest_per_key, scd2, table_changes, upsert, upsert_changes, upsert_marked

TARGET = "k string, d string, v bigint, c bigint"


def _key(t):
    return tuple((x is None, x) for x in t)


def _rows(df, cols=("k", "d", "v", "c")):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_upsert_cases(spark):
    target = spark.createDataFrame([("a", "1", 1, 10), ("a", "1", 2, 10), ("b", "1", 3, 30), (None, "1", 4, 40)],
                                   TARGET)
    batch = spark.createDataFrame([("a", "1", None, 11), ("c", "1", 5, 50), (None, "1", 6, 60)], TARGET)
    merged = upsert(target, batch, ["k", "d"], ["v"])
    # Repeated target keys are all updated, a NULL overwrites, other columns are kept,
    # new and NULL keys are inserted, and unmatched target rows stay.
    assert _rows(merged) == sorted([("a", "1", None, 10), ("a", "1", None, 10), ("b", "1", 3, 30),
                                    (None, "1", 4, 40), ("c", "1", 5, 50), (None, "1", 6, 60)], key=_key)
    empty = spark.createDataFrame([], TARGET)
    assert _rows(upsert(target, empty, ["k", "d"], ["v", "c"])) == _rows(target)


def test_upsert_is_idempotent_for_keyed_batches(spark):
    target = spark.createDataFrame([("a", "1", 1, 10), ("b", "1", 3, 30)], TARGET)
    batch = spark.createDataFrame([("a", "1", 7, 70), ("c", "1", 5, 50)], TARGET)
    once = upsert(target, batch, ["k", "d"], ["v", "c"])
    twice = upsert(once, batch, ["k", "d"], ["v", "c"])
    assert _rows(once) == _rows(twice)
    changes = table_changes(target, once, ["k", "d"], batch)
    assert sorted((r["k"], r["change_type"]) for r in changes.collect()) == [("a", "UPDATE"), ("c", "INSERT")]
    assert table_changes(once, twice, ["k", "d"], batch).count() == 0


def test_latest_per_key_keeps_latest_and_null_keys(spark):
    df = spark.createDataFrame([
        ("a", "1", 1, "2021-01-01 00:00:00"), ("a", "1", 2, "2021-01-02 00:00:00"), ("a", "1", 2, "2021-01-02 00:00:00"),
        (None, "1", 3, "2021-01-01 00:00:00"), (None, "1", 3, "2021-01-01 00:00:00")],
        "k string, d string, v bigint, load_timestamp string").withColumn("load_timestamp", F.col("load_timestamp").cast("timestamp"))
    out = latest_per_key(df, ["k", "d"])
    assert sorted((r["k"] or "", r["v"]) for r in out.collect()) == [("", 3), ("", 3), ("a", 2)]


DIM = "video_key string, video_id string, title string, description string, tags string, load_timestamp string, version int, is_current boolean"
BATCH = "video_id string, title string, description string, tags string, load_timestamp string"


def _scd2_history(spark, null_safe):
    # The five made-up batches of one video: a description appears, tags change
    # (untracked), then the title changes twice; the last batch is replayed.
    batches = [("T1", None, "x"), ("T1", "text", "x"), ("T1", "text", "y"), ("T2", "text", "y"),
               ("T3", "text", "y"), ("T3", "text", "y")]
    dim = spark.createDataFrame([], DIM)
    current = []
    for i, (title, desc, tags) in enumerate(batches):
        batch = spark.createDataFrame([("v", title, desc, tags, f"2021-01-0{i + 1}")], BATCH)
        merged = scd2(dim, batch, "video_id", "video_key", ["title", "description"], null_safe)
        dim = spark.createDataFrame(merged.collect(), DIM)
        rows = dim.collect()
        assert sum(r["is_current"] for r in rows) == 1
        current.append([r["version"] for r in rows if r["is_current"]][0])
    return current


def test_scd2_scenarios(spark):
    assert _scd2_history(spark, False) == [1, 1, 1, 2, 3, 3]
    assert _scd2_history(spark, True) == [1, 2, 2, 3, 4, 4]


def test_upsert_changes_equal_the_compared_feed(spark):
    # Made-up target with a repeated key, one row already equal to the batch,
    # NULL values and a NULL key; the batch updates, repeats and inserts.
    target = spark.createDataFrame([("a", "1", 1, 10), ("a", "1", 7, 70), ("b", "1", None, 30), ("c", "1", 5, 50),
                                    (None, "1", 4, 40)], TARGET)
    batch = spark.createDataFrame([("a", "1", 7, 70), ("b", "1", None, 30), ("c", "1", None, 50),
                                   ("d", "1", 9, 90), (None, "1", 6, 60)], TARGET)
    after = upsert(target, batch, ["k", "d"], ["v", "c"])
    compared = table_changes(target, after, ["k", "d"], batch)
    cols = ["k", "d", "v", "c", "change_type"]
    assert _rows(upsert_changes(target, batch, ["k", "d"]), cols) == _rows(compared, cols)
    assert len(_rows(compared, cols)) == 4
    marked = upsert_marked(target, batch, ["k", "d"], ["v", "c"])
    assert _rows(marked.where("change_type IS NOT NULL"), cols) == _rows(compared, cols)
    assert marked.count() == after.count()
