"""The skew-safe history operators against brute force, with tiny blocks so boundaries abound."""

from hypothesis import given, settings
from hypothesis import strategies as st

from ballotbox.operators import changes

histories = st.lists(
    st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(min_value=0, max_value=300)),
    min_size=1,
    max_size=120,
)


@settings(max_examples=8, deadline=None)
@given(histories, st.integers(min_value=0, max_value=4))
def test_lag_by_key_matches_sorting(spark, rows, block_bits):
    distinct = sorted(set(rows))
    df = spark.createDataFrame([(k, i, f"{k}{i}") for k, i in distinct], "key string, id long, v string")
    got = {(r.key, r.id): (r.prev_id, r.prev_v)
           for r in changes.lag_by_key(df, ["key"], "id", ["v"], block_bits=block_bits).collect()}
    expected, last = {}, {}
    for k, i in distinct:
        before = last.get(k)
        expected[(k, i)] = (before, None if before is None else f"{k}{before}")
        last[k] = i
    assert got == expected


@settings(max_examples=8, deadline=None)
@given(histories, st.integers(min_value=1, max_value=6), st.integers(min_value=1, max_value=4))
def test_kth_highest_matches_sorting(spark, rows, k, split):
    df = spark.createDataFrame(rows, "key string, id long")
    got = {r.key: r._cutoff for r in changes.kth_highest(df, ["key"], "id", k, split=split).collect()}
    expected = {}
    for key in {key for key, _ in rows}:
        ids = sorted({i for kk, i in rows if kk == key}, reverse=True)
        expected[key] = ids[min(k, len(ids)) - 1]
    assert got == expected


hourly_rows = st.lists(
    st.tuples(st.integers(min_value=0, max_value=30), st.sampled_from([1, 2, 9]), st.sampled_from([0, 20, -10]),
              st.integers(min_value=1, max_value=5)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(hourly_rows)
def test_running_totals_fill_every_hour(spark, rows):
    from ballotbox.operators import running

    hourly = spark.createDataFrame(rows, "hour long, language int, age int, count long")
    hourly = hourly.groupBy("hour", "language", "age").sum("count").withColumnRenamed("sum(count)", "count")
    got = {(r.hour, r.language, r.age): r["count"] for r in running.running_totals(hourly).collect()}
    last_hour = max(h for h, *_ in rows)
    expected = {}
    for language, age in {(lang, a) for _, lang, a, _ in rows}:
        first = min(h for h, lang, a, _ in rows if (lang, a) == (language, age))
        for hour in range(first, last_hour + 1):
            expected[(hour, language, age)] = sum(n for h, lang, a, n in rows if (lang, a) == (language, age) and h <= hour)
    assert got == expected


def _varint(value: int) -> bytes:
    value &= (1 << 64) - 1
    out = bytearray()
    while True:
        low, value = value & 0x7F, value >> 7
        out.append(low | (0x80 if value else 0))
        if not value:
            return bytes(out)


def _encode(buckets) -> bytes:
    # Made-up snapshots, encoded by hand for the test.
    out = b""
    for lang, age, count in buckets:
        body = b"".join(tag + _varint(v) for tag, v in ((b"\x08", lang), (b"\x10", age), (b"\x18", count)) if v)
        out += b"\x0a" + _varint(len(body)) + body
    return out


bucket = st.tuples(st.sampled_from([0, 1, 9]), st.sampled_from([0, 20]), st.integers(min_value=0, max_value=3))
snapshot_histories = st.lists(
    st.tuples(st.integers(min_value=0, max_value=40), st.lists(bucket, max_size=4)), min_size=1, max_size=25,
    unique_by=lambda r: r[0],
)


@settings(max_examples=8, deadline=None)
@given(snapshot_histories, st.randoms(use_true_random=False))
def test_changes_and_deltas_match_brute_force(spark, history, rnd):
    rows = []
    for batch, buckets in history:
        shuffled = list(buckets)
        rnd.shuffle(shuffled)
        rows.append(("stats", batch, _encode(shuffled)))
    df = spark.createDataFrame(rows, "store_key string, batch_id long, value binary")
    ordered = sorted(history)
    kept, previous = [], None
    for batch, buckets in ordered:
        if previous is None or set(buckets) != set(previous):
            kept.append(batch)
        previous = buckets
    got = sorted(r.batch_id for r in changes.changed_batches(df).collect())
    assert got == kept
    deltas, previous = set(), {}
    for batch, buckets in ordered:
        current = {}
        for lang, age, count in buckets:
            current[(lang, age)] = current.get((lang, age), 0) + count
        for key in set(current) | set(previous):
            if current.get(key, 0) != previous.get(key, 0):
                deltas.add((batch, *key, previous.get(key, 0), current.get(key, 0)))
        previous = current
    got = {tuple(r) for r in changes.bucket_deltas(df.select("batch_id", "value")).collect()}
    assert got == deltas
