"""Remove every string of a fixed number of bytes that an earlier document has too.

This is what a suffix array over all texts would find, without sorting all suffixes. Every
string of :data:`LENGTH` bytes names one of its q-grams (the one with the smallest hash),
so equal strings name equal q-grams, and a run of neighbouring strings shares one. The
q-grams are the initial buckets. Texts that an earlier document has as a whole are left out, as
whatever they share it has too. A bucket that lies in one document is final. Of the others
first only hashes meet, which settle all runs that an earlier document has as a whole. The
bytes around the q-gram are sent only for runs that may share a part with a different one. There buckets are refined by
sorting on the bucket identifiers of later offsets: pairs of q-gram buckets give buckets twice as
long, and pairs of those, reused at a further offset, give the strings of full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from ballotbox.llm.maps import bit_map, cells, in_map
from ballotbox.llm.tables import saved, small
from ballotbox.llm.text import bound_batches, flat, gather, mix, ragged, span_hashes

#: Bytes of a repeated string, and of the q-grams that are the first buckets.
LENGTH, GRAM = 50, 24
#: Two equal strings that name the same q-gram also agree in so many bytes before it or after it.
SIDE = (LENGTH - GRAM + 1) // 2
#: Strings that start in so many bytes of text are handled at once; each byte takes about a hundred bytes of memory.
CHUNK = 1 << 18
#: A q-gram in more documents than this is refined by whole strings before it is dealt out.
COMMON = 2_000
#: Runs of strings that one group compares, about: by their bytes, and by hashes only.
GROUP_RUNS, GROUP_HASHES = 50_000, 200_000

_PLACE = (1 << 24) - 1
_CUT = "id long, place long, bytes int"
#: What is sent of a run beside its bucket and bytes. A run has fewer strings than a string has bytes.
_FIELDS = {"id": np.int64, "place": np.int64, "strings": np.uint8, "known": np.bool_, "before": np.uint8}
#: What is sent of a run beside the hash of its content. The sides are short hashes, 0 where the run ends before.
_HASHED = np.dtype([("id", np.int64), ("place", np.int64), ("bucket", np.uint32), ("left", np.uint16), ("right", np.uint16), ("strings", np.uint8), ("known", np.bool_)])


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value in each window of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[: len(values) - (width - done)], values[width - done :])


def short_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """:func:`span_hashes` of short spans in the order of their starts, without arrays as long as ``data``."""
    out = np.empty(len(starts), np.uint64)
    for low in range(0, len(data), CHUNK):
        a, b = np.searchsorted(starts, [low, low + CHUNK])
        if a < b:
            out[a:b] = span_hashes(data[low : ends[a:b].max()], starts[a:b] - low, ends[a:b] - low)
    return out


def string_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of strings, and the q-gram's start and hash for every run of neighbouring strings that name one q-gram."""
    split = np.zeros(len(data), bool)  # starts whose string would leave its text
    tail = np.minimum(np.diff(offsets), LENGTH - 1)
    split[ragged(offsets[1:] - tail, tail)] = True
    found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)]
    for low in range(0, len(data) - LENGTH + 1, CHUNK):
        part = data[low : low + CHUNK + LENGTH - 1]
        at = np.arange(len(part) - GRAM + 1)
        grams = span_hashes(part, at, at + GRAM)
        chosen = lowest((grams & np.uint64(~_PLACE & (1 << 64) - 1)) | at.astype(np.uint64), LENGTH - GRAM + 1)
        chosen = (chosen & np.uint64(_PLACE)).astype(np.int64)
        chosen[split[low : low + len(chosen)]] = -1
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        count = np.diff(first, append=len(chosen))
        first, count = first[chosen[first] >= 0], count[chosen[first] >= 0]
        found.append((first + low, count, chosen[first] + low, grams[chosen[first]]))
    return tuple(map(np.concatenate, zip(*found)))


def gram_cells(grams: np.ndarray) -> np.ndarray:
    """The cell of each q-gram that strings name, from its hash.

    These hashes are the smallest around them. Their first bits are mostly 0, so they are
    mixed again; else different q-grams would crowd into a small part of all cells.
    """
    return cells(mix(grams))


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return flat(batch.column("text"))


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each q-gram cell of a batch once, with the number of texts that have it."""
    for batch in batches:
        data, offsets = _texts(batch)
        first, _, _, grams = string_runs(data, offsets)
        both = np.unique(gram_cells(grams) << 31 | np.searchsorted(offsets, first, "right"))
        cell, texts = np.unique(both >> 31, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(texts.astype(np.int32))], ["cell", "texts"])


def run_cells(content: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The cell of each run's content in the document with this id."""
    return cells(mix(content ^ mix(ids.astype(np.uint64))))


def _later(content: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a smaller id has the same content."""
    return ids > _least(_numbered(content), ids)


def hashed_runs(batch: pa.RecordBatch, shared: np.ndarray, common: np.ndarray, groups: int) -> pa.RecordBatch:
    """Hashes of the runs of strings that other documents may have, as one row for each group of buckets.

    Runs of common q-grams are sent string by string, each in a bucket of its own, unless an earlier
    document of the batch has the whole run, which is then known to be repeated.
    """
    data, offsets = _texts(batch)
    first, count, at, grams = string_runs(data, offsets)
    cell = gram_cells(grams)
    kept = in_map(shared, cell)
    first, count, at, cell = first[kept], count[kept], at[kept], cell[kept]
    ids = batch.column("id").to_numpy(zero_copy_only=False)
    often, known = in_map(common, cell), np.zeros(len(first), bool)
    known[often] = _later(short_hashes(data, first[often], first[often] + count[often] + LENGTH - 1), ids[np.searchsorted(offsets, first[often], "right") - 1])
    often &= ~known
    single = ragged(first[often], count[often])
    first, count, at, cell, known = first[~often], count[~often], at[~often], cell[~often], known[~often]
    end = first + count + LENGTH - 1
    text = np.searchsorted(offsets, np.concatenate([first, single]), "right") - 1
    runs = np.zeros(len(text), _HASHED)
    content = np.concatenate([short_hashes(data, first, end), short_hashes(data, single, single + LENGTH)])
    # Known runs and single strings meet no others of their q-gram, so they are spread by their content.
    runs["bucket"] = np.concatenate([np.where(known, cells(content[: len(first)]), cell), cells(content[len(first) :])])
    runs["known"][: len(first)] = known
    runs["strings"] = np.concatenate([count, np.ones(len(single), np.int64)])
    runs["id"] = ids[text]
    runs["place"] = batch.column("mark").to_numpy()[text].astype(np.int64) << 32 | np.concatenate([first, single]) - offsets[text]
    for side, low, high in (("left", at - SIDE, at + GRAM), ("right", at, at + GRAM + SIDE)):
        inside = np.flatnonzero((low >= first) & (high <= end) & ~known)
        runs[side][inside] = np.maximum(short_hashes(data, low[inside], high[inside]) >> np.uint64(48), 1)
    group = (runs["bucket"] % np.uint32(groups)).astype(np.int32)
    runs["bucket"][(runs["left"] | runs["right"]) == 0] = 0  # it only tells sides apart
    order = np.argsort(group, kind="stable")
    listed, begin = np.unique(group[order], return_index=True)
    # Equal bytes of neighbouring runs stand together, so that they compress well; hashes never do.
    content, fields, codec = content[order], runs[order].view(np.uint8).reshape(-1, _HASHED.itemsize), pa.Codec("zstd")
    spans = list(zip(begin, np.append(begin, len(order))[1:]))
    packs = [[content[a:b].tobytes() for a, b in spans], [codec.compress(fields[a:b].T.tobytes(), asbytes=True) for a, b in spans]]
    return pa.RecordBatch.from_arrays([pa.array(listed), *(pa.array(x, pa.binary()) for x in packs)], ["group", "content", "fields"])


def settled_runs(group: pa.Table) -> pa.Table:
    """The runs that a document with a smaller id has as a whole, and the cells of those whose bytes must be compared.

    Cells stand in ``place``, with 0 ``bytes``. Of runs with equal content only those of the smallest
    id are compared, and only if a different document has the same bytes on one side of the q-gram.
    """
    codec, contents, fields = pa.Codec("zstd"), [], []
    for content, packed_fields in zip(group["content"].to_pylist(), group["fields"].to_pylist()):
        contents.append(np.frombuffer(content, np.uint64))
        raw = codec.decompress(packed_fields, len(contents[-1]) * _HASHED.itemsize)
        fields.append(np.frombuffer(raw, np.uint8).reshape(_HASHED.itemsize, -1).T)
    content, runs = np.concatenate(contents), np.ascontiguousarray(np.concatenate(fields)).view(_HASHED).ravel()
    whole = runs["known"] | _later(content, runs["id"])
    rest = np.flatnonzero(~whole)
    asked = np.zeros(len(rest), bool)
    for side in ("left", "right"):
        there = np.flatnonzero(runs[side][rest])
        ids, of = runs["id"][rest[there]], _numbered(runs["bucket"][rest[there]].astype(np.int64) << 16 | runs[side][rest[there]])
        asked[there] |= _least(of, ids) < -_least(of, -ids)
    cell = np.unique(run_cells(content[rest[asked]], runs["id"][rest[asked]]))
    found = np.sort(runs[whole], order=["id", "place"])
    columns = [(found["id"], np.zeros(len(cell), np.int64)), (found["place"], cell), (found["strings"].astype(np.int32) + LENGTH - 1, np.zeros(len(cell), np.int32))]
    return pa.table([pa.array(np.concatenate(c)) for c in columns], names=["id", "place", "bytes"])


def shared_runs(batch: pa.RecordBatch, shared: np.ndarray, common: np.ndarray, asked: np.ndarray | None = None) -> pa.RecordBatch:
    """The runs of strings, with their bytes, that other documents may have in part; those of common q-grams are left out.

    ``asked`` limits them to the cells of :func:`run_cells` that it has. Of runs with equal
    content only those of the smallest id are compared; the others are known to be repeated.
    """
    data, offsets = _texts(batch)
    first, count, at, grams = string_runs(data, offsets)
    cell = gram_cells(grams)
    kept = in_map(shared, cell) & ~in_map(common, cell)
    first, count, at, grams = first[kept], count[kept], at[kept], grams[kept]
    content = short_hashes(data, first, first + count + LENGTH - 1)
    text = np.searchsorted(offsets, first, "right") - 1
    ids = batch.column("id").to_numpy(zero_copy_only=False)[text]
    if asked is not None:
        kept = in_map(asked, run_cells(content, ids))
        first, count, at, grams, content, text, ids = (x[kept] for x in (first, count, at, grams, content, text, ids))
    size = count + LENGTH - 1
    order = np.lexsort((ids, content))
    begins = np.diff(content[order], prepend=~content[order[:1]]) != 0
    least = np.empty_like(ids)
    least[order] = ids[order][begins][np.cumsum(begins) - 1]
    known = ids > least
    place = batch.column("mark").to_numpy()[text].astype(np.int64) << 32 | first - offsets[text]
    # What is around the q-gram; the bucket stands for the q-gram itself.
    before = np.where(known, 0, at - first)
    sizes = np.stack([before, np.where(known, 0, size - before - GRAM)], axis=1)
    sent = gather(data, np.stack([first, first + before + GRAM], axis=1).ravel(), sizes.ravel(), 2)
    columns = {"id": ids, "place": place, "strings": count.astype(np.int32), "bucket": grams, "known": known, "before": before.astype(np.int8), "content": sent}
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def packed(runs: pa.RecordBatch, groups: int) -> pa.RecordBatch:
    """``runs`` as one row for each group of buckets, without headers, as a group may get only a few runs of a batch.

    Hashes stay as they are, since among them nothing else would compress well.
    """
    group = (runs["bucket"].to_numpy() % np.uint64(groups)).astype(np.int32)
    order = np.argsort(group, kind="stable")
    data, offsets = flat(runs["content"].take(pa.array(order)))
    buckets = runs["bucket"].to_numpy()[order]
    fields = [runs[name].to_numpy(zero_copy_only=False)[order].astype(kind) for name, kind in _FIELDS.items()] + [np.diff(offsets).astype(np.uint8)]
    listed, begin = np.unique(group[order], return_index=True)
    end, codec = np.append(begin, len(order))[1:], pa.Codec("zstd")
    keys, packs, contents = [], [], []
    for low, high in zip(begin, end):
        keys.append(buckets[low:high].tobytes())
        packs.append(codec.compress(b"".join(f[low:high].tobytes() for f in fields), asbytes=True))
        contents.append(codec.compress(data[offsets[low] : offsets[high]].tobytes(), asbytes=True))
    size = (offsets[end] - offsets[begin]).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(listed), pa.array(size), *(pa.array(x, pa.binary()) for x in (keys, packs, contents))], ["group", "size", "buckets", "fields", "content"])


def unpacked(group: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Columns of all runs of a group, their bytes, and the offsets at which each run's begin."""
    parts, codec = [], pa.Codec("zstd")
    kinds = [np.dtype(kind) for kind in (*_FIELDS.values(), np.uint8)]
    for size, keys, fields, content in zip(*(group[c].to_pylist() for c in ("size", "buckets", "fields", "content"))):
        part, at = [np.frombuffer(keys, np.uint64)], 0
        raw = codec.decompress(fields, len(part[0]) * sum(k.itemsize for k in kinds))
        for kind in kinds:
            part.append(np.frombuffer(raw, kind, len(part[0]), at))
            at += part[-1].nbytes
        parts.append((*part, np.frombuffer(codec.decompress(content, size), np.uint8) if size else np.zeros(0, np.uint8)))
    *columns, sizes, data = map(np.concatenate, zip(*parts))
    return dict(zip(["bucket", *_FIELDS], columns)), data, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _numbered(*keys: np.ndarray) -> np.ndarray:
    """The same number for equal combinations of keys, found by sorting."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _least(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Smallest value in the group of each entry; groups are numbered from 0."""
    out = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(out, groups, values)
    return out[groups]


def earlier_strings(data: np.ndarray, first: np.ndarray, count: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run and position in it of every string that a run with a smaller id has too.

    Run ``i`` has ``count[i]`` strings that start at ``first[i]`` of ``data`` and after it.
    """
    reach = count + LENGTH - 2 * GRAM  # starts of buckets of twice the q-gram that cover the run
    at = ragged(first, reach)
    grams = span_hashes(data, np.arange(len(data) - GRAM + 1), np.arange(len(data) - GRAM + 1) + GRAM)
    doubled = np.zeros(len(data), np.int64)
    doubled[at] = _numbered(grams[at + GRAM], grams[at])
    run, start = np.repeat(np.arange(len(first)), count), ragged(first, count)
    bucket = _numbered(doubled[start + LENGTH - 2 * GRAM], doubled[start])
    later = ids[run] > _least(bucket, ids[run])
    return run[later], start[later] - first[run[later]]


def restored(data: np.ndarray, sizes: np.ndarray, before: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """The runs' bytes joined, with the bucket's number in the place of each q-gram."""
    starts = np.cumsum(sizes + GRAM) - (sizes + GRAM)
    grams = ragged(starts + before, np.full(len(sizes), GRAM))
    out, rest = np.empty(len(data) + len(grams), np.uint8), np.ones(len(data) + len(grams), bool)
    rest[grams] = False
    out[grams], out[rest] = np.tile(bucket.view(np.uint8).reshape(-1, 8), GRAM // 8).ravel(), data
    return out


def repeated_parts(group: pa.Table) -> pa.Table:
    """The bytes of each run of strings that documents with smaller ids have too."""
    runs, data, offsets = unpacked(group)
    ids, place, bucket, known = (runs[c] for c in ("id", "place", "bucket", "known"))
    count, before = runs["strings"].astype(np.int64), runs["before"].astype(np.int64)
    content = _numbered(bucket, before, span_hashes(data, offsets[:-1], offsets[1:]))
    whole = known | (ids > _least(np.where(known, content.max(initial=-1) + 1, content), ids))
    rest = np.flatnonzero(~whole)
    of = _numbered(bucket[rest])
    mixed = rest[_least(of, content[rest]) < -_least(of, -content[rest])]
    sizes = np.diff(offsets)[mixed]
    data = restored(data[ragged(offsets[mixed], sizes)], sizes, before[mixed], bucket[mixed])
    run, at = earlier_strings(data, np.cumsum(sizes + GRAM) - sizes - GRAM, count[mixed], ids[mixed]) if len(mixed) else (np.zeros(0, np.int64),) * 2
    # A run is shorter than its strings, so what they cover has no gap.
    begin, end = np.flatnonzero(np.diff(run, prepend=-1)), np.flatnonzero(np.diff(run, append=-1))
    part, low, high = mixed[run[begin]], at[begin], at[end]
    out = [np.concatenate(x) for x in ((ids[whole], ids[part]), (place[whole], place[part] + low), (count[whole] + LENGTH - 1, high - low + LENGTH))]
    return pa.table([pa.array(out[0]), pa.array(out[1]), pa.array(out[2].astype(np.int32))], names=["id", "place", "bytes"])


def whole_copies(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first document of each text of at least one string, as ``cell``, and what to cut of all later ones.

    ``texts`` has ``id``, ``mark`` and ``content`` (hashes of the text) and ``bytes``.
    """
    key = ["content", "mark", "bytes"]
    long = texts.filter(F.col("bytes") >= LENGTH).select("id", *key)
    firsts = saved(long.groupBy(key).agg(F.min("id").alias("first"), F.max("id").alias("last")), "substrings")
    copies = long.join(small(firsts.filter("first < last")), key).filter("id > first").distinct()
    return firsts.select(text_cell("first").alias("cell")), copies.select("id", F.shiftleft(F.col("mark").cast("long"), 32).alias("place"), "bytes")


def text_cell(id_column: str) -> Column:
    """The cell of a text (its ``content``) in the document with this id."""
    return F.shiftrightunsigned(F.xxhash64(id_column, "content"), 32)


_SPANS = ArrayType(StructType().add("start", IntegerType()).add("stop", IntegerType()))


@arrow_udf(StructType().add("kept", BinaryType()).add("removed", _SPANS))
def cut_out(text: pa.Array, listed: pa.Array) -> pa.Array:
    """The bytes left of each text, and the maximal runs of bytes removed."""
    data, offsets = flat(text)
    cuts = listed.flatten()
    of = np.repeat(np.arange(len(listed)), np.diff(flat_offsets := np.concatenate([[0], np.cumsum(listed.value_lengths().fill_null(0).to_numpy())])))
    assert flat_offsets[-1] == len(cuts)
    start = offsets[of] + (cuts.field(0).to_numpy() & 0xFFFFFFFF)
    depth = np.zeros(len(data) + 1, np.int32)
    np.add.at(depth, start, 1)
    np.add.at(depth, start + cuts.field(1).to_numpy(), -1)
    gone = np.cumsum(depth[:-1]) > 0
    kept = np.concatenate([[0], np.cumsum(~gone)])[offsets]
    # A removed run also begins where its text does.
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begin = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]])))
    stop = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]]))) + 1
    text_of = np.searchsorted(offsets, begin, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array((x - offsets[text_of]).astype(np.int32)) for x in (begin, stop)], ["start", "stop"])
    rest = pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(data[~gone])])
    return pa.StructArray.from_arrays([rest, pa.ListArray.from_arrays(pa.array(np.searchsorted(text_of, np.arange(len(text) + 1)).astype(np.int32)), spans)], ["kept", "removed"])


def without_repeated_strings(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``text``, ``kept`` (binary) and ``removed`` (spans of bytes) of every document.

    A byte goes if it lies in a string of :data:`LENGTH` bytes that also starts in
    a document with a smaller id; all strings are judged on the texts as given. Nulls count as
    empty texts, and texts shorter than a string stay as they are. Ids are whole numbers; a text
    without an id is left alone. Rows that repeat an id never remove each other's text.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).withColumn("mark", F.hash("text"))
    known = texts.filter("id is not null").withColumns({"content": F.xxhash64("text"), "bytes": F.octet_length("text")})
    firsts, copies = whole_copies(known)
    first_map = spark.sparkContext.broadcast(bit_map(firsts))
    known = known.select("id", "text", "mark", text_cell("id").alias("cell"))

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_map(first_map.value, batch.column("cell").to_numpy())))

    counted = known.mapInArrow(lambda batches: count_grams(different(batches)), "cell long, texts int").groupBy("cell").agg(F.sum("texts").alias("texts"))
    shared = saved(counted.filter("texts > 1"), "substrings")
    runs = shared.agg(F.sum("texts")).first()[0] or 0
    maps = spark.sparkContext.broadcast((bit_map(shared), bit_map(shared.filter(F.col("texts") > COMMON))))
    least = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    many = max(runs // GROUP_HASHES + 1, least)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in different(batches):
            yield hashed_runs(batch, *maps.value, many)

    hashed = known.mapInArrow(hashes, "group int, content binary, fields binary")
    settled = saved(hashed.groupBy("group").applyInArrow(settled_runs, _CUT), "substrings")
    asked = settled.filter("bytes = 0").select(F.col("place").alias("cell"))
    asked_map, groups = spark.sparkContext.broadcast(bit_map(asked)), max(asked.count() // GROUP_RUNS + 1, least)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in different(batches):
            yield packed(shared_runs(batch, *maps.value, asked_map.value), groups)

    parts = known.mapInArrow(find, "group int, size int, buckets binary, fields binary, content binary").groupBy("group").applyInArrow(repeated_parts, _CUT)
    found = settled.filter("bytes > 0").unionByName(parts).unionByName(copies)
    listed = found.groupBy("id", F.shiftright("place", 32).cast("int").alias("mark")).agg(F.collect_list(F.struct("place", "bytes")).alias("cuts"))
    joined = texts.join(listed, ["id", "mark"], "left").withColumn("cut", cut_out("text", F.coalesce("cuts", F.array().cast("array<struct<place:bigint,bytes:int>>"))))
    return joined.select("id", "text", "cut.kept", "cut.removed")
