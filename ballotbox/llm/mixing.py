"""Mix documents of several sources so that each source gets its target share of the words.

Every document starts with the number of copies its source needs on average, a
whole part and a fraction. Fractions are rounded by pivotal sampling: two
documents pass words between them at random until one fraction is 0 or 1,
which keeps both the words of the pair and every document's expected copies.
Each group of documents leaves one open document, and groups of open ones are
rounded again, so a source of any size takes a few small steps of a reduction tree.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ballotbox.llm.tables import saved, small, unused

#: Documents whose fractions one task row rounds at once.
GROUP = 64
SEED = 71
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, most: int = 3) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` has one row per source: ``source``, ``source_size``, ``weight``. All words are
    shared by weight; what exceeds ``most`` times a source's size goes to the
    others by weight until none is above. Adds ``target``. The window sees one row per source.
    """
    cap = F.col("source_size") * most
    whole = Window.partitionBy(F.lit(0))
    before = whole.orderBy(cap / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    used, weights = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in (cap, F.col("weight")))
    level = (F.sum("source_size").over(whole) - used) / (F.sum("weight").over(whole) - weights)
    return sizes.withColumn("level", level).withColumn("target", F.least(cap.cast("double"), F.max("level").over(whole) * F.col("weight"))).drop("level")


def cycled_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give sources, in code point order with null last, the ``weights`` in turn."""
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (place % len(weights)).cast("int")))


def _pass_words(state: Column, unit: Column, level: int) -> Column:
    """Pass words between the open unit and the next at random until one is taken whole or not at all."""
    open_unit = state["open"]
    room, has = open_unit["words"] - open_unit["share"], open_unit["share"]
    unit_room, unit_has = unit["words"] - unit["share"], unit["share"]
    up, down = F.least(room, unit_has), F.least(has, unit_room)
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), F.lit(level), open_unit["key"], unit["key"]), 11) / float(1 << 53)
    rise = chance * (up + down) < down
    settles = F.when(rise, room <= unit_has).otherwise(has <= unit_room)
    done = F.when(settles, open_unit.withField("share", F.when(rise, open_unit["words"]).otherwise(0.0))).otherwise(
        unit.withField("share", F.when(rise, 0.0).otherwise(unit["words"]))
    )
    left = F.when(settles, unit.withField("share", F.when(rise, unit_has - room).otherwise(unit_has + has))).otherwise(
        open_unit.withField("share", F.when(rise, has + unit_has).otherwise(has - unit_room))
    )
    return F.struct(F.array_append(state["done"], done).alias("done"), left.alias("open"))


def round_shares(units: DataFrame) -> DataFrame:
    """Round each unit's ``share`` of its ``words`` to none or all, keeping each source's words.

    ``units`` has ``source``, ``documents`` (how many the source has) and ``unit``, a struct that begins with ``words`` and has ``key`` (a hash), ``share``
    (0 < share < words) and any other fields. Long documents go first, so that they are settled against
    many short ones and what stays open at the end is short. Groups are prefixes of the hash, so every
    level of the tree has groups of a bounded size, however large the source is. The one unit of a
    source that is left open is rounded by its own chance.
    """
    depth = F.greatest(F.lit(0), F.ceil(F.log2(F.col("documents") / GROUP))).cast("int")
    units = units.select("source", depth.alias("bits"), "unit")
    deepest = units.agg(F.max("bits")).first()[0] or 0
    kind = units.schema["unit"].dataType
    start = F.struct(F.array().cast(ArrayType(kind)).alias("done"), F.lit(None).cast(kind).alias("open"))
    settled, step = [], int(math.log2(GROUP))
    for level in range(-(-deepest // step) + 1):
        prefix = F.expr("shiftrightunsigned(shiftrightunsigned(unit.key, 1), 63 - bits)")
        ordered = units.groupBy("source", "bits", prefix.alias("prefix")).agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"))

        def add(state: Column, unit: Column) -> Column:
            first = F.struct(state["done"].alias("done"), unit.alias("open"))
            return F.when(state["open"].isNull(), first).otherwise(_pass_words(state, unit, level))

        folded = F.aggregate("units", start, add)
        result = saved(ordered.select("source", "bits", folded.alias("state")).select("source", "bits", "state.*"), "mixing")
        settled.append(result.select("source", F.explode("done").alias("unit")))
        units = result.select("source", F.greatest(F.lit(0), F.col("bits") - step).alias("bits"), F.col("open").alias("unit"))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "unit.key"), 11) / float(1 << 53)
    last = units.drop("bits").withColumn("unit", F.col("unit").withField("share", F.when(chance * F.col("unit.words") < F.col("unit.share"), F.col("unit.words")).otherwise(0.0)))
    return reduce(DataFrame.union, settled, last)


def plan_mix(documents: DataFrame, weigh: Callable[[DataFrame], DataFrame] = cycled_weights, most: int = 3, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """How many copies of each document the mix takes.

    ``weigh`` adds ``weight`` to a table of sources. Returns ``id``, ``source``, ``size`` (words), ``rows`` (how many
    rows share these and the decision), ``source_size``, ``target``, ``copies`` (0 to ``most``) and ``alike`` (how many
    rows share id, source and size). Where ``rows`` is less than ``alike``, some of the rows that are
    alike are taken once more than the others, and each part has a row here. Texts
    that are null or without words have size 0 and no copies. The same table gives the same mix.
    """
    sized = saved(documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")), "mixing")
    sources = saved(targets(weigh(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))), most), "mixing")
    counted = sized.groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
    known = sources.select(F.col("source").alias("of"), "source_size", "target", "documents")
    wanted = counted.join(small(known), F.expr("source <=> of"), "left").drop("of")
    wanted = wanted.withColumn("ratio", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)).withColumn("whole", F.floor("ratio"))
    # Rows that are alike round among themselves to whole rows and at most one fraction.
    more = F.col("rows") * (F.col("ratio") - F.col("whole"))
    wanted = wanted.withColumn("more", F.floor(more)).withColumn("part", more - F.floor(more))
    words = F.col("size").cast("double")
    unit = F.struct(words.alias("words"), F.xxhash64("id", "size", "source").alias("key"), (words * F.col("part")).alias("share"), "id", "size", "rows", "source_size", "target", "whole", "more")
    wanted = wanted.select("source", "documents", unit.alias("unit"))
    rounded = round_shares(wanted.filter("unit.share > 0")).union(wanted.filter("unit.share <= 0").select("source", "unit"))
    decided = rounded.select("source", "unit.*").withColumn("more", F.col("more") + (F.col("share") > 0).cast("long"))
    parts = F.array(
        F.struct(F.col("more").alias("rows"), (F.col("whole") + 1).alias("copies")),
        F.struct((F.col("rows") - F.col("more")).alias("rows"), F.col("whole").alias("copies")),
    )
    parts = F.filter(parts, lambda part: part["rows"] > 0)
    decided = decided.select("id", "source", "size", F.col("rows").alias("alike"), "source_size", "target", F.explode(parts).alias("part"))
    return decided.select("id", "source", "size", "part.rows", "source_size", "target", "part.copies", "alike")


def take_mix(documents: DataFrame, plan: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The rows of ``documents``, each as often as ``plan`` (from :func:`plan_mix`) takes it.

    Only rows that are alike but not taken alike are numbered, to tell which are taken once more.
    """
    names = unused(documents, "mix_id", "mix_source", "mix_size", "mix_copies", "mix_more", "mix_number")
    of, source, size, copies, more, number = names

    same = F.col(id_column).eqNullSafe(F.col(of)) & F.col(source_column).eqNullSafe(F.col(source)) & (word_count(F.col(text_column)) == F.col(size))
    plan = saved(plan, "mixing")
    alike = documents.join(plan.filter("copies > 0 AND rows = alike").select("id", "source", "size", "copies", "rows").toDF(*names[:5]), same)
    # Of the two parts, the one with more copies tells all.
    top = plan.filter("rows < alike").groupBy("id", "source", "size").agg(F.max(F.struct("copies", "rows")).alias("top"))
    top = small(saved(top.select("id", "source", "size", "top.*").toDF(*names[:5]), "mixing"))
    numbered = documents.join(top, same).withColumn(number, F.row_number().over(Window.partitionBy(of, source, size).orderBy(F.xxhash64(text_column))))
    numbered = numbered.withColumn(copies, F.col(copies) - (F.col(number) > F.col(more)).cast("long")).filter(F.col(copies) > 0)
    both = alike.unionByName(numbered.drop(number))
    return both.withColumn(number, F.explode(F.sequence(F.lit(1).cast("long"), copies))).select(*documents.columns)
