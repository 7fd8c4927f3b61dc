"""Mixing sources to target weights: how often to take each document, by entropy balancing.

Each source gets a target of words.  Among all ways to reach it, the rates at
which its documents are taken are those closest to one in relative entropy:
``exp(tilt * size)``, up to the most that a document may be taken.  The tilt
solves a convex dual with one unknown for each source.  Documents enter it
through size classes, of which a source has few, whatever its number of
documents; all sources are solved side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import cut

#: Size classes between a size and its double; sizes up to 46 words have a class of their own.
CLASSES = 32
#: Documents of a class that are ranked together when its copies are dealt out.
BLOCK_ROWS = 2000
_NEWTON_STEPS = 60


def word_count(text: Column) -> Column:
    """Number of words, parted by ASCII white space; null has none."""
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    return F.when(text.isNull(), F.lit(0)).otherwise(F.size(words)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Add ``target`` to sources ``(source, source_size)``: ``share`` times all words, dealt by weight.

    Weights repeat over the sources in code point order, null last.  A target
    stops at ``most`` times its source's size, and the others share the excess
    by weight.  So all others get the same number of words for a unit of
    weight: the highest level found when sources are capped one by one, in the
    order in which they reach their caps.
    """
    by_name, by_cap = F.col("source").asc_nulls_last(), F.col("cap") / F.col("weight")
    place = (F.row_number().over(Window.orderBy(by_name)) - 1) % len(weights) + 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place))
    rows = rows.withColumn("cap", (F.col("source_size") * most).cast("double"))
    order = Window.orderBy(by_cap, by_name)
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    uncapped = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    rows = rows.withColumn("level", (total - capped) / uncapped)
    target = F.least("cap", F.col("weight") * F.max("level").over(Window.partitionBy()))
    return rows.select("source", "source_size", target.alias("target"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once."""
    return F.transform(F.array(value), use)[0]


def _struct(**fields: Column | float) -> Column:
    return F.struct(*[(v if isinstance(v, Column) else F.lit(v)).alias(k) for k, v in fields.items()])


def solve_tilt(classes: Column, size: Column, target: Column, most: int) -> Column:
    """The tilt at which ``classes`` of ``size`` words in all give ``target`` words.

    Newton's method finds the zero of the dual's gradient, which rises with
    the tilt.  At the first bounds even the smallest documents are taken too
    rarely or too often; a step that leaves the bounds halves them instead.
    """
    smallest = F.array_min(F.transform(classes, lambda c: c["mean"]))
    less = target < size

    def gradient(tilt: Column) -> Column:
        def add(sums: Column, c: Column) -> Column:
            taken = c["words"] * F.exp(tilt * c["mean"])
            free = taken < c["words"] * most
            return _struct(
                value=sums["value"] + F.when(free, taken).otherwise(c["words"] * most),
                slope=sums["slope"] + F.when(free, taken * c["mean"]).otherwise(0.0),
            )

        return F.aggregate(classes, _struct(value=-target, slope=0.0), add)

    def step(at: Column, _: Column) -> Column:
        def move(sums: Column) -> Column:
            low = F.when(sums["value"] <= 0, at["tilt"]).otherwise(at["low"])
            high = F.when(sums["value"] >= 0, at["tilt"]).otherwise(at["high"])
            newton = at["tilt"] - F.try_divide(sums["value"], sums["slope"])
            inside = newton.between(low, high)
            return _struct(low=low, high=high, tilt=F.when(inside, newton).otherwise((low + high) / 2))

        return _with(gradient(at["tilt"]), move)

    start = _struct(
        low=F.when(less, F.ln(target / size) / smallest).otherwise(0.0),
        high=F.when(less, 0.0).otherwise(F.ln(F.lit(float(most))) / smallest),
        tilt=0.0,
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(_NEWTON_STEPS)), start, step, lambda at: at["tilt"])


def round_rates(classes: Column, tilt: Column, target: Column, most: int) -> Column:
    """Whole numbers of copies for ``classes`` in falling order of size.

    A class gets the sum of its documents' rates, times what is left of the
    target over what the rates left would give, rounded.  So the smaller
    documents make good what larger ones add or lack, and a source misses its
    target by about the size of a small document.
    """

    def deal(left: Column, c: Column) -> Column:
        rates = c["documents"] * F.least(F.exp(tilt * c["mean"]), F.lit(float(most)))

        def settle(rates: Column) -> Column:
            scaled = F.round(rates * F.coalesce(F.try_divide(left["words"], left["planned"]), F.lit(0.0)))
            copies = F.greatest(F.lit(0.0), F.least(scaled, (c["documents"] * most).cast("double")))
            return _with(copies, lambda n: _struct(
                words=left["words"] - n * c["mean"],
                planned=left["planned"] - rates * c["mean"],
                out=F.concat(left["out"], F.array(_struct(size_class=c["size_class"], documents=c["documents"], copies=n.cast("long")))),
            ))

        return _with(rates, settle)

    none = F.expr("cast(array() as array<struct<size_class: int, documents: bigint, copies: bigint>>)")
    return F.aggregate(classes, _struct(words=target, planned=target, out=none), deal, lambda left: left["out"])


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How many copies of each document a mixture takes, so that sources meet their targets of words.

    Returns one row per document: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (its source's words and how many of them the
    mixture should take) and ``copies``, from 0 to ``most``.  See
    ``source_targets`` for the targets.  Documents without words, null texts
    among them, are never taken.  A null source is a source.  The same rows
    give the same copies; rows that are equal in id and size may swap theirs.
    """
    read = docs.select(F.col(key).alias("doc_id"), F.col(source).cast("string").alias("source"), word_count(F.col(text).cast("string")).alias("size"))
    rows = cut(read.withColumn("size_class", F.when(F.col("size") > 0, F.floor(F.log2("size") * CLASSES)).otherwise(-1).cast("int")))
    classes = rows.groupBy("source", "size_class").agg(F.count("*").alias("documents"), F.sum("size").alias("words"))
    filled = _struct(mean=F.col("words") / F.col("documents"), words=F.col("words").cast("double"), documents=F.col("documents"), size_class=F.col("size_class"))
    sources = classes.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.sort_array(F.collect_list(F.when(F.col("size_class") >= 0, filled)), asc=False).alias("classes"),
    )
    targets = source_targets(sources.drop("classes"), weights, share, most)
    same = sources["source"].eqNullSafe(targets["source"])
    solved = sources.join(targets.drop("source_size"), same).drop(targets["source"]).where("source_size > 0")
    tilt = solve_tilt(F.col("classes"), F.col("source_size"), F.col("target"), most)
    dealt = solved.withColumn("tilt", tilt).select("source", F.inline(round_rates(F.col("classes"), F.col("tilt"), F.col("target"), most)))
    return _copies(rows, cut(dealt), targets, seed)


def _copies(rows: DataFrame, dealt: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Deal the copies of each size class to its documents at random, in blocks of bounded size.

    A class of several blocks gives each its part, rounded at random.
    """
    dealt = dealt.withColumnRenamed("source", "of").withColumnRenamed("size_class", "in_class")
    member = F.col("source").eqNullSafe(F.col("of")) & (F.col("size_class") == F.col("in_class"))
    blocks = F.ceil(F.col("documents") / BLOCK_ROWS)
    rows = rows.join(dealt, member, "left").drop("of", "in_class").withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
    rows = rows.withColumn("block", F.coalesce(F.pmod("draw", blocks), F.pmod("draw", F.lit(1024))))
    block = Window.partitionBy("source", "size_class", "block")
    part = F.col("copies") / F.col("documents") * F.count("*").over(block)
    up = F.pmod(F.xxhash64(F.lit(seed), "source", "size_class", "block"), F.lit(1 << 20)) / (1 << 20)
    given = F.when(blocks == 1, F.col("copies")).otherwise(F.floor(part + up))
    place = F.row_number().over(block.orderBy("draw", "doc_id"))
    rows = rows.withColumn("given", given).withColumn("rows", F.count("*").over(block)).withColumn("place", place)
    copies = F.floor(F.col("given") / F.col("rows")) + (F.col("place") <= F.col("given") % F.col("rows")).cast("int")
    targets = targets.withColumnRenamed("source", "of")
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("of")), "left")
    return rows.select("doc_id", "source", "size", "source_size", "target", F.coalesce(copies, F.lit(0)).cast("int").alias("copies"))
