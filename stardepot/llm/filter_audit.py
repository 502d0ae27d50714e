"""What each text filter removes, in every order in which the filters can run.

A document goes at the first filter that it fails, so what a filter removes
depends on those before it. Trying all orders would judge the corpus once for
each. Here every document is judged once:

1. The filters that a document fails make up its *mask*. Documents are counted
   by part of the corpus and mask, 32 counts a part for five filters.
2. Orders are ranked as in a dictionary. A document of one mask goes at a given
   step in all orders that begin alike up to the filter that removes it, which
   is an unbroken range of ranks. Its count is added where the range starts and
   taken off behind its end.
3. Running sums over the ranks turn these changes into totals for each order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stardepot.llm.shared import stored, table

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Filters that judge a text by itself, each true where the text fails."""
    n = F.size(words)
    return {
        "A": n < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * n,
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def removal_ranges(filters: str = FILTERS) -> Iterator[tuple[int, int, int, int]]:
    """Mask, step, and the first rank and the one behind the last of each range of orders.

    Bit i of a mask stands for filter i. A document with that mask goes at that
    step in all orders of the range, and in no others.
    """
    for mask in range(1, 1 << len(filters)):
        failed = [i for i in range(len(filters)) if mask >> i & 1]
        passed = [i for i in range(len(filters)) if not mask >> i & 1]
        for step in range(1, len(passed) + 2):
            size = factorial(len(filters) - step)
            for before in permutations(passed, step - 1):
                for last in failed:
                    left, rank = list(range(len(filters))), 0
                    for i in (*before, last):
                        rank += left.index(i) * factorial(len(left) - 1)
                        left.remove(i)
                    yield mask, step, rank, rank + size


def mark_documents(docs: DataFrame) -> DataFrame:
    """doc_id, part (the language) and mask of every row of ``docs(doc_id, text, lang)``."""
    text = F.coalesce("text", F.lit(""))
    spaced = F.translate(text, "\t\n\v\f\r", " " * 5)
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                       F.array_remove(F.split(spaced, " "), "").alias("words"))
    bits = sum(F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text"), F.col("words")).values()))
    judged = stored(rows.select("doc_id", "part", bits.alias("bits"), F.sha2("text", 256).alias("digest")))
    # Originals are found by digest and id together, so a text that very many documents have stays spread out.
    originals = judged.groupBy("digest").agg(F.min("doc_id").alias("first")).withColumnRenamed("digest", "original")
    same = (F.col("digest") == F.col("original")) & F.col("doc_id").eqNullSafe(F.col("first"))
    copied = F.when(F.col("original").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return judged.join(originals, same, "left").select("doc_id", "part", (F.col("bits") + copied).alias("mask"))


def audit_orders(marked: DataFrame) -> DataFrame:
    """Removals by part, order and step, from ``marked(part, mask, good, toxic)``; ``part`` isn't null."""
    spark = marked.sparkSession
    kinds = {"docs": F.count("*"), "good": F.count_if("good"), "toxic": F.count_if("toxic")}
    counts = stored(marked.groupBy("part", "mask").agg(*[n.alias(kind) for kind, n in kinds.items()]))

    ranges = F.broadcast(spark.createDataFrame(removal_ranges(), "mask int, step int, start int, stop int"))
    ends = F.array(F.struct(F.col("start").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("stop").alias("rank"), F.lit(-1).alias("sign")))
    changes = counts.join(ranges, "mask").select("part", "step", *kinds, F.explode(ends).alias("end")).groupBy(
        "part", "step", F.col("end.rank").alias("rank")
    ).agg(*[F.sum(F.col(kind) * F.col("end.sign")).alias(kind) for kind in kinds])

    def failing(condition: str) -> Column:
        """Documents whose mask meets the condition, for each filter's bit in turn."""
        bits = [F.expr(condition.format(bit=1 << i)) for i in range(len(FILTERS))]
        return F.array(*[F.coalesce(F.sum(F.when(bit, F.col("docs"))), F.lit(0)) for bit in bits])

    order = F.get(F.array(*map(F.lit, ORDERS)), F.col("rank"))
    steps = (
        counts.groupBy("part").agg(
            F.sum("docs").alias("total"), failing("mask & {bit} > 0").alias("fails"), failing("mask = {bit}").alias("only"))
        .withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(len(ORDERS) - 1))))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("filter_order", order)
        .withColumn("filter", F.position(F.substr("filter_order", "step", F.lit(1)), F.lit(FILTERS)) - 1)
    )
    upto = Window.partitionBy("part", "step").orderBy("rank")
    removed = steps.join(changes, ["part", "step", "rank"], "left").withColumns(
        {kind: F.coalesce(F.sum(kind).over(upto), F.lit(0)) for kind in kinds}
    )
    so_far = F.sum("docs").over(Window.partitionBy("part", "rank").orderBy("step"))
    return removed.select(
        "part", "filter_order", "step", (F.col("total") - so_far).alias("kept"), F.col("docs").alias("removed"),
        (F.get("fails", "filter") - F.col("docs")).alias("redundant"), F.get("only", "filter").alias("unique_fails"),
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("docs").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of the filters A to E removes from ``docs``, in all 120 orders and for each language.

    A removes texts under 100 words, B those with few distinct words, C those
    with many capitals, D those with a symbol of markup or code, and E copies of
    the text of a smaller doc_id. A row has the documents of its part kept
    after the step, removed by it, failing its filter but removed earlier
    (``redundant``) and failing its filter only (``unique_fails``); of the
    removed ones, those that ``labels`` calls good or toxic; and its filter's
    removals added up over all orders (``shapley``).

    Null texts and languages count as empty ones. Repeated rows count each and
    aren't copies of each other; a null id comes after all others. A document
    labelled twice is good or toxic if one label says so. Further columns are
    ignored, and an empty table gives an empty result.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_orders(mark_documents(docs).join(known, "doc_id", "left"))


def audit_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The filter audit of all documents."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))
