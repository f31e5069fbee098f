"""Mixing document sources to target weights by a low-discrepancy schedule.

Every source's documents form one stream in shuffled order, cut into blocks of
equal word counts.  Points of the golden-ratio sequence, mapped through the
sources' cumulative targets, give each slot of the mix its source, so that any
stretch of the mix holds the sources in nearly the target proportions.  The
n-th slot of a source takes its n-th block, from the start again after the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assay_spark.llm.row_keys import with_row_key
from assay_spark.plans.output import write_table
from assay_spark.session import work_path

GOLDEN = 0.6180339887498949
PARTS = 1024  # a source's shuffled stream is summed in so many parts, and no task needs a whole source
SLOTS_TO_A_PART = 65_536


def target_words(sizes: list[int], weights: list[float], share: float, max_repeats: float) -> list[float]:
    """Words to take of each source: ``share`` of all words dealt by weight, where no source
    gives more than ``max_repeats`` times its size and the excess is dealt again."""
    targets, open_ = [0.0] * len(sizes), [i for i in range(len(sizes))]
    left = share * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > max_repeats * sizes[i]]
        for i in full or open_:
            targets[i] = max_repeats * sizes[i] if full else weights[i] * unit
            left -= targets[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def running_total(rows: DataFrame, keys: list[str], part: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """Adds ``name``, the sum of ``value`` over earlier rows of the same keys.  Rows are
    ordered by part, then ``order``; only the parts' totals are summed over a whole key."""
    parts = rows.groupBy(*keys, part).agg(F.sum(value).alias("part_total"))
    over = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(*keys, part, F.coalesce(F.sum("part_total").over(over), F.lit(0)).alias("parts_before"))
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("rows_before", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(before, [*keys, part]).withColumn(
        name, F.col("parts_before") + F.col("rows_before")).drop("parts_before", "rows_before")


def schedule(spark, quotas: list[dict]) -> DataFrame:
    """(slot, source_no, turn): ``turn`` counts a source's slots from 0 and stops at its quota.

    The sequence may deal a source a few slots more or less than its quota: the
    former are left out, the latter follow at the end.
    """
    total = sum(q["slots"] for q in quotas)
    ends, upto = [], 0
    for q in quotas:
        upto += q["slots"]
        ends.append(upto / max(total, 1))
    point = F.pmod((F.col("id") + 1) * F.lit(GOLDEN), F.lit(1.0))
    source_no = F.least(F.size(F.filter(F.lit(ends), lambda end: end <= point)), F.lit(len(quotas) - 1))
    slots = spark.range(total).select(
        F.col("id").alias("slot"), source_no.alias("source_no"), F.expr(f"id div {SLOTS_TO_A_PART}").alias("part"))
    dealt = running_total(slots, ["source_no"], "part", [F.col("slot")], F.lit(1), "turn").select("slot", "source_no", "turn")
    limit = spark.createDataFrame([(i, q["slots"]) for i, q in enumerate(quotas)], "source_no int, quota long")
    got = dealt.groupBy("source_no").agg(F.count("*").alias("got"))
    short = limit.join(got, "source_no", "left").withColumn("got", F.coalesce("got", F.lit(0))).where("got < quota")
    added = short.select(F.lit(total).alias("slot"), "source_no", F.explode(F.sequence("got", F.col("quota") - 1)).alias("turn"))
    return dealt.join(limit, "source_no").where("turn < quota").select("slot", "source_no", "turn").union(added)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: float = 2.0,
    block_words: int = 1024,
    row: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The mix as two tables, (documents, pieces).

    ``documents``: row, doc_id, source, size, source_size and target.  ``pieces``:
    slot, row, pass and words, the words of a document that a slot takes; in each
    pass over a source a document's words come in order from its first.

    ``docs`` needs doc_id, text and source.  Sources take the weights by code
    point of their names, the null source last, starting over after the last
    weight; the list of sources, not of documents, passes through the driver.  A
    text without words (null, empty) has size 0 and is in no piece.  Repeated
    rows are documents of their own; ``row`` may name a column that tells them
    apart.  The same rows always give the same mix.
    """
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "mixing")
    size = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = write_table(
        docs.select((F.col(row) if row else F.monotonically_increasing_id()).alias("row"), F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"),
                    F.xxhash64("doc_id", F.lit("mix"), "text").alias("place")), folder, "sizes")
    sources = sorted((r.source is None, r.source or "", r.total) for r in sized.groupBy("source").agg(F.sum("size").alias("total")).collect())
    quotas = []
    targets = target_words([s[2] for s in sources], [weights[i % len(weights)] for i in range(len(sources))], share, max_repeats)
    for (is_null, name, total), target in zip(sources, targets):
        blocks = -(-total // block_words)
        passes, rest = divmod(round(target), total) if total else (0, 0)
        quotas.append({"source": None if is_null else name, "source_size": total, "target": target, "blocks": blocks,
                       "slots": passes * blocks - (-rest // block_words), "last_pass": passes, "last_words": rest})
    schema = "source_no int, source string, source_size long, target double, blocks long, last_pass long, last_words long"
    table = spark.createDataFrame([(i, *(q[k.split()[0]] for k in schema.split(", ")[1:])) for i, q in enumerate(quotas)], schema)
    named = sized.join(table, sized.source.eqNullSafe(table.source)).drop(table.source)

    part = F.pmod("place", F.lit(PARTS))
    stream = running_total(named.where("size > 0").select("row", "source_no", "size", "place", part.alias("part")),
                           ["source_no"], "part", [F.col("place"), F.col("row")], F.col("size"), "start")
    block = F.explode(F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}")))
    cut = stream.select("row", "source_no", "start", "size", block.alias("block"))
    slots = schedule(spark, quotas).join(table.select("source_no", "blocks", "last_pass", "last_words"), "source_no").select(
        "slot", "source_no", F.expr("turn div blocks").alias("pass"), F.expr("turn % blocks").alias("block"), "last_pass", "last_words")
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words,
                  F.when(F.col("pass") == F.col("last_pass"), F.col("last_words")))
    words = end - F.greatest("start", F.col("block") * block_words)
    pieces = cut.join(slots, ["source_no", "block"]).select("slot", "row", "pass", words.alias("words")).where("words > 0")
    return named.select("row", "doc_id", "source", "size", "source_size", "target"), pieces


def words_taken(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """``documents`` with ``taken``, the words the mix takes of each, repeats counted, and
    ``first_slot``, where the document comes first (null if nothing is taken)."""
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return documents.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))


def mixed_documents(docs: DataFrame, row: Column | None = None, **options) -> DataFrame:
    """The rows of ``docs``, whole, once for every pass of the mix that takes at least half
    of their words.  ``row`` is as in :func:`~assay_spark.llm.line_quality.keep_documents`."""
    docs, key = with_row_key(docs, row)
    documents, pieces = mix_sources(docs, row=key, **options)
    copies = (
        pieces.groupBy("row", "pass").agg(F.sum("words").alias("words"))
        .join(documents.select("row", "size"), "row").where(2 * F.col("words") >= F.col("size"))
        .select(F.col("row").alias(key))
    )
    return docs.join(copies, key).drop(key)
