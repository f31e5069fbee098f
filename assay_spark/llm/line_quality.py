"""Quality rules from line frequencies across documents.

Boilerplate is text that many different documents of one host carry: licence
notes, menus, shared passages.  Lines are normalised and hashed, the distinct
documents that carry each are counted per host, and lines above the limit are
taken out.  A document left with too little of its own is rejected.

Equal texts count as one document, and the first text that carries a frequent line
keeps it, so that no passage is lost from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay_spark.llm.row_keys import with_row_key
from assay_spark.plans.output import write_table
from assay_spark.session import work_path

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def words(text: Column) -> Column:
    """Runs of characters other than space and U+0009 to U+000D."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def repeated_words(windows: Column, size: int) -> Column:
    """How many words lie in windows of ``size`` words that the text holds twice or more.

    ``windows`` has the windows' hashes by position.  Only if some repeat are they
    sorted, which brings equal ones together; their positions, in order, then tell
    how many words they cover.
    """
    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Zipped with itself shifted either way, each window meets its neighbours.
    shifted = F.arrays_zip(
        by_hash.alias("this"),
        F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), by_hash).alias("before"),
        F.slice(by_hash, 2, F.size(by_hash)).alias("after"),
    )
    repeated = F.filter(shifted, lambda w: (w["this"]["h"] == w["before"]["h"]) | (w["this"]["h"] == w["after"]["h"]))
    starts = F.sort_array(F.transform(repeated, lambda w: w["this"]["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-size).alias("last")),
        lambda seen, i: F.struct((seen["n"] + F.least(F.lit(size), i - seen["last"])).alias("n"), i.alias("last")),
        lambda seen: seen["n"],
    )
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(F.lit(0).cast("long"))


def text_measures(docs: DataFrame, host: str, row: Column) -> DataFrame:
    """Per row its key ``row``, its text's measures, and ``lines``: place, key and word count of
    each line with a word."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(row.alias("row"), F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), text.alias("text"))
    rows = rows.select(
        "*", words(F.col("text")).alias("words"), F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("shown"))
    rows = rows.select("*", F.when(
        F.size("words") >= 5, F.transform(F.sequence(F.lit(1), F.size("words") - 4), lambda i: F.xxhash64(F.slice("words", i, 5)))
    ).otherwise(F.array().cast("array<bigint>")).alias("windows"))
    normal = lambda line: F.lower(F.array_join(words(line), " "))
    return rows.select(
        "row", "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("shown") - F.size(F.array_distinct("shown"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows"), 5).alias("n_repeat_words"),
        F.xxhash64("text").alias("text_key"),
        F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(
            F.xxhash64(F.col("host"), F.col("host").isNull(), normal(x)).alias("line"), F.size(words(x)).alias("line_words"), i.alias("place"))),
            lambda x: x["line_words"] > 0).alias("lines"),
    )


def without_lines(text: Column, places: Column) -> Column:
    """The text without its lines at ``places``, counted from 0."""
    rest = lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places), lambda i: F.get(lines, i))
    # Bound by a lambda, the text is split once and not for each line.
    return F.array_join(F.get(F.transform(F.array(F.split(text, "\n")), rest), F.lit(0)), "\n")


def frequent_lines(measures: DataFrame, max_documents: int) -> DataFrame:
    """Keys of lines that more than ``max_documents`` different texts of a host carry, each with
    ``first``, the text of the smallest doc_id among them."""
    return (
        measures.select("doc_id", "text_key", F.explode("lines.line").alias("line"))
        .groupBy("line", "text_key").agg(F.min("doc_id").alias("doc_id"))
        .groupBy("line").agg(F.count("*").alias("documents"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
        .where(F.col("documents") > max_documents).select("line", F.col("first.text_key").alias("first"))
    )


def judged_rows(docs: DataFrame, host: str, row: Column, max_documents: int = 50, min_words: int = 10) -> DataFrame:
    """Measures and verdict of every row by its key ``row``, and ``places``, those of its frequent lines."""
    measures = write_table(text_measures(docs, host, row), work_path(docs.sparkSession, "line_quality"), "measures")
    removed = (
        measures.select("row", "text_key", F.inline("lines")).join(frequent_lines(measures, max_documents), "line")
        .where("text_key <> first")
        .groupBy("row").agg(F.sum("line_words").alias("shared_words"), F.collect_list("place").alias("places"))
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    own = F.col("n_words") - F.coalesce("shared_words", F.lit(0))
    return measures.drop("lines").join(removed, "row", "left").select(
        "row", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (own >= min_words)).alias("kept"), own.alias("own_words"), "places")


def judge_documents(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (``doc_id``, ``text`` and the host column).

    ``base_failed``: fewer than ``min_words`` words, or over 20 % of the words in
    repeated five-word windows.  ``own_words``: the words outside frequent lines;
    ``kept``: not base_failed, and ``own_words`` reaches ``min_words``.  A null text
    counts as empty and fails; a null host is a host of its own; repeated rows get
    equal verdicts; other columns are ignored; no rows give no rows.
    """
    return judged_rows(docs, host, F.monotonically_increasing_id(), **limits).drop("row", "places")


def keep_documents(docs: DataFrame, host: str = "source", row: Column | None = None, **limits) -> DataFrame:
    """The rows of ``docs`` that are kept, each judged by itself whatever its doc_id, with
    frequent lines taken out of their text.

    ``row`` tells rows apart and stays the same when ``docs`` is read again, such as
    :func:`~assay_spark.llm.row_keys.file_position`; without it the rows are written once.
    """
    docs, key = with_row_key(docs, row)
    verdicts = judged_rows(docs, host, F.col(key), **limits).where("kept").select(F.col("row").alias(key), F.struct("places").alias("verdict"))
    verdict = "verdict" + "_" * sum(c.lower().startswith("verdict") for c in docs.columns)
    kept, places = docs.join(verdicts.withColumnRenamed("verdict", verdict), key), F.col(f"{verdict}.places")
    text = F.col("text").cast("string")
    return kept.withColumn("text", F.when(places.isNull(), text).otherwise(without_lines(text, places))).drop(key, verdict)
