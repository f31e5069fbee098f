"""The corpus operators applied to whole tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_spark.llm import chat_format, hard_negatives, line_quality, metric_join, mixing, packing, periodic_runs, pivot_search, pseudo_likelihood, secret_tagger, simhash, toxicity, wrapper_induction
from assay_spark.sources.tables import read_table


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition, by default from the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_json())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much the mix of sources takes of every document."""
    documents, pieces = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixing.words_taken(documents, pieces).select("doc_id", "size", "source_size", "target", "taken", "source", "first_slot")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it is kept."""
    return line_quality.judge_documents(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def whole_steps(vectors: DataFrame, steps: int) -> DataFrame:
    """Adds ``components``: the embedding in steps of 1/``steps``, rounded down.  Vectors that are
    null or hold a null or non-finite component are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(usable).withColumn("components", F.transform("embedding", lambda x: F.floor(steps * x.cast("double")).cast("double")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others, at 1/1024 steps."""
    vectors = whole_steps(read_table(spark, folder, "embeddings"), 1024).select("vec_id", "components")
    return pivot_search.top_k(vectors, F.col("vec_id") % 100 == 0)


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector (vec_id, label, embedding), scored at 1/256 steps."""
    return hard_negatives.mine_hard_negatives(whole_steps(vectors, 256).select("vec_id", "label", "components"), F.col("vec_id") % 100 == 0)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among vectors of one label: links, component, and the one vector kept of each."""
    linked = metric_join.linked_vectors(read_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with the most periods, and digests
    of all runs and of the text with each run cut down to one period."""
    found = periodic_runs.collapse_runs(documents).withColumn("strongest", periodic_runs.strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*", F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) formatted by the chat template, with digests of
    what is read back from the formatted text."""
    formatted = chat_format.format_conversations(chat_format.linear_messages(conversations))
    read = formatted.select(
        F.col("root.conv_id").alias("conv_id"), "n_turns", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    texts = wrapper_induction.extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = secret_tagger.find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "tagged")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "threshold", "flagged")


def likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a model of all documents."""
    return pseudo_likelihood.score_texts(read_table(spark, folder, "documents"))
