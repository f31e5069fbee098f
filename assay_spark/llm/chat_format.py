"""Formatting reply trees as training conversations.

Messages point to the message they answer.  Self-joins that double the distance
each round link every message to its ancestors; from them come each branch's
score, and then the messages on the branches chosen.  A branch, root to leaf, is
formatted as one conversation, with the spans that count for the loss.

The template writes each turn as

    <|im_start|>role
    text<|im_end|>

Control strings inside texts are escaped by one more backslash between ``<`` and
``|`` and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assay_spark.plans.output import write_table
from assay_spark.session import work_path

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Roles stand on one line, so line ends in them are written as %0A."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def ancestor_links(messages: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Tables that link each message to its ancestor 1, 2, 4, ... steps up, and per message
    its root, depth and the score summed from the root."""
    known = messages.select(F.col("id").alias("up"))
    state = messages.select("id", F.col("parent").alias("up"), "score").join(known.withColumn("found", F.lit(True)), "up", "left")
    state = state.select("id", F.when(F.col("found"), F.col("up")).alias("up"), F.col("id").alias("root"), F.lit(0).cast("long").alias("depth"), "score")
    state = write_table(state, folder, "up0")
    # Only messages that have not reached their root are joined again.
    links, count, reached, moving = [], state.count(), state.where("up is null"), state.where("up is not null")
    while moving.limit(1).count() and 2 ** len(links) <= count:
        links.append(moving.select(F.col("id").alias("node"), "up"))
        above = reached.union(moving).select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("root").alias("top"), F.col("depth").alias("more"), F.col("score").alias("sum"))
        state = write_table(moving.join(above, "up").select(
            "id", F.col("next").alias("up"), F.col("top").alias("root"), (F.col("more") + 2 ** (len(links) - 1)).alias("depth"),
            (F.col("score") + F.col("sum")).alias("score")), folder, f"up{len(links)}")
        reached, moving = reached.union(state.where("up is null")), state.where("up is not null")
    return links, reached


def format_conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """The best branches of each reply tree, one formatted conversation per row.

    ``messages`` needs id (unique, any type that can be joined), parent (null for a
    first message), role, text and score; other columns are ignored.  Branches rank
    by the mean score of their messages, ties by leaf; ``branches`` keeps so many of
    each tree, by default all.  A null role or text counts as empty and a null score
    as 0; a parent that is missing makes its reply a root; messages that answer each
    other in a circle have no root and are in no branch.

    Returns root, leaf, branch_rank, n_turns, formatted, and loss_spans: start and
    length, in characters of ``formatted``, of each text by the assistant.
    """
    folder = work_path(messages.sparkSession, "conversations")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    messages = write_table(messages.select("id", "parent", role.alias("role"), text.alias("text"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")), folder, "messages")
    links, reached = ancestor_links(messages, folder)

    leaves = reached.join(messages.where("parent is not null").select(F.col("parent").alias("id")), "id", "left_anti")
    by_score = Window.partitionBy("root").orderBy(F.desc(F.col("score") / (F.col("depth") + 1)), "id")
    chosen = leaves.withColumn("branch_rank", F.row_number().over(by_score))
    if branches is not None:
        chosen = chosen.where(F.col("branch_rank") <= branches)
    on_path = chosen.select("root", F.col("id").alias("leaf"), "branch_rank", F.col("id").alias("node"), F.col("depth").alias("turn"))
    for k in reversed(range(len(links))):
        here = F.struct("node", "turn")
        above = F.struct(F.col("up").alias("node"), (F.col("turn") - 2**k).alias("turn"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, above))
        on_path = on_path.join(links[k], "node", "left").select("root", "leaf", "branch_rank", F.inline(both))

    head = F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n"))
    turns = on_path.join(messages.select(F.col("id").alias("node"), "role", head.alias("head"), escape(F.col("text")).alias("body")), "node")
    turns = turns.withColumn("written", F.concat("head", "body", F.lit(END)))
    earlier = Window.partitionBy("leaf").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.sum(F.char_length("written")).over(earlier), F.lit(0)) + F.char_length("head")
    turns = turns.select("root", "leaf", "branch_rank", "turn", "written", F.when(
        F.col("role") == "assistant", F.struct(begins.alias("start"), F.char_length("body").cast("long").alias("length"))).alias("loss"))
    row = F.sort_array(F.collect_list(F.struct("turn", "written", "loss")))
    return turns.groupBy("leaf").agg(F.first("root").alias("root"), F.first("branch_rank").alias("branch_rank"), row.alias("turns")).select(
        "root", "leaf", "branch_rank", F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.written", "").alias("formatted"), F.array_compact("turns.loss").alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    role = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(parts, lambda p: F.struct(
        unescape_role(F.substr(role(p), F.lit(len(START) + 1))).alias("role"),
        unescape(F.substr(p, F.char_length(role(p)) + 2)).alias("text")))


def read_loss(formatted: Column, spans: Column) -> Column:
    """The texts under the loss spans, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def linear_messages(rows: DataFrame) -> DataFrame:
    """Conversations given as rows of conv_id and turn, as reply trees of one branch each:
    every row answers the one before it.  Rows of equal turn follow by role and text, a null
    turn comes first."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.select("conv_id", "role", "text", F.row_number().over(order).alias("at"))
    key = lambda at: F.struct(F.col("conv_id").alias("conv_id"), at.alias("at"))
    return placed.select(key(F.col("at")).alias("id"), F.when(F.col("at") > 1, key(F.col("at") - 1)).alias("parent"), "role", "text", F.lit(0.0).alias("score"))
