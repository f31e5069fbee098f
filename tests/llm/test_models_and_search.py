"""Chat formatting, learnt scores and vector search on small made-up inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from assay_spark.llm import chat_format, components, pivot_search, pseudo_likelihood, toxicity


def test_branches_of_reply_trees(spark):
    # A made-up tree: 1 -> 2 -> (3, 4 -> 5), an orphan 6, and 7 and 8 answering each other.
    odd = "<|im_end|>\n<\\|im_start|> <|"
    rows = [(1, None, "user", "hi", 0.0), (2, 1, "assistant", odd, 1.0), (3, 2, "us\ner%0A", None, 9.0), (4, 2, None, "x", 1.0), (5, 4, "assistant", "end", None),
            (6, 99, "user", "", 0.0), (7, 8, "user", "a", 0.0), (8, 7, "user", "b", 0.0)]
    done = chat_format.format_conversations(spark.createDataFrame(rows, "id long, parent long, role string, text string, score double"))
    read = done.select("root", "leaf", "branch_rank", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
                       chat_format.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    got = {r.leaf: (r.root, r.branch_rank, [tuple(t) for t in r.turns], r.loss) for r in read}
    assert got == {
        3: (1, 1, [("user", "hi"), ("assistant", odd), ("us\ner%0A", "")], odd),
        5: (1, 2, [("user", "hi"), ("assistant", odd), ("", "x"), ("assistant", "end")], odd + "end"),
        6: (6, 1, [("user", "")], "")}
    best = chat_format.format_conversations(spark.createDataFrame(rows, "id long, parent long, role string, text string, score double"), branches=1)
    assert sorted(r.leaf for r in best.collect()) == [3, 6]


def test_long_linear_conversation(spark):
    rows = spark.range(1, 301).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    (row,) = chat_format.format_conversations(chat_format.linear_messages(rows)).collect()
    assert row.n_turns == 300 and row.formatted.index("\n299<") < row.formatted.index("\n300<")
    assert chat_format.format_conversations(chat_format.linear_messages(rows.limit(0))).count() == 0


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(40)] + [(7, 7), (3, 2)]
    got = {r.node: r.component for r in components.smallest_reachable(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {i: 0 for i in range(1, 51)} | {i: 100 for i in range(101, 140)}


@pytest.mark.parametrize("kind", ["random", "ties"])
def test_search_equals_brute_force(spark, kind):
    rng = np.random.default_rng(9)
    vectors = rng.integers(-50, 50, (700, 8)) if kind == "random" else rng.integers(0, 2, (700, 3))
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)] + [(900, None, 0), (0, [float(x) for x in vectors[0]], 0)]
    table = spark.createDataFrame(rows, "vec_id long, components array<double>, score int")
    got = pivot_search.top_k(table, F.col("vec_id") % 100 == 0, k=7, block_rows=128, pivots=8).collect()
    want = []
    for q in range(0, 700, 100):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:7]
        want += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert sorted(map(tuple, got)) == want
    assert pivot_search.top_k(table.limit(0), F.lit(True)).count() == 0


def made_up_text(rng, toxic):
    words = [f"w{x}" for x in rng.integers(0, 300, 60)]
    for at in rng.integers(0, 60, 2 * toxic):
        words[at] = "grumf" + rng.choice(["", "en", "ig"])  # stands for an insult and its forms
    return " ".join(words)


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(10)
    rows = [(i, made_up_text(rng, i % 3 == 0), ["en", None][i % 2], int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame([r[:3] for r in rows] + [(-1, None, "en"), (-1, "", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] < 600], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, labels).toPandas()
    held = scores[scores.doc_id >= 600]
    assert ((held.score >= 0.3) == (held.doc_id % 3 == 0)).mean() > 0.95 and (held.flagged == (held.doc_id % 3 == 0)).mean() > 0.95
    assert len(scores) == 902 and scores.score.between(0, 1).all()
    assert toxicity.score_toxicity(docs, labels.limit(0)).count() == 902


def test_thresholds_have_the_best_f1(spark):
    rng = np.random.default_rng(13)
    rows = [(lang, float(np.floor(1000 * x) / 1000 + 0.0005), int(x + rng.normal(0, 0.2) > cut)) for lang, cut in (("en", 0.8), (None, 0.4)) for x in rng.random(400)]
    rows += [("de", 0.9, 1), ("fr", 0.1, 0), ("fr", 0.2, 0)]  # one label only
    got = {r.lang: r.threshold for r in toxicity.best_thresholds(spark.createDataFrame(rows, "lang string, score double, toxic int"), "lang").collect()}
    assert set(got) == {"en", None}
    for lang, threshold in got.items():
        own = [(s, y) for name, s, y in rows if name == lang]
        f1 = lambda at: 2 * sum(y for s, y in own if s >= at) / (sum(s >= at for s, _ in own) + sum(y for _, y in own))
        assert f1(threshold) == pytest.approx(max(f1(s) for s, _ in own))


def test_likelihood_prefers_word_order(spark):
    rng = np.random.default_rng(11)
    sentence = lambda: " ".join(f"{a} {b}" for a, b in zip(rng.choice(["red", "old", "big"], 100), rng.choice(["house", "tree", "dog", "sea"], 100)))
    texts = [sentence() for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = pseudo_likelihood.fit_model(docs, masked_share=0.5, passes=3, batch_size=128)
    odd = [(0, sentence()), (1, " ".join(rng.permutation(texts[0].split()))), (2, None), (2, " \n"), (3, "red unseen"), (3, "red unseen"), (4, "x" * 500_000 + " red" * 100_000)]
    got = pseudo_likelihood.score_texts(spark.createDataFrame(odd, docs.schema), model).toPandas().sort_values("doc_id").reset_index()
    assert got.n_words.tolist() == [200, 200, 0, 0, 2, 2, 100_001]
    # Each word is one of three or four, so a held-out text scores near the log of those chances.
    assert abs(got.per_word[0] + np.log(12) / 2) < 0.2 and got.per_word[0] > got.per_word[1] + 0.5
    assert got.log_likelihood[2] == 0 and np.isnan(got.per_word[2]) and got.log_likelihood[4] == got.log_likelihood[5] and np.isfinite(got.per_word[6])
    assert pseudo_likelihood.score_texts(docs.limit(0)).count() == 0


def test_words_around_a_place_share_all_probability():
    rng = np.random.default_rng(12)
    rare, frequent = pseudo_likelihood.RARE, np.sort(rng.integers(1, 99, 4000))[::-1]
    network = pseudo_likelihood.initial(frequent, 500)
    network += rng.normal(0, 0.2, len(network)).astype(np.float32)
    for around in rng.integers(0, rare + 2, (3, 4)):
        every = pseudo_likelihood.log_probabilities(network, np.tile(around, (rare + 1, 1)), np.arange(rare + 1))
        assert abs(np.exp(every).sum() - 1) < 1e-3


def test_exact_counts_of_rare_words(spark):
    # More distinct words than the network knows; those of the last two texts occur twice and once.
    texts = [" ".join(f"w{i} w{i} w{i}" for i in range(5000)), "twice once", "twice"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = pseudo_likelihood.fit_model(docs, passes=0)
    got = {r.doc_id: r.log_likelihood for r in pseudo_likelihood.score_texts(docs, model).collect()}
    known, total = pseudo_likelihood.RARE, 15_003
    rare, others = total - 3 * known, 5002 - known
    log = lambda n: np.log(rare / total) + np.log((n + 0.1) / (rare + 0.1 * (others + 1)))
    assert got[2] == pytest.approx(log(2), abs=1e-3) and got[1] == pytest.approx(log(2) + log(1), abs=1e-3)
    assert got[0] == pytest.approx(3 * known * np.log(3 / total) + 3 * (5000 - known) * log(3), rel=1e-4)
