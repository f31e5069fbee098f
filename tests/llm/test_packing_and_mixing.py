"""Packing against the tokenizers library, and the source mix against its targets.
All texts are made up for the tests."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from assay_spark.llm import mixing, packing
from assay_spark.llm.queries import tokenizer_json

TEXTS = ["", None, " \t\n", "It's a test, isn't it?  NAÏVE café ×÷ 12³ ΟΔΟΣ", "<|endoftext|> a<|b", " x y İstanbul", "é ½ 東京 🙂!!", "word " * 5000]


def test_pieces_hold_every_id_once(spark):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)]
    placed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, sequence_id int"), tokenizer_json(), window=256, max_piece=64).toPandas()
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(TEXTS):
        ids = np.array(exact.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = placed[placed.doc_id == i].sort_values("start")
        assert own.doc_tokens.eq(len(ids)).all() and own.length.sum() == len(ids)
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s:s + n]) for s, n in zip(own.start, own.length)]
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 256


def test_windows_are_nearly_equal():
    lengths = np.random.default_rng(3).integers(1, 500, 400)
    window_of, k = packing.fill_windows(lengths, 2048)
    loads = np.bincount(window_of, lengths, k)
    assert loads.max() <= 2048 and np.ptp(loads) <= 8
    assert packing.fill_windows(np.array([6, 6, 6]), 10)[1] == 3  # two windows would do by size, not by pieces


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert packing.pack_documents(none, tokenizer_json()).count() == 0
    assert mixing.words_taken(*mixing.mix_sources(none)).count() == 0
    assert mixing.mixed_documents(none).count() == 0


def test_targets_stop_at_twice_the_size():
    assert mixing.target_words([100, 100], [5, 1], 1.5, 2) == [200, 100]
    assert mixing.target_words([10, 100, 100], [5, 2, 1], 1.5, 2) == pytest.approx([20, 590 / 3, 295 / 3])
    assert mixing.target_words([0, 0], [5, 2], 1.5, 2) == [0, 0]


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i * 37 % 90), None if i % 4 == 3 else f"s{i % 4}", i) for i in range(200)] + [(1, None, "s1", 0), (2, "w", "s2", 0), (2, "w", "s2", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_row int")
    mix = lambda: mixing.words_taken(*mixing.mix_sources(docs, block_words=16)).toPandas().sort_values(["doc_id", "size"]).reset_index(drop=True)
    first = mix()
    assert first.equals(mix()) or first.drop(columns="row").equals(mix().drop(columns="row"))
    assert len(first) == len(rows) and (first.taken <= 2 * first["size"]).all()
    for _, source in first.groupby("source", dropna=False):
        assert source["size"].sum() == source.source_size.iloc[0]
        assert abs(source.taken.sum() - source.target.iloc[0]) <= 1
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.groupBy("doc_id", "text").count().agg({"count": "max"}).first()[0] <= 4


def test_every_stretch_of_the_mix_holds_the_target_shares(spark):
    docs = spark.createDataFrame([(i, "w " * 16, f"s{i % 3}") for i in range(1500)], "doc_id long, text string, source string")
    documents, pieces = mixing.mix_sources(docs, share=1.0, block_words=16)
    slots = pieces.join(documents, "row").select("slot", "source", "target").toPandas().sort_values("slot")
    shares = slots.drop_duplicates("source").set_index("source").target / (1500 * 16)
    for at in range(0, 1400, 100):
        held = slots.source.iloc[at:at + 100].value_counts(normalize=True)
        assert (held - shares).abs().max() <= 0.03
