"""Line quality, SimHash groups, secrets and page text on small made-up texts."""

import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from assay_spark.llm import line_quality, secret_tagger, simhash, wrapper_induction
from assay_spark.llm.html_trees import read_html

WORD = r"[^\x20\x09-\x0D]+"


def measures(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = ["", None, " \n\t ", "a b c d e " * 3, "x\nx\n\nx\ny", " é# %", "same " * 20] + [" ".join(rng.choice(list("abc\n#"), 60)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(texts)], "doc_id long, text string, source string, line int")
    for r in line_quality.judge_documents(docs).collect():
        assert measures(texts[r.doc_id]) == (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
    assert line_quality.judge_documents(docs.limit(0)).count() == 0


def test_boilerplate_is_rejected_and_copies_are_not(spark):
    rng = np.random.default_rng(6)
    own = lambda n: " ".join("w" + str(x) for x in rng.integers(0, 10**9, n))
    notice = "all rights in this text are reserved by the site and its many owners"
    rows = [(i, notice + "\n" + own(12 + 5 * i), "a") for i in range(80)] + [(100, notice.upper() + "\nyes", "a"), (101, notice, "b")]
    copied = own(40) + "\n" + own(30)
    rows += [(200 + i, copied, "a") for i in range(60)] + [(300 + i, copied + f" {i}", "a") for i in range(60)]
    kept = {r.doc_id: r.kept for r in line_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [d for d, k in kept.items() if not k] == [100]


def test_frequent_lines_are_taken_out_of_kept_texts(spark):
    rng = np.random.default_rng(9)
    own = lambda n: " ".join("w" + str(x) for x in rng.integers(0, 10**9, n))
    notice = "all rights in this text are reserved by the site and its many owners"
    parts = [(own(12 + 5 * i), own(3)) for i in range(80)]
    rows = [(i, f"{a}\n{notice}\n\n{b}\n {notice.upper()}\n", "a", i) for i, (a, b) in enumerate(parts)] + [(100, notice + "\n" + own(2), "a", 100), (101, notice, "b", 101)]
    kept = line_quality.keep_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, row int"))
    assert kept.columns == ["doc_id", "text", "source", "row"]
    whole = {i: text for i, text, *_ in rows[:1]}  # the first text keeps what it shares
    assert {r.row: r.text for r in kept.collect()} == {i: f"{a}\n\n{b}\n" for i, (a, b) in enumerate(parts)} | {101: notice} | whole


def test_stub_pages_of_like_length_are_rejected(spark):
    rng = np.random.default_rng(11)
    own = lambda n: " ".join("w" + str(x) for x in rng.integers(0, 10**9, n))
    notice = own(60)
    docs = spark.createDataFrame([(i, f"{notice}\n{own(3 + i % 6)}", "a") for i in range(300)], "doc_id long, text string, source string")
    assert [r.doc_id for r in line_quality.judge_documents(docs).where("kept").collect()] == [0]


def test_rows_with_null_or_repeated_ids_are_judged_by_themselves(spark):
    rng = np.random.default_rng(10)
    a, b, c, d = (" ".join(f"w{x}" for x in rng.integers(0, 10**9, 40)) for _ in range(4))
    rows = [(None, a), (None, b), (1, c), (1, c), (1, "short"), (2, c), (1, d), (None, d)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, source string")
    kept = line_quality.keep_documents(docs)
    assert sorted(r.text for r in kept.collect()) == sorted(t for _, t in rows if t != "short")
    assert {(r.doc_id, r.text) for r in simhash.without_near_duplicates(kept).collect()} == {(None, a), (None, b), (1, c), (1, d)}
    assert simhash.without_near_duplicates(kept).count() == 4


def test_fingerprint_groups_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    base = [[f"w{x}" for x in rng.integers(0, 5000, 400)] for _ in range(12)]
    texts = [None, "", "Ab c", "aB c"]
    for words in base:
        for _ in range(12):
            changed = list(words)
            for at in rng.integers(0, 400, rng.integers(0, 4)):
                changed[at] = "other"
            texts.append(" ".join(changed))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    got = simhash.near_duplicates(docs).toPandas().sort_values("doc_id")
    bits = got.bits.to_numpy().view(np.uint64)
    close, label = np.bitwise_count(bits[:, None] ^ bits) <= 3, np.arange(len(bits))
    for _ in range(len(bits)):
        label = np.array([label[row].min() for row in close])
    assert got.component_id.tolist() == label.tolist()
    assert bits[0] == 0 and bits[2] == bits[3] and 10 < len(set(label)) < 60
    assert simhash.without_near_duplicates(docs).count() == len(set(label))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_secrets(spark):
    # Credentials made up for the test.
    key, value = "AKIA" + "Q7" * 8, "9f8e7d6c5b4a39281706f5e4d3c2"
    texts = [f'é password="{value}" x', f"id {key} {key[:19]}.", "token=abc secret: token: abcdefgh", None, "", "plain words only here"] * 20
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_tagger.find_secrets(docs).collect()}
    assert found[0][:2] == [("assign", 2, 12 + len(value)), ("hex", 12, 12 + len(value))]
    assert found[1] == [("access", 3, 23)] and found[3] == found[4] == found[5] == []
    clean = {r.doc_id: r.text for r in secret_tagger.redact_secrets(docs).collect()}
    assert value not in clean[0] and key not in clean[1] and clean[3] is None and clean[5] == texts[5]
    assert secret_tagger.find_secrets(docs.limit(0)).count() == 0


def test_field_finds_secrets_without_a_pattern():
    rng = np.random.default_rng(8)
    secret = lambda: "".join(rng.choice(list("0123456789abcdef"), 20))  # made up, too short for the pattern
    words = lambda: " ".join(rng.choice(["the", "lab", "of", "measured", "value"], 12))
    field = secret_tagger.fit_field([f"{words()} password={secret()} {words()}" for _ in range(200)] + [words() for _ in range(100)])
    text = f"{words()} passphrase={secret()} {words()}"
    (_, spans), (_, none) = secret_tagger.secrets_of(pa.array([text, words()]), field)
    assert [text[s:e].startswith("passphrase=") for s, _, e in spans] == [True] and none == []


def test_field_finds_keys_under_no_name():
    rng = np.random.default_rng(14)
    words = lambda: " ".join(rng.choice(["the", "lab", "measured", "at", "12.5", "a.b7@c3.example", "10.0.0.1", "Überprüfung", "2024-01-05", "HPLC-MS"], 15))
    token = lambda: "".join(rng.choice(list("0123456789abcdef"), 40))  # made up
    field = secret_tagger.fit_field([f"{words()} token = \"{token()}\" {words()}" for _ in range(200)] + [words() for _ in range(100)])
    keys = ["sk_test_" + "".join(rng.choice(list("abcdefghXYZ0123456789"), 24)) for _ in range(200)]  # made up
    found = list(secret_tagger.secrets_of(pa.array([f"{words()} {key} {words()}" for key in keys]), field))
    assert np.mean([[text[s:e] for s, _, e in spans] == [key] for (text, spans), key in zip(found, keys)]) >= 0.9
    assert not any(spans for _, spans in secret_tagger.secrets_of(pa.array([words() for _ in range(200)]), field))


def test_best_tags_equal_brute_force():
    rng = np.random.default_rng(15)
    for _ in range(40):
        steps, counts = rng.normal(0, 1, (3, 3)), rng.integers(0, 6, 4)
        scores, offsets = rng.normal(0, 3, (counts.sum(), 3)), np.concatenate([[0], np.cumsum(counts)])
        got = secret_tagger.Field(None, None, steps).decode(scores, offsets)
        for a, b in zip(offsets, offsets[1:]):
            total = lambda tags: sum(scores[a + i, t] for i, t in enumerate(tags)) + sum(steps[x, y] for x, y in zip(tags, tags[1:]))
            best = max(itertools.product(range(3), repeat=b - a), key=total)
            assert total(got[a:b]) == total(best)


def test_main_text_of_pages(spark):
    page = lambda n, body: f"""<html><head><title>t{n}</title><script>var a="</p>";</script></head><body><nav><a href="x">menu {n}</a></nav>
        <div class="site-header">Site</div><div>Welcome to all</div>{body}<div id="comments"><p>reader {n}</p></div><footer>f{n}</footer></body>"""
    bodies = [f"<div class=text><h1>Title&nbsp;{n}</h1><p>One &amp; <b>two</b>\n {n}<p>a &lt;b&gt; {n}<aside>no</aside></div>" for n in range(5)]
    rows = [(n, "http://A.example/" + str(n), page(n, b), 0) for n, b in enumerate(bodies)]
    rows += [(10, None, None, 0), (11, "no url", "", 0), (12, "http://b.example/", "<article>only <i>page</i><br>here</article><p>x", 0), (12, "http://b.example/", "<article>only <i>page</i><br>here</article><p>x", 0)]
    got = [(r.page_id, r.text) for r in wrapper_induction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host int")).collect()]
    want = [(n, f"Title {n}\nOne & two {n}\na <b> {n}") for n in range(5)] + [(10, ""), (11, ""), (12, "only page\nhere"), (12, "only page\nhere")]
    assert sorted(got) == want


def test_text_that_one_page_alone_has_is_kept(spark):
    # Pages made up for the test: no article element, an own container or table on some, and copies.
    body = lambda n: f"report {n} on the samples of that week and their levels"
    page = lambda n, inner: f"<body><div class=top>Welcome to all</div><h1>Title {n}</h1>{inner}</body>"
    inner = ["<div class=text><p>{}</p></div>"] * 3 + ["<div class=text><p>{}</p><table><tr><td>only here</table><blockquote>quoted</blockquote></div>"] * 2
    names = ["ash", "elm", "oak"]
    rows = [(n, f"http://a.example/{n}", page(min(n, 3), x.format(body(min(n, 3))))) for n, x in enumerate(inner)]
    rows += [(10 + n, f"http://b.example/{n}", page(n, f"<div id=post-{name}><p>{body(n)}</p></div>")) for n, name in enumerate(names)]
    rows += [(20 + n, f"http://c.example/{n}", f"<p>{body(0)}</p>" + f"<div>seen {n}</div>" * n) for n in range(2)]
    got = {r.page_id: r.text for r in wrapper_induction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {n: f"Title {n}\n{body(n)}" for n in range(3)} | {n: f"Title 3\n{body(3)}\nonly here\nquoted" for n in (3, 4)}
    want |= {10 + n: f"Title {n}\n{body(n)}" for n in range(3)} | {20: body(0), 21: f"{body(0)}\nseen 1"}
    assert got == want


def test_layout_names_do_not_hide_the_article():
    text = lambda page: [t for t, around in read_html(page)[1] if not around[-1].boilerplate]
    for start in ("<body class=has-sidebar><div>", "<body class='sidebar'><div>", "<body><div class=no-sidebar>", "<div class=menu><main>",
                  "<article class='post has-comments'>", "<div id=search><div><article class=comments>"):
        assert text(start + "<p>text</p><div class='box sidebar'>aside</div><div class=site-footer>end</div><nav>menu") == ["text"]


def test_comments_marked_up_as_articles_are_left_out():
    # Comments as blogs mark them up, inside and beside the article; made up for the test.
    text = lambda page: [t for t, around in read_html(page)[1] if not around[-1].boilerplate]
    comments = "<div id=comments class='comments-area'><ol class=comment-list><li class='comment even'><article id=div-comment-1 class=comment-body><header>Ann</header><p>I agree</article></ol></div>"
    teasers = "<div class=related-posts><article><h3>More</h3></article></div>"
    article = "<article class=post><header><h1>Title</h1></header><p>text</p>{}</article>"
    assert text(f"<header>Site</header>{article.format(comments + teasers)}") == ["Title", "text"]
    assert text(f"<main>{article.format('')}{comments}</main><article class=comment>me too</article>") == ["Title", "text"]


def test_deep_and_long_pages(spark):
    deep = "<div>" * 3000 + "kept" + "<nav>" + "<div>" * 500 + "menu" + "</div>" * 500 + "</nav>" + "</div>" * 3000
    long = "<article>" + "".join(f"<h2>head {i}</h2><p>text {i}</p>" for i in range(4000)) + "</article>"
    pages = spark.createDataFrame([(1, "http://a.example/1", deep), (2, "http://b.example/1", long), (3, "http://b.example/2", long.replace("<h2>", "<ul><li>x</ul><h2>", 1))], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in wrapper_induction.extract_main_text(pages).collect()}
    body = "\n".join(f"head {i}\ntext {i}" for i in range(4000))
    assert got == {1: "kept", 2: body, 3: "x\n" + body}
