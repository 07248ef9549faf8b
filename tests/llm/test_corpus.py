"""Text operators on small made-up corpora, against brute force and held-out rows."""

import collections
import hashlib
import itertools
import math
import random
import time

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import decontaminate, html_text, language_id, line_dedup, lm_score, mixing, personal_data, simhash, toxicity, vector_search
from tidemark.llm.sequence_tagger import SequenceTagger
from tidemark.sources.staging import stage

DOCS = "doc_id bigint, text string, lang string, source string, n_chars int, id string"
WORDS = [a + b for a in "ka lo mi ne pu ra so ti vu ze".split() for b in "ban dor fil gum hex jot".split()]


def prose(draw, n):
    return " ".join(draw.choice(WORDS) for _ in range(n))


def corpus(spark, texts, sources=None):
    """Rows with an extra column whose name operators might use themselves."""
    return spark.createDataFrame([(i, t, "en", (sources or ["s"] * len(texts))[i], len(t or ""), "x") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "one", "one", "word " * 30_000, "é" * 50, "A b\nA b\n"]


def test_odd_rows_and_empty_tables_have_defined_results(spark):
    for docs in (corpus(spark, ODD), corpus(spark, []), corpus(spark, ODD).withColumn("source", simhash.F.lit(None).cast("string"))):
        n = docs.count()
        assert simhash.simhash_components(docs).count() == n
        assert line_dedup.drop_repeated_lines(docs).count() == n
        assert mixing.mix_positions(docs).count() == n
        assert lm_score.backoff_scores(docs).count() == n
        assert personal_data.personal_data(docs, personal_data.fit_tagger(docs)).count() == n
        items = spark.createDataFrame([(1, None), (2, ""), (3, "two words")], "item_id bigint, text string")
        assert decontaminate.drop_contaminated(docs, items).columns == docs.columns
        model = toxicity.fit_toxicity(docs.select("text", simhash.F.lit(0).alias("toxic")))
        assert toxicity.drop_toxic(docs, model).count() == n


def test_fingerprint_follows_its_definition():
    import xxhash

    text = "The cat SAT  on\tthe mat\nÉté cat"
    words = "the cat sat on the mat Été cat".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) % 2**64 == want
    assert simhash.fingerprint(b"  \n") == 0 == simhash.fingerprint(None)
    assert simhash.fingerprint(b"One two") % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)


@pytest.mark.parametrize("slice_rows", [2, 2048])
def test_no_link_of_close_fingerprints_is_lost(spark, slice_rows):
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(40)}
    for v in list(values)[:12]:
        values |= {v ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4))) for _ in range(8)}
    values = sorted(values)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    groups = spark.createDataFrame(list(zip(signed, range(len(values)))), "fingerprint bigint, node bigint")
    found = simhash.fingerprint_links(groups, slice_rows)
    links = [(a, b) for a, b in itertools.combinations(range(len(values)), 2) if (values[a] ^ values[b]).bit_count() <= 3]
    assert links and all((values[r.a] ^ values[r.b]).bit_count() <= 3 for r in found.collect())
    spans = lambda x: {r.node: r.component for r in simhash.connected_components(x, "a", "b").collect()}
    assert spans(found) == spans(spark.createDataFrame(links, "a bigint, b bigint"))


def test_one_row_of_each_near_duplicate_group_stays(spark):
    draw = random.Random(3)
    a, b, c, d, e = (prose(draw, 200) for _ in range(5))
    # Row by row: a copy under another id, a row delivered twice, two texts under one id, and rows without id.
    rows = [(1, a), (2, a), (3, b), (3, b), (4, c), (4, d), (4, c.upper()), (None, a), (None, e), (None, e)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), "x") for i, t in rows], DOCS)
    kept = sorted((r.doc_id or 0, r.text.lower()) for r in simhash.keep_one_per_group(docs).collect())
    assert kept == sorted([(1, a), (3, b), (4, c), (4, d), (0, e)])


def test_line_dedup_keeps_the_last_document_s_line(spark):
    draw = random.Random(2)
    lines = [f"Shared line number {i} of the set " for i in range(6)] + ["short", "", "ÉTÉ line that is longer than twenty"]
    texts = ["\n".join(draw.choice(lines).swapcase() if draw.random() < 0.3 and i % 2 else draw.choice(lines) for _ in range(draw.randint(0, 150))) for i in range(12)]
    key = lambda x: x.strip(" \t\n\x0b\f\r").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    holders = collections.defaultdict(set)
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            holders[key(line)].add(i)
    stays = lambda i, x: len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i
    want = ["\n".join(x for x in t.split("\n") if stays(i, x)) for i, t in enumerate(texts)]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(corpus(spark, texts)).collect()}
    assert got == dict(enumerate(want)) and want != texts


def test_benchmark_passages_are_found_exact_and_edited(spark):
    draw = random.Random(4)
    items = [prose(draw, 30) for _ in range(5)]
    edited = items[1].split()
    edited[9], edited[20] = "other", "words"
    texts = [f"{prose(draw, 200)} {items[0].upper()}. {prose(draw, 50)}", f"{prose(draw, 20)} {' '.join(edited)}", *(prose(draw, 300) for _ in range(30))]
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = corpus(spark, texts)
    for block_chars in (10**6, 200):
        found = docs.select("doc_id", decontaminate.F.inline(decontaminate.benchmark_matches(docs, table, block_chars=block_chars))).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1)}
        place = {r.doc_id: (r.first_word, r.last_word, r.score) for r in found}
        assert place[0] == (200, 229, 1.0) and 0.8 <= place[1][2] < 1


def test_no_edited_copy_is_passed_over():
    draw = random.Random(12)
    item = draw.sample(WORDS, 15)
    changed = [w if i not in (5, 10) else "other" for i, w in enumerate(item)]
    # As many words added or changed, at any places, as the least score allows.
    copies = [changed]
    for _ in range(300):
        copy = list(item)
        if draw.random() < 0.5:
            for at in sorted(draw.sample(range(1, 15), 6), reverse=True):
                copy.insert(at, "added")
        else:
            for at in draw.sample(range(15), 3):
                copy[at] = "other"
        copies.append(copy)
    index = decontaminate.ItemIndex.build([(7, " ".join(item)), (8, prose(draw, 40))])
    for copy in copies:
        found = index.matches(f"{prose(draw, 30)} . {' '.join(copy)} . {prose(draw, 30)}")
        assert [m["item_id"] for m in found] == [7] and found[0]["score"] >= 0.6


def test_toxicity_is_learnt_for_held_out_documents(spark):
    draw = random.Random(6)
    # Made-up insults that no lexicon holds: word starts with changing endings.
    rows = [(i, prose(draw, 80) + (" ".join(["", f"zurgha{draw.choice('abc')}", "idiot"][: 2 + i % 2]) if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(table.where(~toxicity.is_held_out()).select("text", "toxic"))
    held = table.where(toxicity.is_held_out()).select("toxic", toxicity.toxicity_score(model).alias("score")).collect()
    assert len(held) > 50 and np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in held]) > 0.97


def test_mix_stays_within_one_block_of_the_weights(spark):
    for weights in ([5, 1, 1, 0.3, 0.01], [9] + [1] * 9, [0.7, 0.2, 0.1], [1]):
        blocks = [int(6000 * w / sum(weights)) + 3 for w in weights]
        order = mixing.block_schedule(spark, [float(w) for w in weights], blocks).orderBy("slot").collect()
        assert len(order) == sum(blocks) == len({place.slot for place in order})
        sent = [0] * len(weights)
        for slot, place in enumerate(order, 1):
            assert place.block == sent[place.number]
            sent[place.number] += 1
            # Sources run out only at the very end.
            assert slot > 5900 or all(abs(n - slot * w / sum(weights)) < 1 + 1e-6 for n, w in zip(sent, weights))
    sources = ["a"] * 300 + ["b"] * 100 + [None] * 50
    rows = mixing.mix_positions(corpus(spark, ["t"] * 450, sources), {"a": 2, "b": 1, None: 1}, block_rows=4).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 451)) and len({r.doc_id for r in rows}) == 450
    first = collections.Counter(r.source for r in rows[:160])
    assert abs(first["a"] - 80) <= 4 and abs(first["b"] - 40) <= 4


@pytest.mark.parametrize("frequent_share", [lm_score.FREQUENT_SHARE, 1e-4, 2])
def test_backoff_scores_equal_brute_force(spark, frequent_share):
    draw = random.Random(8)
    # The long text makes every other word rare: a few in a hundred thousand.
    texts = [prose(draw, draw.randrange(60)) for _ in range(40)] + ["rare " + WORDS[0], "rare " + WORDS[0], "common " * 200_000]
    words = [t.split() for t in texts]
    single = collections.Counter(w for t in words for w in t)
    total = sum(single.values())
    pairs = collections.Counter(p for t in words for p in zip(t, t[1:]))
    got = {r.doc_id: r.log_score for r in lm_score.backoff_scores(corpus(spark, texts), frequent_share=frequent_share).collect()}
    for i, text in enumerate(words):
        own, want = collections.Counter(zip(text, text[1:])), 0.0
        for k, w in enumerate(text):
            others = pairs[text[k - 1], w] - own[text[k - 1], w] if k else 0
            want += math.log(others / single[text[k - 1]] if others else single[w] / total * (lm_score.BACKOFF if k else 1))
        assert got[i] == pytest.approx(want)


def test_ngrams_of_many_texts_travel_as_one_row_per_bucket():
    draw = random.Random(9)
    texts = [prose(draw, 200) for _ in range(50)] + [None, ""]
    (rows,) = lm_score._counts(8)(iter([pa.RecordBatch.from_pydict({"text": texts})]))
    assert rows.num_rows == 8
    counted = {(a, b): n for r in rows.to_pylist() for a, b, n in zip(r["first"], r["second"], r["n"])}
    words = [(t or "").lower().split() for t in texts]
    different = {w for t in words for w in t} | {p for t in words for p in zip(t, t[1:])}
    assert len(counted) == len(different) + 1 and counted[0, 0] == sum(map(len, words))


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=40)]) for i in range(300)] + [(300 + i, [1.0] * 40) for i in range(30)]
    rows += [(400, None), (450, [float("nan")] * 40), (451, [None] * 40), (452, [1.0, 2.0]), (500, [])]
    table = stage(spark.createDataFrame(rows, "vec_id bigint, e array<double>").select("vec_id", vector_search.whole_numbers("e").alias("vector")))
    got = vector_search.nearest(table.where("vec_id % 50 = 0"), table, block_queries=3).collect()
    whole = {i: np.floor(np.array(v) * 256) for i, v in rows[:330]}
    want = {
        (q, rank, i, s)
        for q in range(0, 330, 50)
        for rank, (s, i) in enumerate(sorted(((int(whole[q] @ v), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:5], 1)
    }
    assert {tuple(r) for r in got} == want


def test_tagger_gradient_equals_differences():
    rng = np.random.default_rng(0)
    tagger = SequenceTagger.new(6, 3, 5)
    tagger.weights = {k: v.astype(np.float64) + 0.1 for k, v in tagger.weights.items()}
    x, y = rng.integers(0, 6, (7, 4)), rng.integers(0, 3, (7, 4))
    _, gradients = tagger.gradients(x, y)
    for name, weight in tagger.weights.items():
        at = np.unravel_index(np.abs(gradients[name]).argmax(), weight.shape)
        before, losses = weight[at], []
        for step in (1e-3, -1e-3):
            weight[at] = before + step
            losses.append(tagger.gradients(x, y)[0])
        weight[at] = before
        assert gradients[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=1e-2)


def test_personal_data_patterns_and_reconciling():
    # Made-up addresses and numbers; the card number is a public test number.
    text = "é a.b@mail.example.com, 10.0.0.255 and 10.0.0.256; 4111 1111 1111 1111 or +1 (625) 555-7196"
    plain = personal_data.plain_spans(text)
    assert [(text[a:b], personal_data.KINDS[k]) for a, b, k in plain] == [
        ("a.b@mail.example.com", "email"), ("10.0.0.255", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (625) 555-7196", "phone"),
    ]
    assert personal_data.written(plain[:1]) == "email:2:22"
    assert personal_data.plain_spans("a" * 200_000 + "@") == []
    assert personal_data.reconcile([(5.0, (0, 10, 1)), (3.0, (0, 4, 0)), (4.0, (4, 10, 0))]) == [(0, 4, 0), (4, 10, 0)]
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")


@pytest.fixture(scope="module")
def tagger():
    """Learnt from made-up addresses and numbers."""
    draw, texts = random.Random(10), []
    for _ in range(1500):
        name, host = (draw.choice("._").join(draw.sample(WORDS, draw.randint(1, 3))) for _ in range(2))
        value = draw.choice([f"{name}@{host.replace('_', '-')}.com", ".".join(str(draw.randrange(256)) for _ in range(4)), f"+1 {draw.randrange(10**9, 10**10)}"])
        texts.append(f"{prose(draw, 12)} {value} {prose(draw, 12)}")
    found = SequenceTagger.new(personal_data._SYMBOLS, 1 + 2 * len(personal_data.KINDS))
    found.fit(*personal_data.training_windows(texts))
    return found


def test_bracketed_at_is_found_without_digits(tagger):
    draw = random.Random(11)
    # Made-up addresses.
    for address in ("kaban.lodor[at]example.com", "mifil.tigum[at]nehex.com"):
        texts = [f"{prose(draw, n)} {address} {prose(draw, 30)}" for n in range(1, 30)]
        found = [[t[a:b] for a, b, _ in spans] for t, (_, spans) in zip(texts, personal_data.find_spans(texts, tagger))]
        assert found == [[address]] * len(texts)


def test_long_addresses_are_found_at_any_place(tagger):
    draw = random.Random(13)
    # Made-up addresses of 45 to 150 characters.
    for parts in (3, 6, 12):
        address = f"{'.'.join(WORDS[:parts])}[at]{'.'.join(WORDS[20 : 20 + parts])}.example.com"
        texts = [f"{'ka ' * 30}{'x' * n} {address} {prose(draw, 30)}" for n in range(32)]
        found = [[t[a:b] for a, b, _ in spans] for t, (_, spans) in zip(texts, personal_data.find_spans(texts, tagger))]
        assert len(address) >= 45 and found == [[address]] * len(texts)


PAGE = """<html lang="en"><head><title>T</title><script>var a="</p>";</script></head><body><header><a href="/">Home</a></header>
<nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav><article><h1>Title &amp; more</h1><p><b>First   part<br>of the text, which goes on.</b>
<p>Short.<p>The last paragraph has a <a href="/c">link</a> in it.<div class="comments"><p>Great post, thank you very much!</div></article>
<aside>Read this too</aside><form><label>Name</label></form><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_boilerplate_out(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, "")] + [(i, PAGE) for i in range(4, 30)], "page_id bigint, html string")
    texts = {r.page_id: r.text for r in pages.select("page_id", html_text.main_text(pages).alias("text")).collect()}
    assert texts[1] == "Title & more\n\nFirst part of the text, which goes on.\n\nShort.\n\nThe last paragraph has a link in it."
    assert texts[2] == texts[3] == ""


def test_minimum_cut_equals_brute_force():
    draw = random.Random(9)
    for _ in range(60):
        n = draw.randint(1, 7)
        gain = [draw.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, draw.uniform(0, 1.5)) for a, b in itertools.combinations(range(n), 2) if draw.random() < 0.6]
        cost = lambda s: sum(max(g, 0) for g, x in zip(gain, s) if not x) + sum(max(-g, 0) for g, x in zip(gain, s) if x) + sum(c for a, b, c in edges if s[a] != s[b])
        best = min(cost(s) for s in itertools.product((True, False), repeat=n))
        assert cost(html_text.minimum_cut(gain, edges)) == pytest.approx(best)


STORY = ["A first paragraph of the story, long enough to count.", "The second paragraph follows it, and ends here."]
OFFER = "Buy the new thing now, it is long enough to look like text, really. " * 9


@pytest.mark.parametrize(
    "page",
    [
        "<article>{a}<aside>{x}</aside>{b}</article>",
        "<article>{a}<div class='cookie-notice'>{x}</div>{b}<section id=comments>{x}{x}</section></article>",
        "<div><div class=advert>{x}</div>{a}<div class=advert>{x}</div>{b}<div class=advert>{x}</div></div>",
        "<body class='page has-header'><main class='with-sidebar'>{a}{b}</main><div class='sidebar left'>{x}</div></body>",
        "<form action='/'>{a}{b}</form>",
        "<form><article>{a}{b}</article><p>Your name</p></form>",
        "<div>{a}{b}</div><form><p>{x}</p></form>",
    ],
)
def test_parts_beside_the_main_text_are_left_out(spark, page):
    html = page.format(x=f"<p>{OFFER}</p>", a=f"<p>{STORY[0]}</p>", b=f"<p>{STORY[1]}</p>")
    marked = f"<nav><a>Home</a></nav><article><p>{STORY[0]}</p><p>{STORY[1]}</p></article><footer>{OFFER}</footer>"
    pages = spark.createDataFrame([(1, html), (2, marked)], "page_id bigint, html string")
    assert {r[0] for r in pages.select(html_text.main_text(pages)).collect()} == {"\n\n".join(STORY)}


@pytest.mark.parametrize("broken", ["<a ", '<a "', "<!", "<script ", f"<p>{STORY[0]}</p><li><a>x</a></li>"])
def test_broken_pages_take_time_in_proportion(broken):
    start = time.process_time()
    html_text.main_blocks(broken * (1_000_000 // len(broken)), html_text.fit_costs([]))
    assert time.process_time() - start < 10


def test_rare_languages_are_learnt(spark):
    rows = [(i, "kaban lodor mifil " * 3, "aa") for i in range(3000)] + [(3000 + i, "rahex sojot tigum " * 3, "bb") for i in range(3)]
    model = language_id.fit_text_model(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), sample_documents=20)
    assert model.languages == ["aa", "bb"] and np.argmax(model.evidence("sojot rahex")) == 1


def test_language_evidence_is_fused(spark):
    words = {"aa": "kaban lodor mifil", "bb": "rahex sojot tigum"}
    docs = spark.createDataFrame([(i, f"{words[x]} " * 5, x) for i, x in enumerate(["aa", "bb"] * 10)] + [(99, None, None)], "doc_id bigint, text string, lang string")
    page = lambda text, declared="": f"<html{f' lang={declared}' if declared else ''}><p>{text}</p></html>"
    rows = [(i, "http://a.example.org/x", page(words["aa"] * 9, "aa")) for i in range(20)] + [(i, "http://b.example.net/x", page(words["bb"] * 9, "bb")) for i in range(20, 40)]
    rows += [(50, "http://a.example.org/y", None), (51, "http://b.example.net/y", page("")), (52, None, page(words["bb"] * 9, "aa"))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r for r in language_id.page_languages(pages, docs).collect()}
    assert len(got) == 43 and all(got[i].lang == ("aa" if i < 20 else "bb") for i in range(40))
    assert (got[50].lang, got[51].lang, got[52].lang) == ("aa", "bb", "bb") and got[50].text_lang is None
    assert {r.lang for r in language_id.page_languages(pages, docs.where("false")).collect()} == {None}
