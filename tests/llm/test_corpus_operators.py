"""Corpus operators against brute force, exact round trips and held-out rows, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from seizureflow.llm import (decontamination, graph, jaccard, neighbours, pages, resampling, secrets, sentencepieces, substrings,
                             toxicity, urls)

SCHEMA = "doc_id long, text string, score string"  # a further column whose name operators use themselves


def words(random_, n, vocabulary=400):
    return " ".join(f"w{random_.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    base = [words(r, r.randrange(3, 250)) for _ in range(40)]
    edited = [re.sub(r"w\d+", "CHANGED", t, count=k) for k, t in enumerate(base[:25])]
    return [None, "", "   ", "One two", "ONE\ttwo", *base, *edited, base[0], base[0], base[1] + " " + base[2], "é" * 900, "x " * 700]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], SCHEMA)


def test_similar_documents_are_those_of_all_pairs(docs, texts):
    def grams(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(own[i:i + 4]) for i in range(max(1, len(own) - 3))} if own else set()

    sets, part = [grams(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_documents(docs, 4, 85).collect()}
    assert found == {i: (len(s), p) for i, (s, p) in enumerate(zip(sets, part))}


def test_very_long_copies_are_similar(spark):
    r = random.Random(9)
    long = words(r, 90_000, 10**9)
    rows = [(1, long, "x"), (2, long + " and more", "x"), (3, words(r, 90_000, 10**9), "x")]
    found = {x.doc_id: x.component_id for x in jaccard.link_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: 1, 2: 1, 3: 3}


def test_repeated_strings_are_those_found_at_every_place(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for b in data:
        for i in range(len(b) - 399):
            seen[b[i:i + 400]] = seen.get(b[i:i + 400], 0) + 1
    expected = {}
    for k, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            if seen[b[i:i + 400]] > 1:
                gone[i:i + 400] = True
        left = bytes(np.frombuffer(b, np.uint8)[~gone])
        expected[k] = (len(b), int(gone.sum()), len(re.findall(b"\x01+", gone.tobytes())), hashlib.sha256(left).hexdigest())
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in substrings.remove_repeats(docs).collect()}
    assert found == expected


def test_sentencepiece_round_trip_and_parity(docs, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    original = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = sentencepieces.encode_documents(docs, path)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert all(rows[i].token_ids == original.encode(t or "") and rows[i].lossless and rows[i].agrees is not False for i, t in enumerate(texts))
    assert {r.doc_id: r.text for r in sentencepieces.decode_documents(encoded, path).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_every_encoding_is_compared(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert {r.agrees for r in sentencepieces.encode_documents(docs, path).collect()} == {True}

    class Other(sentencepiece.SentencePieceProcessor):
        """Made up for the test: reads one word as another."""

        def encode(self, text):
            return super().encode(text.replace("elephant", "rhino"))

    with open(path, "rb") as file:
        encoder = sentencepieces.build_encoder(file.read())
    texts, broken = [*["one word"] * 60, "one elephant ", "  word", ""], set()
    same = sentencepieces.encode_texts(encoder, Other(model_file=path), texts, {}, broken)[1]
    assert broken == {" elephant"} and same == [*[True] * 60, False, True, True]


def test_toxicity_on_held_out_rows(spark):
    r = random.Random(1)
    rows = [(i, words(r, 80) + (" vile" * 2 + " " + words(r, 5) + " wretchedly" if i % 5 == 0 else ""), "x") for i in range(600)]  # made-up insults
    frame = spark.createDataFrame([*rows, (600, None, "x"), (601, "", "x")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    model = toxicity.fit(frame, labels)
    scores = {x.doc_id: x for x in toxicity.score_texts(frame, model).collect()}
    assert len(scores) == 602 and scores[600].score == scores[601].score == 0
    held = range(400, 600)
    assert np.mean([(scores[i].score >= 0.7) == (i % 5 == 0) for i in held]) > 0.97
    assert any(p.end_token >= 80 for p in scores[500].passages)
    nothing = toxicity.score_texts(frame, toxicity.fit(frame, labels.limit(0)))
    assert {x.score for x in nothing.collect()} == {0.0}


def test_every_toxic_passage_of_a_long_text_is_found(spark):
    r = random.Random(12)
    insults = " vile wretchedly foul rotten"  # made-up insults
    rows = [(i, words(r, 80) + (insults + " " + words(r, 5) if i % 5 == 0 else ""), "x") for i in range(600)]
    long = words(r, 300) + insults + " " + words(r, 300) + insults + " " + words(r, 300)
    single = " ".join(words(r, 80) + " " + insult for insult in insults.split()) + " " + words(r, 80)
    frame = spark.createDataFrame([*rows, (600, long, "x"), (601, single + insults, "x")], SCHEMA)
    model = toxicity.fit(frame, spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int"))
    found = {x.doc_id: x.passages for x in toxicity.score_texts(frame.where("doc_id >= 600"), model).collect()}
    assert all(any(p.first_token <= start and start + 4 <= p.end_token for p in found[600]) for start in (300, 604))
    assert any(p.end_token == 408 for p in found[601])


def test_earlier_occurrences_are_counted_within_a_passage():
    r = random.Random(13)
    doc = np.sort([r.randrange(3) for _ in range(900)])
    word = np.array([r.randrange(9) for _ in range(900)], np.uint64)
    expected = [sum(word[j] == word[i] and doc[j] == doc[i] for j in range(max(0, i - toxicity.PASSAGE), i)) for i in range(900)]
    assert toxicity.earlier_occurrences(np.arange(900), word, doc).tolist() == expected


def test_maximal_segments_match_their_definition():
    def brute(scores):
        if not scores:
            return []
        best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)))
        if best[0] <= 0:
            return []
        a, b = best[2:]
        return [*brute(scores[:a]), (a, b, best[0]), *[(x + b, y + b, s) for x, y, s in brute(scores[b:])]]

    r = random.Random(2)
    for _ in range(300):
        scores = [r.choice([-7, -5, -3, -2, 1, 2, 4, 6]) + r.random() / 100 for _ in range(r.randrange(12))]
        assert [(a, b, pytest.approx(s)) for a, b, s in sorted(toxicity.segments(np.array(scores)))] == brute(scores)


def test_benchmark_leaks(spark):
    r = random.Random(3)
    items = [(i, " ".join(words(r, 15, 9000) for _ in range(2)).replace(" ", " ", 1) + ". " + words(r, 8, 9000) + ".") for i in range(40)]
    rows = [(i, words(r, 300, 9000) + (" " + items[i][1].upper() + " " if i < 20 else " ") + words(r, 100, 9000), "x") for i in range(60)]
    rows += [(60, None, "x"), (61, "", "x"), (62, items[5][1].split(".")[1], "x")]  # only the answer: no leak
    found = decontamination.find_leaks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([*items, (40, None)], "item_id long, text string"))
    assert sorted((x.doc_id, x.item_id) for x in found.collect()) == [(i, i) for i in range(20)]
    assert decontamination.find_leaks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], "item_id long, text string")).count() == 0
    one, many = ({(x.doc_id, x.item_id): x.score for x in decontamination.find_leaks(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), size).collect()} for size in (100, 7))
    assert one.keys() == many.keys() and all(many[pair] == pytest.approx(score) for pair, score in one.items())


def test_secrets_are_found_and_redacted(spark):
    r = random.Random(4)
    key = lambda n: "".join(r.choice("0123456789abcdef") for _ in range(n))
    made_up = [key(32) for _ in range(60)]  # made-up credentials
    rows = [(i, f"some words token = \"{k}\" more", "x") for i, k in enumerate(made_up)]
    rows += [(100 + i, f"see commit {key(40)} and order {r.randrange(10**15, 10**16)}", "x") for i in range(60)]
    frame = spark.createDataFrame([*rows, (200, None, "x"), (201, "", "x")], SCHEMA)
    found = secrets.scan_secrets(frame)
    assert {(x.doc_id, x.value) for x in found.collect()} == set(enumerate(made_up))
    clean = {x.doc_id: x.text for x in secrets.redact(frame, found).collect()}
    assert clean[3] == 'some words token = "<secret>" more' and clean[100] == rows[60][1] and clean[200] is None and len(clean) == 122
    assert secrets.scan_secrets(frame.where("doc_id >= 200")).count() == 0


def test_rare_secrets_are_found_among_many_harmless_values(spark):
    r = random.Random(8)
    key = lambda n: "".join(r.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f"see commit {key(40)} and order {r.randrange(10**15, 10**16)}", "x") for i in range(3000)]
    rows += [(5000 + i, f'some words token = "{key(32)}" more', "x") for i in range(3)]  # made-up credentials
    rows += [(6000, "see AKIA" + "Q7" * 8 + " there", "x")]  # a made-up key in an issuer's format
    frame = spark.createDataFrame(rows, SCHEMA)
    assert {x.doc_id for x in secrets.scan_secrets(frame, max_labelled=100).collect()} == {5000, 5001, 5002, 6000}
    harmless = spark.createDataFrame([("0" * 12, "order ", 0.0)], "value string, before string, label double")
    assert {x.doc_id for x in secrets.scan_secrets(frame, harmless).collect()} == {5000, 5001, 5002, 6000}


def test_every_place_of_a_secret_is_judged(spark):
    r = random.Random(10)
    key = lambda n: "".join(r.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f'see commit {key(40)} é😀 token = "{key(40)}" more', "x") for i in range(50)]  # made-up credentials
    late = key(40)
    text = f'see commit {late} then token = "{late}" and é😀 again token = "{late}"'
    frame = spark.createDataFrame([*rows, (100, text, "x")], SCHEMA)
    found = secrets.scan_secrets(frame)
    places = [m.start() for m in re.finditer(late, text)]
    assert sorted(x.start for x in found.where("doc_id = 100").collect()) == places[1:]
    assert late not in secrets.redact(frame, found).where("doc_id = 100").first().text


def test_very_many_candidates_in_one_text(spark):
    r = random.Random(14)
    values = ["".join(r.choice("0123456789abcdef") for _ in range(16)) + "1" for _ in range(100_000)]  # made-up ids
    text = " é ".join(values)
    found = secrets.find_candidates(spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "none", "x")], SCHEMA)).orderBy("start").collect()
    assert [(x.value, x.start) for x in found] == [(value, 20 * i) for i, value in enumerate(values)]
    assert all(x.before == text[max(0, x.start - secrets.CONTEXT):x.start] for x in found[::97])


def test_assigned_values_and_private_keys_are_secrets(spark):
    r = random.Random(11)
    body = "\n".join("".join(r.choice("ABCDEFabcdef0123456789+/") for _ in range(64)) for _ in range(5))
    block = f"-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n\n{body}\n-----END RSA PRIVATE KEY-----"
    made_up = {  # made-up credentials
        1: ('password = "S3cr3t!pass" and so on', "S3cr3t!pass"), 2: ("DB_PASSWORD=let$me\\Ein, then", "let$me\\Ein"), 3: ("{'api-key': 'correct horse battery'}", "correct horse battery"),
        4: (f"the key:\n{block}\nends", block), 5: ("pwd: hunter, the hunter", "hunter"), 6: ('{"userToken": "a\\"b!c"}', 'a\\"b!c'),
        7: ('"{\\"password\\": \\"open, sesame\\"}"', "open, sesame")}
    harmless = ["author: Jane Doe", "compass: north", "password = None", "token = read_token(user)", 'secret = ""', "the token is here", "-----BEGIN PRIVATE KEY----- starts a key"]
    rows = [(i, text, "x") for i, (text, _) in made_up.items()] + [(100 + i, text, "x") for i, text in enumerate(harmless)]
    rows += [(200 + i, f"see commit {r.randrange(10**15, 10**16)}", "x") for i in range(50)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = secrets.scan_secrets(frame)
    assert {x.doc_id: x.value for x in found.collect()} == {i: value for i, (_, value) in made_up.items()}
    clean = {x.doc_id: x.text for x in secrets.redact(frame, found).collect()}
    assert clean == {i: text.replace(made_up[i][1], "<secret>", 1) if i in made_up else text for i, text, _ in rows}


def test_nearest_neighbours(spark):
    r = np.random.default_rng(0)
    vectors = r.normal(size=(1500, 24))
    vectors[100:110] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = {}
    for x in neighbours.nearest(frame, frame.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(x.query_id, []).append(x.vec_id)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {q: [i for i in np.lexsort((np.arange(1500), -(units @ units[q]).round(12))) if i != q][:5] for q in range(0, 1500, 50)}
    assert found[0] == [100, 101, 102, 103, 104]
    assert sum(len(set(found[q]) & set(expected[q])) for q in expected) >= 0.9 * 5 * len(expected)
    assert neighbours.nearest(frame.where("vec_id >= 2000 and vec_id < 2004"), frame).count() == 0
    assert {(x.query_id, x.vec_id) for x in neighbours.nearest(frame.where("vec_id < 3"), frame.where("vec_id = 0")).collect()} == {(0, 1), (0, 2)}


def test_url_rules_and_spread(spark):
    rules = [("good.org/", urls.ALLOW), ("bad.org/", urls.BLOCK), ("bad.org/ok/", urls.ALLOW)]
    link = lambda host: f'<a class="x" href="https://{host}/page">'
    rows = [(1, "https://WWW.good.org/a?b", link("Friend.net")), (2, "http://bad.org/x", None), (3, "http://bad.org/ok/x#y", ""),
            (4, "http://farm.net/", link("bad.org") * 3), (5, "http://friend.net", ""), (6, None, None), (7, "no host", ""), (8, "http://notbad.org/", ""),
            (9, "http://bad.org/z", "")]
    found = {x.page_id: (x.host, x.path, x.rule, x.verdict) for x in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert found == {1: ("www.good.org", "/a", "good.org/", "allow"), 2: ("bad.org", "/x", "bad.org/", "block"), 3: ("bad.org", "/ok/x", "bad.org/ok/", "allow"),
                     4: ("farm.net", "/", None, "block"), 5: ("friend.net", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
                     8: ("notbad.org", "/", None, "allow"), 9: ("bad.org", "/z", "bad.org/", "block")}


def test_distrust_reaches_the_end_of_a_chain(spark):
    rows = [(i, f"http://h{i}.net/", f'<a href="http://h{i - 1}.net/">') for i in range(1, 17)] + [(0, "http://h0.net/", None), (99, "http://other.net/", "")]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), [("h0.net/", urls.BLOCK)])
    assert {x.page_id for x in found.where("verdict = 'block'").collect()} == set(range(17))


def test_page_texts(spark):
    page = lambda own: f"<div>Read our terms</div><nav><a>Menu</a></nav><p>{own}<p>Next &amp;\n last<br>one</p><div>Made by us</div><script>'<p>'</script>"
    rows = [(1, "http://a.b/1", page("First")), (2, "http://a.b/2", page("Second").replace("Next", "Other")),
            (3, "http://c.d/", "<article><h1>T</h1><aside>x</aside><p class='comment'>no</p><p>Yes</p></article><footer>f</footer>"), (4, None, None), (5, "x", "")]
    found = {x.page_id: (x.text, x.n_chars) for x in pages.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: ("First\nNext & last one", 21), 2: ("Second\nOther & last one", 23), 3: ("T\nYes", 5), 4: ("", 0), 5: ("", 0)}


def test_site_lines_inside_main_are_removed(spark):
    page = lambda own: f"<div>Our terms</div><main><p>Tell your friends</p><p>{own}</p><p>Prices may change</p></main>"
    story = "A long story that two pages tell in the very same words, but for the last line"
    rows = [(1, "http://a.b/1", page("The first page has this text, and no other page has it")), (2, "http://a.b/2", page("The second page has another text, which is its own")),
            (3, "http://c.d/1", f"<main><p>{story}</p><p>One</p></main>"), (4, "http://c.d/2", f"<main><p>{story}</p><p>Two</p></main>")]
    found = {x.page_id: x.text for x in pages.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "The first page has this text, and no other page has it", 2: "The second page has another text, which is its own",
                     3: f"{story}\nOne", 4: f"{story}\nTwo"}


def test_paragraphs_of_two_articles_stay(spark):
    page = lambda i, more: f"<main><div class='article-header'><h1>Title {i}</h1></div><p>Share this page</p><p>Text number {i}, which is long and stands on this page alone</p>{more}</main>"
    rows = [(i, f"http://a.b/{i}", page(i, "<p>A paragraph that two articles have</p>" if i in (2, 3) else "")) for i in range(8)]
    found = {x.page_id: x.text for x in pages.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    own = lambda i: f"Title {i}\nText number {i}, which is long and stands on this page alone"
    assert found == {i: own(i) + "\nA paragraph that two articles have" * (i in (2, 3)) for i in range(8)}


def test_resampling_prefers_the_target(spark):
    r = random.Random(6)
    rows = [(i, words(r, 60) if i % 2 else " ".join(f"junk{r.randrange(90)}" for _ in range(60)), "x") for i in range(400)] + [(400, None, "x"), (401, "", "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    kept = [x.doc_id for x in resampling.resample(frame, frame.where("doc_id % 2 = 1 and doc_id < 200").select("doc_id"), 0.4).collect()]
    assert len(kept) == len(set(kept)) == 161 and np.mean([i % 2 for i in kept]) > 0.95
    numbers = spark.range(5000).selectExpr("id", "cast(id % 7 as double) as v")
    assert sorted(x.id for x in resampling.largest(numbers, 800, "v", "id").collect()) == sorted(sorted(range(5000), key=lambda i: (-(i % 7), i))[:800])


@pytest.mark.parametrize("bits", [graph.MAP_BITS, 64])
def test_texts_named_by_ids_need_no_join_unless_places_are_shared(spark, monkeypatch, bits):
    monkeypatch.setattr(graph, "MAP_BITS", bits)
    rows = [(i // 2, f"text {i}") for i in range(200)] + [(None, "no id")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    ids = spark.createDataFrame([(i,) for i in [*range(0, 100, 3), 3, 5000, None]], "doc_id long")
    sure, unsure = graph.split_named(frame, ids)
    # a missing id stands on both sides
    assert (unsure.count() == 1) == (bits > 64)
    found = sure.union(unsure.join(ids, "doc_id", "left_semi")).collect()
    assert sorted(map(tuple, found)) == [x for x in rows if x[0] is not None and x[0] % 3 == 0]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    ids = empty.select("doc_id")
    assert jaccard.link_documents(empty).count() == substrings.remove_repeats(empty).count() == resampling.resample(empty, ids).count() == 0
    assert secrets.scan_secrets(empty).count() == 0
    assert pages.extract_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
