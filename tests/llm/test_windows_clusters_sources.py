"""Token windows, integer clusters and source differences against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from seizureflow.llm import centroids, divergence, packing


def words(random_, n, vocabulary=400):
    return " ".join(f"w{random_.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_partition_is_nearly_equal():
    r = random.Random(1)
    sizes = [r.randrange(1, 500) for _ in range(700)]
    found = packing.partition(sizes, 40)
    loads = [sum(sizes[i] for i in own) for own in found]
    assert sorted(i for own in found for i in own) == list(range(700))
    assert len(found) == 40 and max(loads) - min(loads) <= 10
    assert sorted(map(sorted, packing.partition([8, 7, 6, 5, 4], 2))) in ([[0, 3], [1, 2, 4]], [[0, 1], [2, 3, 4]], [[0, 2], [1, 3, 4]])
    assert packing.partition([], 3) == [] and packing.partition([5], 3) == [[0]]


def test_packed_tokens_are_those_of_whole_texts(spark, word_tokenizer):
    from tokenizers import Tokenizer

    r = random.Random(2)
    texts = [None, "", "  \n", "\x7f a b\x7f §", "x\x1cy", "don't  STOP", "Ünï 漢字", "<|endoftext|>z", words(r, 9000), *(words(r, r.randrange(700)) for _ in range(60))]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(3, texts[3], "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")  # a further column whose name the operator uses
    found = packing.pack(docs.where("ids = 'kept'").coalesce(1), word_tokenizer, size=256, group=1 << 13).collect()
    tokenizer = Tokenizer.from_file(word_tokenizer)
    pieces = {}
    for x in sorted(found, key=lambda x: x.start):
        assert x.start == sum(map(len, pieces.setdefault(x.doc_id, [])))
        pieces[x.doc_id].append(np.frombuffer(x.ids, "<u4").tolist())
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert {i: sum(own, []) for i, own in pieces.items()} == expected
    assert all(x.doc_tokens == len(expected[x.doc_id]) for x in found)
    ends = Counter()
    for x in sorted(found, key=lambda x: (x.sequence_id, x.offset)):
        assert x.offset == ends[x.sequence_id]
        ends[x.sequence_id] += len(x.ids) // 4
    assert max(ends.values()) <= 256
    assert len(ends) <= sum(map(len, expected.values())) / 256 * 1.01 + 6
    assert packing.pack(docs, word_tokenizer).where("doc_id = 3").count() == 2
    assert packing.pack(docs.limit(0), word_tokenizer).count() == 0


def test_rests_that_fit_badly_are_cut():
    rests = [(i, 0, bytes(4 * 1100), 1100) for i in range(64)]
    windows = [sum(len(ids) // 4 for _, _, ids, _ in own) for own in packing.dealt(rests, 2048)]
    assert len(windows) == -(-64 * 1100 // 2048) and max(windows) <= 2048


def test_clusters_match_plain_integers(spark):
    r = np.random.default_rng(3)
    vectors = r.normal(size=(300, 8)).astype(np.float32)
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0] * 7), (902, [None] * 8), (903, [float("nan")] * 8), (904, [float("inf")] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    cells = {i: [int(np.floor(float(x) * 64)) for x in v] for i, v in enumerate(vectors)}
    middle = [cells[i] for i in sorted(cells, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:5]]
    near = lambda: {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middle)) for i, v in cells.items()}
    for _ in range(3):
        own = near()
        members = [[cells[i] for i in cells if own[i][1] == k] for k in range(5)]
        middle = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, middle)]
    own = near()
    inertia = Counter()
    for distance, k in own.values():
        inertia[k] += distance
    found = {x.vec_id: tuple(x)[1:] for x in centroids.cluster(frame, clusters=5, dimensions=8).collect()}
    assert found == {i: (k, d, inertia[k], sum(inertia.values()), middle[k]) for i, (d, k) in own.items()}
    few = centroids.cluster(frame.where("vec_id < 3"), dimensions=8).collect()
    assert sorted(x.distance for x in few) == [0, 0, 0]
    assert centroids.cluster(frame.where("vec_id >= 900"), dimensions=8).count() == 0


def test_source_differences_match_their_definition(spark):
    r = random.Random(4)
    rows = [("en" if i % 3 else None, f"s{r.randrange(11)}", words(r, r.randrange(60), 90) + " ÉTÉ Zoë's", i) for i in range(400)]
    rows += [("en", "silent", None, 1), ("en", None, "1 2 3", 2), ("xx", "a", "one two", 3), ("xx", "b", "", 3), ("yy", "alone", "so so so", 4), ("yy", "alone", "so so so", 4), ("yy", "alone", "so", 5)]
    rows = [(lang, source, re.sub(r"w(\d+)", lambda m: "w" + "abcdefghij"[int(m[1]) % 10] * (1 + int(m[1]) // 10), text) if text else text, n) for lang, source, text, n in rows]
    frame = spark.createDataFrame(rows, "lang string, source string, text string, docs int")  # a further column whose name the operator uses

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    seen, docs = {}, {}
    for lang, source, text, _ in rows:
        own = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        seen.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(own)
        docs.setdefault(lang or "", Counter()).update(set(own))
    expected = set()
    for lang, groups in seen.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]
        share = lambda counts: {t: 1 + 10**9 * (counts[t] + 1) // (sum(counts[k] for k in kept) + len(kept)) for t in kept}
        p, whole = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // b
        for s in groups:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-f(p[s][t], whole[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            for part, items in (("pair", pairs), ("term", sorted(terms)[:7])):
                expected |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(items), 1)}
    found = divergence.compare_sources(frame, top=7).collect()
    assert len(found) == len(expected) and {tuple(x) for x in found} == expected
    assert divergence.compare_sources(frame.limit(0)).count() == 0


def test_pair_sums_match_a_full_matrix():
    r = np.random.default_rng(5)
    for height, width, filled in ((1, 1, 0), (3, 50, 20), (21, 333, 500), (9, 2, 18), (40, 700, 60)):
        matrix = np.repeat(r.integers(1, 50, height)[:, None], width, 1)
        empty = matrix[:, 0].copy()
        cells = r.choice(height * width, filled, replace=False)
        matrix.ravel()[cells] = r.integers(1, 10**9, filled)
        found = divergence.pair_sums(cells // width, cells % width, matrix.ravel()[cells], empty, width)
        assert (found == ((matrix[:, None] - matrix[None]) ** 2 // matrix[None]).sum(2)).all()
