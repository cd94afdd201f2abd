"""Clusters, licences and differences between sources, compared with plain versions.  All rows are made up."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from proplake.llm import centroids, divergence, licenses

VECTORS = "vec_id long, embedding array<float>, cluster int, distance long"


def test_nearest_equals_a_search_of_all_centroids():
    draw = np.random.default_rng(3)
    for spread in (2, 50, 1 << 24):
        vectors, points = draw.integers(-spread, spread, (400, 5)), draw.integers(-spread, spread, (23, 5))
        points[7], points[3] = points[11], vectors[0]
        all_distances = ((vectors[:, None] - points[None]) ** 2).sum(2)
        found, distance = centroids.nearest(vectors, points)
        assert found.tolist() == all_distances.argmin(1).tolist() and distance.tolist() == all_distances.min(1).tolist()


def test_clusters_equal_plain_rounds(spark):
    draw = random.Random(1)
    rows = {i: [draw.gauss(i % 5, 0.6) for _ in range(8)] for i in range(300)}
    rows |= {i: rows[i - 300] for i in range(300, 320)}  # copies
    odd = [(900, None), (901, []), (902, [1.0] * 7), (903, [None] + [0.0] * 7), (904, [math.nan] * 8), (905, [math.inf] * 8), (None, [0.0] * 8)]
    table = spark.createDataFrame([(*r, 1, 2) for r in [*rows.items(), *odd]], VECTORS).repartition(5)
    found = {r.vec_id: r for r in centroids.clusters(table, k=6, rounds=3, size=8, scale=10).collect()}

    whole = {i: np.floor(np.float32(v).astype(float) * 10).astype(int) for i, v in rows.items()}
    centres = [whole[i] for i in sorted(rows, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:6]]
    assign = lambda: {i: min((int(((v - c) ** 2).sum()), k) for k, c in enumerate(centres)) for i, v in whole.items()}
    for _ in range(3):
        now = assign()
        members = [[whole[i] for i in now if now[i][1] == k] for k in range(6)]
        centres = [np.sum(m, axis=0) // len(m) if m else c for m, c in zip(members, centres)]
    now = assign()
    assert {i: (r.distance, r.cluster) for i, r in found.items()} == now
    for r in found.values():
        assert r.inertia == sum(d for d, _ in now.values()) and r.cluster_inertia == sum(d for d, k in now.values() if k == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()

    assert centroids.clusters(table.limit(0), size=8).count() == 0
    assert {r.distance for r in centroids.clusters(table.where("vec_id < 3"), size=8).collect()} == {0}
    with pytest.raises(Exception, match="64-bit"):
        centroids.clusters(spark.createDataFrame([(1, [1e30] * 8, 1, 2)], VECTORS), size=8)


@pytest.mark.parametrize(
    "text, labels, restriction",
    [
        ("MIT", "mit", licenses.PERMISSIVE),
        ("mit OR gpl-2.0 AND CC-BY-NC-4.0", "cc-by-nc gpl-2 mit", licenses.PERMISSIVE),
        ("(MIT OR GPL-2.0+) AND LGPL-2.1-only -->", "gpl-2 lgpl-2.1 mit", licenses.LESSER),
        ("GPL-3.0-or-later WITH GCC-exception-3.1 OR AGPL-3.0", "agpl-3 gpl-3", licenses.LESSER),
        ("Apache-2.0 is what it says", "apache-2", licenses.PERMISSIVE),
        ("LicenseRef-Own", "unknown", licenses.CLOSED),
        ("((MIT", "mit", licenses.PERMISSIVE),
        ("MIT AND (", "mit", licenses.PERMISSIVE),
        ("MIT) OR GPL-2.0", "mit", licenses.PERMISSIVE),
    ],
)
def test_license_expressions(text, labels, restriction):
    assert licenses.evaluate(text) == licenses.Terms(restriction, frozenset(labels.split()))


def test_no_license_expression():
    assert licenses.evaluate("") is licenses.evaluate("or MIT") is licenses.evaluate("((") is None


def test_notices_equal_a_search_word_by_word(make_docs, corpus):
    draw = random.Random(4)
    parts = ["under", "the", "MIT", "license", "Apache License, Version 2.0", "CC BY-NC", "cc-by-nc-sa", "cc", "by", "é", "GNU General Public License", ".\n", "x" * 300]
    texts = [*corpus, *((i, " ".join(draw.choices(parts, k=draw.choice([3, 30, 900])))) for i in range(1000, 1100))]
    found = {r.doc_id: r for r in licenses.license_notices(make_docs(texts)).collect()}
    assert len(found) == len(texts)
    for i, text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        base = sorted((k, label) for notice, label in licenses.BASE_NOTICES.items() for k in range(len(words)) if words[k : k + len(notice.split())] == notice.split())
        assert found[i].n_words == len(words) and sorted((x.word, x.label) for x in found[i].found if x.base) == base


def test_longest_notice_and_tags_count(make_docs):
    texts = ["Under the GNU General Public License, version 3.", "é // SPDX-License-Identifier: MIT OR GPL-2.0-only\nOR more", "An SPDX license identifier helps.", "CC BY-NC-ND"]
    found = {r.doc_id: [(x.word, x.label, x.restriction) for x in r.found] for r in licenses.license_notices(make_docs(enumerate(texts))).collect()}
    assert found == {
        0: [(2, "gpl-3", licenses.COPYLEFT)],
        1: [(1, "gpl-2", licenses.PERMISSIVE), (1, "mit", licenses.PERMISSIVE)],
        2: [],
        3: [(0, "cc-by-nc-nd", licenses.CLOSED), (0, "cc-by-nc", licenses.CLOSED)],
    }


def test_divergence_equals_plain_counting(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdé漢", k=3)) for _ in range(150)]
    rows = []
    for _ in range(400):
        lang, source = draw.choice(["aa", "bb", None]), draw.choice(["s1", "s2", "s3", None])
        those = words[:80] if source == "s1" else words
        rows.append((" ".join(w.upper() if draw.random() < 0.2 else w for w in draw.choices(those, [1 / (k + 1) for k in range(len(those))], k=draw.randint(0, 60))), lang, source, 1))
    rows += [(None, "aa", "s9", 1), ("1 2 ?!", "cc", "s1", 1), ("rare", "cc", "s2", 1), ("word " * 5000, "aa", "s3", 1)]
    table = spark.createDataFrame(rows, "text string, lang string, source string, n int").repartition(4)
    found = {(r.lang, r.source, r.part, r.rank): (r.item, r.value) for r in divergence.source_divergence(table).collect()}

    counts, texts_with = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), (text or "")))
        counts[lang or "", source or ""].update(terms)
        texts_with[lang or ""].update(set(terms))
    expected = {}
    for lang in texts_with:
        terms = [t for t, n in texts_with[lang].items() if n >= 10]
        own = {s: c for (of, s), c in counts.items() if of == lang}
        own[None] = sum(own.values(), Counter())
        total = {s: sum(c[t] for t in terms) for s, c in own.items()}
        p = lambda s, t: 1 + 10**9 * (own[s][t] + 2) // (total[s] + 2 * len(terms))
        f = lambda s, o, t: (p(s, t) - p(o, t)) ** 2 // (p(s, t) + p(o, t))
        for s in filter(lambda s: s is not None, own):
            pairs = [(-sum(f(s, o, t) for t in terms), o) for o in own if o not in (s, None)]
            marks = [(-f(s, None, t), t.encode()) for t in terms if own[s][t] and p(s, t) > p(None, t)]
            expected |= {(lang, s, "pair", k): (o, -v) for k, (v, o) in enumerate(sorted(pairs), 1)}
            expected |= {(lang, s, "term", k): (t.decode(), -v) for k, (v, t) in enumerate(sorted(marks)[:10], 1)}
    assert found == expected and len({k[0] for k in found}) == 4
    assert divergence.source_divergence(table.limit(0)).count() == 0
