"""Duplicate finders against plain versions that compare everything with everything."""

import random
import re
from collections import Counter
from itertools import combinations

import corpus_pipeline
from proplake.llm import decontamination, line_runs, ngram_join, passage_dedup


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_groups_equal_those_of_all_pairs(make_docs, corpus):
    sets = {i: shingles(t) for i, t in corpus}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    docs = make_docs([*corpus, corpus[3]])  # one row twice
    for frequent in (100_000, 5):
        rows = ngram_join.similar_documents(docs, frequent=frequent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets} and len(rows) == len(sets)
        members = Counter(group.values())
        for r in rows:
            assert (r.linked_to is None) == (members[r.component_id] == 1)
            own, other = sets[r.doc_id], sets.get(r.linked_to, set())
            assert not other or 100 * len(own & other) >= 75 * len(own | other)


def test_relatives_that_do_not_link_make_no_pairs(make_docs, monkeypatch):
    """A family of edited copies, each of which shares about half of its n-grams with each other one."""
    draw = random.Random(12)
    words = [f"w{i}" for i in range(100)]
    edited = {i: draw.sample(range(10, 90, 6), 4) for i in range(60)}
    texts = [(i, " ".join(f"new{i}" if k in places else w for k, w in enumerate(words))) for i, places in edited.items()]
    compared = []
    linked = ngram_join._linked
    monkeypatch.setattr(ngram_join, "_linked", lambda docs, pairs, *rest: compared.append(pairs.count()) or linked(docs, pairs, *rest))
    rows = ngram_join.similar_documents(make_docs(texts), frequent=1).collect()
    assert all(r.component_id == r.doc_id for r in rows) and len(rows) == 60
    assert compared[0] <= 60 and compared[1] <= 10


def test_no_documents(make_docs):
    assert ngram_join.similar_documents(make_docs([])).count() == 0


def test_items_inside_documents(make_docs, spark):
    words = [f"w{i}" for i in range(400)]
    item = " ".join(words[100:130])
    cut = " ".join(words[100:124])  # 20 of 26 runs
    short = " ".join(words[100:122])  # 18 of 26 runs
    docs = make_docs([(1, " ".join(words)), (2, "start " + cut.upper()), (3, "start " + short), (4, None), (5, ""), (1, " ".join(words)), (6, "a b")])
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, ""), (10, "a b")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_shared for r in decontamination.contained_items(docs, items).collect()}
    assert found == {(1, 7): 26, (2, 7): 20, (6, 10): 1}
    assert decontamination.contained_items(make_docs([]), items).count() == 0
    assert decontamination.contained_items(docs, items.limit(0)).count() == 0


def test_later_repeats_of_passages_go(make_docs):
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdefgé", k=draw.randint(2, 7)))
    write = lambda n: "".join(word() + draw.choice("     \n") for _ in range(n))
    passages = [write(n) for n in (50, 60, 90, 400)] + ["the " * 200]
    texts = {i: "".join(x for _ in range(draw.randint(1, 3)) for x in (write(draw.randint(1, 70)), draw.choice(passages).replace(" ", draw.choice([" ", "  "])))) for i in range(60)}
    texts |= {100: None, 101: "", 102: write(500), 103: " ".join(texts[102 - 50].split()[:20]), 104: re.sub("[a-z]", lambda m: m[0].upper(), texts[7]), 105: "one", 106: "one"}
    texts[107] = texts[102]
    found = {r.doc_id: r for r in passage_dedup.without_repeats(make_docs([*texts.items(), (102, texts[102])])).collect()}
    assert found[100].text is None and found[101].text == "" and found[104].text.strip() == found[107].text.strip() == ""

    earlier, threes = set(), set()
    for i, text in sorted(texts.items()):
        spans = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text or "")]
        words = [text[a:b].lower() for a, b in spans]
        removed = found[i].removed or []
        gone = [any(r.start <= a and b <= r.end for r in removed) for a, b in spans]
        assert "".join((found[i].text or "").split()) == "".join(text[a:b] for (a, b), out in zip(spans, gone) if not out)
        for k in range(len(words)):
            own = tuple(words[k : k + 3])
            assert not all(gone[k : k + 3]) or len(own) < 3 or own in threes  # what goes was there before
            threes.add(own)
        for k in range(len(words) - 49):
            if tuple(words[k : k + 50]) in earlier:  # every passage of 50 words goes, but for the phrases cut at its ends
                assert sum(gone[k : k + 50]) >= 50 - 2 * (passage_dedup.LONGEST - 1)
        earlier |= {tuple(words[k : k + 50]) for k in range(len(words) - 49)}
    assert not found[102].removed and not found[103].removed and not found[106].removed
    assert passage_dedup.without_repeats(make_docs([])).count() == 0


def test_later_runs_of_lines_go(make_docs):
    docs = make_docs(
        [(1, "a\nb\nc\nd"), (2, "x\na\n\nb\nc\ny"), (3, "b\nx\nb"), (4, None), (5, ""), (6, "a\nb\nc\nd"), (7, "p\nq\np\nq\np\nq")]
    ).withColumnRenamed("component_id", "line")
    found = {r.doc_id: (r.text, r.n_removed) for r in line_runs.without_repeated_runs(docs).collect()}
    assert found[1] == ("a\nb\nc\nd", 0) and found[6] == ("", 4)
    assert found[2] == ("x\n\ny", 3)
    assert found[3] == ("b\nx\nb", 0) and found[4] == (None, 0) and found[5] == ("", 0)
    assert found[7][0] == "p\nq"


def test_long_lines_and_pairs_of_lines_go(make_docs):
    line = "one two three four five six seven eight nine ten"
    texts = [(1, f"a\n{line}\nb"), (2, f"c\n{line}\nd"), (3, line), (4, line[:-4]), (5, line[:-4])]
    pairs = [(10 + i, f"{x}{i}\np{i // 2}\nq{i // 2}\n{x}{i}") for i, x in enumerate("uv" * 20)]
    found = {r.doc_id: r.text for r in line_runs.without_repeated_runs(make_docs([*texts, *pairs])).collect()}
    assert [found[i] for i in range(1, 6)] == [texts[0][1], "c\nd", "", line[:-4], line[:-4]]
    assert all(found[i] == (text if i % 2 == 0 else f"v{i - 10}\nv{i - 10}") for i, text in pairs)


def test_long_runs_are_always_found(make_docs, corpus):
    """Every removed line is in an earlier run of two; of longer runs only the edges may stay."""
    import random

    draw = random.Random(3)
    texts = {i: [draw.choice("abcdefghij") for _ in range(draw.randint(0, 9))] for i in range(60)}
    found = {r.doc_id: r for r in line_runs.without_repeated_runs(make_docs([(i, "\n".join(t)) for i, t in texts.items()])).collect()}
    runs = lambda lines, k: [tuple(lines[i : i + k]) for i in range(len(lines) - k + 1)]
    seen2, seen3 = set(), set()
    for i, lines in texts.items():
        own2, own3 = runs(lines, 2), runs(lines, 3)
        fresh2 = [r in seen2 or r in own2[:k] for k, r in enumerate(own2)]
        covered = {k + j for k, old in enumerate(fresh2) if old for j in (0, 1)}
        assert found[i].n_removed <= len(covered)
        if any(r in seen3 for r in own3):
            assert found[i].n_removed >= 2
        seen2.update(own2)
        seen3.update(own3)


def test_documents_of_known_lines_go(make_docs, spark):
    # Made-up texts: 2 repeats all of 1, 3 a part of it; the other columns have names that the work itself uses.
    texts = [(1, "a b\n\nc d\ne f"), (2, "a b\nc d\n\ne f"), (3, "a b\nc d\ne f\nown line"), (4, None), (5, " \n")]
    docs = make_docs(texts).selectExpr("*", "'x' as row", "7 as n_removed", "1 as _lines")
    left = {r.doc_id: r for r in corpus_pipeline.fresh_lines(spark, docs, "").collect()}
    assert set(left) == {1, 3, 4, 5}
    assert (left[3].text, left[3].n_chars, left[3].n_removed, left[3].row) == ("own line", 8, 7, "x")
    assert left[1].text == texts[0][1] and left[4].text is None


def test_stages_keep_what_is_clean(make_docs, spark, tables, corpus):
    """Each stage on odd texts, repeated ids and nulls, with the columns that come in."""
    draw = random.Random(9)
    write = lambda n: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))
    item = spark.read.parquet(f"{tables}/benchmark.parquet").where("text is not null").first().text
    clean = {i: write(80) for i in range(1, 6)}
    docs = make_docs([*clean.items(), (10, None), (11, "12 ?!"), (12, clean[1]), (13, clean[2] + " more"), (14, f"{write(50)} {item} {write(50)}")])
    kept_by = lambda stage: stage(spark, docs, tables)
    assert {name for name, _ in corpus_pipeline.STAGES} == {"language", "lines", "similar documents", "benchmark", "tokens"}
    gone = {"language": {10, 11}, "lines": {12}, "similar documents": {12, 13}, "benchmark": {14}, "tokens": set()}
    for name, stage in corpus_pipeline.STAGES:
        left = kept_by(stage)
        ids = {r.doc_id for r in left.select("doc_id").collect()}
        assert ids == {1, 2, 3, 4, 5, 10, 11, 12, 13, 14} - gone[name], name
        assert name == "tokens" or left.columns == docs.columns
        assert stage(spark, docs.limit(0), tables).count() == 0
