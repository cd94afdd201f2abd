"""Models of text: exact counts and encodings, sums to one, and accuracy on texts not learned from."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from proplake.llm import bpe, katz, language, line_runs, quality_rules, quotations


def test_encoding_equals_the_library_and_decodes(make_docs, corpus):
    draw = random.Random(5)
    mixed = ["".join(chr(draw.choice([draw.randrange(1, 0x250), draw.randrange(0x20, 0x7F), 32, draw.randrange(0x300, 0x3000)])) for _ in range(30)) for _ in range(300)]
    texts = [*corpus, *enumerate([*mixed, "It's <|endoftext|>DON'T", "<|startoftext|", "İ ΑΣ ﬁ"], 1000)]
    definition = bpe.definition_file(os.environ["TOKENIZER_DIR"])
    library = Tokenizer.from_str(definition)
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(make_docs(texts), definition), definition).collect()}
    for i, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].tokens, "<u4").tolist() == ids and found[i].n_tokens == len(ids)
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_languages_of_unseen_texts(make_docs):
    draw = random.Random(2)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "er"]}
    write = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(30))
    docs = make_docs([(i, write("ab"[i % 2] * 2)) for i in range(200)]).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    samples = language.learn(docs.where("doc_id < 100"))
    found = language.predict(docs, samples).where("doc_id >= 100").collect()
    assert all(r.lang_pred == "ab"[r.doc_id % 2] * 2 and 0 < r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language.predict(make_docs([(1, None), (2, "12 ?!"), (3, "漢字"), (4, "kalo" * 3000)]), samples).collect()}
    assert odd[1] == odd[2] == "und" and odd[3] in parts and odd[4] == "aa"
    nothing = language.learn(docs.limit(0))
    assert {r.lang_pred for r in language.predict(docs, nothing).collect()} == {"und"}


def test_back_off_model_equals_plain_counting(make_docs, corpus):
    learns = F.col("doc_id") % 4 != 1
    found = {r.doc_id: r for r in katz.log_probabilities(make_docs(corpus), learns, 3, 40, shard_chars=5_000).collect()}
    texts = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in corpus}
    learnt = [i for i in texts if i % 4 != 1]
    count = Counter(w for i in learnt for w in texts[i])
    total = sum(count.values())
    before = lambda i: [None, *texts[i][:-1]]
    pairs = Counter(p for i in learnt for p in zip(before(i), texts[i]))
    follow = Counter(h for i in learnt for h in before(i))
    share = katz.kept_shares(Counter(min(n, 7) for n in pairs.values()))
    single = lambda w: (count[w] + 0.5) / (total + 0.5 * (len(count) + 1))
    used, alone = defaultdict(float), defaultdict(float)
    for (h, w), n in pairs.items():
        used[h] += n * share[min(n, 7)] / follow[h]
        alone[h] += single(w)
    p = lambda h, w: pairs[h, w] * share[min(pairs[h, w], 7)] / follow[h] if pairs[h, w] else (1 - used[h]) / (1 - alone[h]) * single(w)
    for h in follow:
        assert math.isclose(sum(p(h, w) for w in count) + p(h, "never seen"), 1)
    for i, words in texts.items():
        assert found[i].n_tokens == len(words) and found[i].n_known == sum(count[w] > 0 for w in words) and found[i].train_tokens == total
        assert math.isclose(found[i].base_score, sum(math.log10(single(w)) for w in words), rel_tol=1e-9)
        assert math.isclose(found[i].score, sum(math.log10(p(h, w)) for h, w in zip(before(i), words)), rel_tol=1e-9)
    assert katz.log_probabilities(make_docs([]), learns).count() == 0


def test_statistics_equal_plain_counting(make_docs, corpus):
    found = {r.doc_id: r for r in quality_rules.statistics(make_docs(corpus)).collect()}
    for i, text in corpus:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        n = Counter(runs)
        repeated = {k + j for k, r in enumerate(runs) if n[r] > 1 for j in range(5)}
        own = found[i]
        assert (own.n_words, own.word_chars, own.n_dup_lines, own.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_trees_learn_and_keep_directions():
    draw = np.random.default_rng(1)
    x = draw.random((4000, 2))
    y = ((x[:, 0] > 0.5) ^ (draw.random(4000) < 0.1)).astype(float)
    trees = quality_rules.train(x[:3000], y[:3000], [1, -1])
    assert ((trees.scores(x[3000:]) > 0) == y[3000:]).mean() > 0.85
    line = np.linspace(0, 1, 200)
    for other in (0.1, 0.9):
        assert (np.diff(trees.scores(np.stack([line, np.full(200, other)], 1))) >= -1e-9).all()
        assert (np.diff(trees.scores(np.stack([np.full(200, other), line], 1))) <= 1e-9).all()


def test_conversations_follow_from_quotations(spark):
    # Made-up messages.
    said = {1: "Who comes?", 2: "> who  comes?\nI do.", 3: "> > Who comes?\n> I do.\nMe too.", 4: "> Who comes?\nNot me.", 5: "> never said\nEh?", 6: None, 7: ""}
    for span in (1_000_000, 2):
        found = quotations.conversations(spark.createDataFrame([*said.items(), (1, "Who comes?")], "message_id long, text string"), span)
        rows = {r.message_id: (r.conversation_id, r.position, r.reply_to, r.level, r.text) for r in found.collect()}
        assert rows == {
            1: (1, 0, None, 0, "Who comes?"), 2: (1, 1, 1, 1, "I do."), 3: (1, 2, 2, 2, "Me too."), 4: (1, 3, 1, 1, "Not me."),
            5: (5, 0, None, 0, "Eh?"), 6: (6, 0, None, 0, None), 7: (7, 0, None, 0, ""),
        }


def test_columns_by_the_names_of_new_ones_are_replaced(make_docs):
    docs = make_docs([(1, "a\nb"), (2, "a\nb")]).withColumnsRenamed({"n": "n_removed", "n_chars": "n_left"})
    found = line_runs.without_repeated_runs(docs)
    assert len(set(found.columns)) == len(found.columns) and {r.doc_id: r.n_removed for r in found.collect()} == {1: 0, 2: 2}
