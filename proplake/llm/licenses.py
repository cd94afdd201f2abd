"""Find the licences that texts are under, from notices in prose and identifier tags.

One Aho-Corasick automaton looks for all notices and tags at once in a text's
words.  What follows a tag is an expression such as `MIT OR (GPL-2.0 WITH
Classpath-exception-2.0 AND BSD-3-Clause)`; a shunting-yard parser evaluates it.
"""

from __future__ import annotations

import re
from itertools import islice
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proplake.llm.words import blocks

#: How much licences restrict reuse.
FREE, PERMISSIVE, LESSER, COPYLEFT, CLOSED = 0.1, 0.25, 0.5, 0.75, 1.0

#: Notices that count as base places, and their labels.
BASE_NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Further notices.  One that lies within a longer one gives no label of its own.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license": "apache",
    "licensed under the apache license version 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "under the isc license": "isc",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: The restriction of each family of labels; a label belongs to the longest that begins it.
FAMILIES = {
    "cc0": FREE, "unlicense": FREE, "0bsd": FREE,
    "mit": PERMISSIVE, "apache": PERMISSIVE, "bsd": PERMISSIVE, "isc": PERMISSIVE, "zlib": PERMISSIVE, "cc-by": PERMISSIVE,
    "lgpl": LESSER, "mpl": LESSER, "epl": LESSER, "cddl": LESSER,
    "gpl": COPYLEFT, "agpl": COPYLEFT, "cc-by-sa": COPYLEFT, "eupl": COPYLEFT,
    "cc-by-nc": CLOSED, "cc-by-nd": CLOSED, "all-rights-reserved": CLOSED,
}
UNKNOWN = "unknown"

#: Words: runs of ASCII letters and digits and of anything beyond ASCII, A-Z folded.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_COLON = re.compile(r"[ \t]*:")
_STRENGTH = {"or": 1, "and": 2, "with": 3}


class Terms(NamedTuple):
    """What an expression asks of those who reuse a text."""

    restriction: float
    labels: frozenset[str]


def restriction(label: str) -> float | None:
    """The restriction of a label's family, None for one that has none."""
    family = max((f for f in FAMILIES if f"{label}-".startswith(f"{f}-")), key=len, default=None)
    return FAMILIES.get(family)


def terms_of(identifier: str) -> Terms:
    """The terms of a single licence identifier such as GPL-3.0-or-later, here gpl-3."""
    label = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    label = re.sub(r"-[0-9.]+$", "", label) if label.startswith("cc-") else re.sub(r"\.0$", "", label)
    known = restriction(label)
    return Terms(CLOSED, frozenset([UNKNOWN])) if known is None else Terms(known, frozenset([label]))


def _combined(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "with":  # an exception: what is copyleft may then be used like a library
        return Terms(min(left.restriction, LESSER), left.labels) if left.restriction == COPYLEFT else left
    choose = min if operator == "or" else max
    return Terms(choose(left.restriction, right.restriction), left.labels | right.labels)


def evaluate(text: str, at: int = 0) -> Terms | None:
    """The terms of the licence expression at `at`, None without one.

    `with` binds most, then `and`, then `or`.  The expression ends where no
    part of one can follow; an operator or bracket left open there is ignored.
    """
    values: list[Terms] = []
    operators: list[str] = []

    def reduce(least: int) -> None:
        while operators and operators[-1] != "(" and _STRENGTH[operators[-1]] >= least:
            right, left = values.pop(), values.pop()
            values.append(_combined(operators.pop(), left, right))

    wants_value = True
    while found := _TOKEN.match(text, at):
        token = found[1].lower()
        if wants_value and token == "(":
            operators.append(token)
        elif wants_value and token not in (")", *_STRENGTH):
            values.append(terms_of(found[1]))
            wants_value = False
        elif not wants_value and token in _STRENGTH:
            reduce(_STRENGTH[token])
            operators.append(token)
            wants_value = True
        elif not wants_value and token == ")" and "(" in operators:
            reduce(0)
            operators.pop()
        else:
            break
        at = found.end()
    while operators and sum(o != "(" for o in operators) >= len(values):  # left open
        operators.pop()
    while operators:
        reduce(0)
        del operators[-1:]
    return values[0] if values else None


def automaton() -> ahocorasick.Automaton:
    """Finds notices and tags in words that have a single space before, between and after them."""
    found = ahocorasick.Automaton()
    for base, notices in ((False, NOTICES), (True, BASE_NOTICES), (False, {TAG: None})):
        for words, label in notices.items():
            found.add_word(f" {words} ", (len(words.split()), label, base))
    found.make_automaton()
    return found


def places(text: str, notices: ahocorasick.Automaton) -> tuple[int, list[tuple[int, str, bool, float]]]:
    """The number of words, and (word, label, base, restriction) of what is found, in order."""
    words = text.encode().translate(_WORDS).split()
    joined = f" {b' '.join(words).decode()} "
    found, at, word = [], 0, -1
    for end, (length, label, base) in notices.iter(joined):
        word += joined.count(" ", at, end)
        at = end
        found.append((word - length + 1, -length, label, base))
    out, reach = [], 0
    for start, length, label, base in sorted(found, key=lambda x: x[:2]):
        end = start - length
        if label is None:
            last = next(islice(_WORD.finditer(text), end - 1, None))
            colon = _COLON.match(text, last.end())
            terms = evaluate(text, colon.end()) if colon else None
            out += [(start, one, False, terms.restriction) for one in sorted(terms.labels)] if terms else []
            continue
        if base or end > reach:
            out.append((start, label, base, restriction(label)))
        reach = max(reach, end)
    return len(words), out


def _scanned(batches):
    notices = automaton()
    for block in blocks(batches):
        counts, found = [], []
        for text in block.column("text").to_pylist():
            n, those = places(text or "", notices)
            counts.append(n)
            found.append([dict(zip(("word", "label", "base", "restriction"), x)) for x in those])
        kind = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string()), ("base", pa.bool_()), ("restriction", pa.float64())]))
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, kind)], ["doc_id", "n_words", "found"])


def license_notices(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, found) for every row of `docs` (doc_id, text).

    found lists, in order, the word that a notice or tag begins at, counted
    from 0, its label, whether it is one of BASE_NOTICES, and how much it
    restricts reuse.  A tag gives one entry for each licence that it names, all
    with the restriction of the whole expression.  Null texts are empty ones.
    Repeated rows and rows without doc_id are scanned like all others; further
    columns are ignored.
    """
    kind = "doc_id bigint, n_words bigint, found array<struct<word:bigint,label:string,base:boolean,restriction:double>>"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(_scanned, kind)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document names.  score is the strictest restriction among them, 0 without any."""
    found = license_notices(spark.read.parquet(f"{tables}/documents.parquet"))
    base = F.filter("found", lambda x: x["base"])
    labels = lambda those: F.array_join(F.array_sort(F.array_distinct(F.transform(those, lambda x: x["label"]))), ",")
    starts = F.transform(base, lambda x: x["word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["restriction"])), F.lit(0.0)).alias("score"),
    )
