"""Ranked search against a direct calculation of every score."""

import math
import random
import re
from collections import Counter

import pytest

from linkloom.llm import ranked_search
from linkloom.llm.ranked_search import search_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
WORDS = ["the", "The", "of", "Sauce", "rösti", "ÖL", "öl", "42", "x-ray", "naïve", "zeta", "tau", "omega", "rare"]


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def every_score(docs, items, k):
    """All documents scored for all items with plain Python integers."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(1 for _, tf in counted if tf)
    total = sum(sum(tf.values()) for _, tf in counted)
    df = Counter(term for _, tf in counted for term in tf)
    out = []
    for item_id, text in items:
        found = []
        for doc_id, tf in counted:
            score = 0
            for term in terms(text):
                if tf[term]:
                    m = 75 + (25 * sum(tf.values()) * n_docs) // total
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                    score += weight * ((1_000_000_000 * tf[term]) // (1000 * tf[term] + 12 * m))
            if score > 0:
                found.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


def result(spark, docs, items, k):
    docs = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    items = spark.createDataFrame(items, "item_id bigint, text string")
    return sorted([tuple(row) for row in search_documents(docs, items, k).collect()], key=str)


@pytest.fixture
def texts():
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choices(WORDS, range(len(WORDS), 0, -1), k=rng.randint(0, 30)))) for i in range(300)]
    docs += [(400 + i, docs[7][1]) for i in range(9)] + [(500, None), (501, ""), (502, "... --"), (503, "tau " * 20000)]
    items = [(i, " ".join(rng.choices(WORDS, k=rng.randint(1, 9)))) for i in range(12)]
    return docs, [*items, (20, None), (21, ""), (22, "unseen words"), (23, " ".join(f"t{i}" for i in range(150)) + " rare öl")]


def test_equals_scoring_every_document(spark, texts):
    docs, items = texts
    assert result(spark, docs, items, 5) == every_score(docs, items, 5)


def test_small_blocks_and_query_sets_change_nothing(spark, texts, monkeypatch):
    docs, items = texts
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 16)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 600)
    assert result(spark, docs, items, 5) == every_score(docs, items, 5)


def test_without_documents_or_items(spark):
    assert result(spark, [], [(1, "of")], 5) == []
    assert result(spark, [(1, "of")], [], 5) == []
    assert result(spark, [(1, "of")], [(1, None)], 5) == []


def test_extra_columns_do_not_clash(spark):
    docs = spark.createDataFrame([(1, "rare", 5, "a")], "doc_id bigint, text string, score int, query string")
    items = spark.createDataFrame([(2, "rare", 7)], "item_id bigint, text string, doc_id int")
    assert [row[:3] for row in search_documents(docs, items).collect()] == [(2, 1, 1)]
