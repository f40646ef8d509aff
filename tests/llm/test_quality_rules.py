"""Counts of every text against plain Python, and thresholds that follow each language and source."""

import random
import re
from collections import Counter

import numpy as np

from linkloom.llm import words
from linkloom.llm.quality_rules import COUNTS, GROWTH, adaptive_thresholds, apply_quality_rules, measure_texts, quantile_sketches

SCHEMA = "doc_id bigint, lang string, source string, text string, n_words int, value string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def counts(text):
    text = text or ""
    found = WORD.findall(text)
    windows = Counter(tuple(found[i : i + 3]) for i in range(len(found) - 2))
    repeated = {i + k for i in range(len(found) - 2) if windows[tuple(found[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def made_up_texts():
    rng = random.Random(6)
    pieces = ["a", "A", "b ", " ", "\n", "\n\n", "\t", "#", "<>", "é", "漢字", " ", " ", "one two three ", "line\n", "line \n", "\r\n", "\x00"]
    return ["".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(400)] + [None, "", " \n \n", "x" * 9999, "la la la la"]


def test_counts_equal_plain_python(spark, monkeypatch):
    rows = [(i, "en", "s", text, 0, "") for i, text in enumerate(made_up_texts())]
    found = {row["doc_id"]: tuple(row[name] for name in COUNTS) for row in measure_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: counts(text) for i, _, _, text, _, _ in rows}


def test_long_texts_are_hashed_in_pieces_alike(monkeypatch):
    import pyarrow as pa

    text = pa.array(["".join(t or "" for t in made_up_texts()) + " end"], pa.large_string())
    whole = words.word_hashes(text)
    monkeypatch.setattr(words, "SLICE_BYTES", 101)
    pieces = words.word_hashes(text)
    assert (whole[0] == pieces[0]).all() and (whole[1] == pieces[1]).all()


def test_thresholds_follow_the_quantiles_of_each_group(spark):
    rng = random.Random(7)
    text = lambda length: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(length - 1, length + 1))) for _ in range(80))
    rows = [(i, lang, "web", text(length), 0, "") for i in range(250) for lang, length in (("en", 5), ("de", 11))]
    rows += [(1000 + i, lang, "web", text(length), 0, "") for i in range(3) for lang, length in (("en", 11), ("de", 5))]
    rows += [(2000, None, None, text(8), 0, ""), (2001, "en", "new", text(11), 0, ""), (2002, "en", "new", text(5), 0, "")]
    rows += [(3000, "en", "web", None, 0, ""), (3001, "en", "web", "spam spam spam " * 90, 0, ""), (3002, "en", "web", text(5) + " ###" * 20, 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {row["doc_id"]: (row["base_failed"], row["kept"]) for row in apply_quality_rules(docs).collect()}
    assert all(kept[i] == (False, True) for i in range(250))
    assert all(kept[1000 + i] == (False, False) for i in range(3))
    assert kept[2000] == (False, True)  # judged by all texts
    assert kept[2001] == (False, False) and kept[2002] == (False, True)  # judged by their language
    assert kept[3000] == kept[3001] == (True, False) and kept[3002] == (False, False)

    limits = {row["lang"]: row for row in adaptive_thresholds(quantile_sketches(measure_texts(docs))).filter("source = 'web'").collect()}
    lengths = [counts(row[3])[1] / counts(row[3])[0] for row in rows if row[1] == "de" and row[2] == "web"]
    middle = (limits["de"]["word_length_min"] + limits["de"]["word_length_max"]) / 2
    assert abs(middle / np.median(lengths) - 1) < 2 * (GROWTH - 1)


def test_repeated_rows_and_no_rows(spark):
    row = (1, "en", "web", "some words " * 3, 0, "")
    assert apply_quality_rules(spark.createDataFrame([row, row], SCHEMA)).count() == 2
    assert apply_quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0
