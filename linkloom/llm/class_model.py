"""Score texts with a class-based bigram model.

Words belong to classes.  The chance of a word is the chance that its class follows the
word before it, times the share of the word in its class.  Exchange clustering finds the
classes: in each pass every word moves to the class under which its neighbours are most
likely, given the counts of the pass before.  All words move at once and by the same rule.

Neighbours are known by a short key, the first bits of their hash.  A key has the class of
its most frequent word.  So the classes of all neighbours fit into one array of fixed size,
however many words the texts have, while every word keeps a count and a class of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.words import text_slices, word_hashes
from linkloom.session import persist

CLASSES = 32
EXCHANGE_PASSES = 3
KEY_BITS = 20
"""Neighbours are told apart by so many bits."""
HEAD_WORDS = 1 << 16
"""So many of the most frequent words are counted in arrays, all others in groups; the results are the same."""
CHUNK_WORDS = 512
"""The counts of so many of them are added up together."""
GROUP_ROWS = 1 << 19
"""The occurrences of rarer words are kept in groups of about this many."""
SCORED_WORDS = 1 << 20
"""Likewise for looking up words while scoring."""
END = np.uint64(0x5EED)
"""Stands for the end of a text, which counts as a word and also comes before the first one."""

_SHIFT = np.uint64(64 - KEY_BITS)


def _with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and the offsets of the texts."""
    words, offsets = word_hashes(texts)
    places = np.arange(len(words)) + np.repeat(np.arange(len(texts)), np.diff(offsets))
    out = np.full(len(words) + len(texts), END)
    out[places] = words
    return out, offsets + np.arange(len(offsets))


class _Words:
    """Where words stand in a sorted list; hashes are even, so their first bits lead close to the place."""

    def __init__(self, words: np.ndarray):
        self.words = np.append(words, np.uint64((1 << 64) - 1))
        self.starts = np.searchsorted(words, np.arange(1 << KEY_BITS, dtype=np.uint64) << _SHIFT)
        self.steps = int(np.diff(np.append(self.starts, len(words))).max(initial=0))

    def places(self, words: np.ndarray) -> np.ndarray:
        """-1 for words that are not in the list."""
        at = self.starts[words >> _SHIFT]
        for _ in range(self.steps):
            at += self.words[at] < words
        return np.where((self.words[at] == words) & (at < len(self.words) - 1), at, -1)


def _word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(_with_ends(part)[0], return_counts=True) for _, part in text_slices(batch.column("text"))]
            if parts:
                words, where = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
                n = np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)
                yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return texts.mapInArrow(counts, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _encoded(texts: DataFrame, head: np.ndarray) -> DataFrame:
    """The texts as packed codes, and the neighbours of every word that is not in ``head``.

    A code is the place of a word in ``head``, or its key after all those places.
    Rows hold either ``codes``, or a ``word`` and the codes ``before`` and ``after`` it.
    """
    known, size = _Words(head), len(head)
    schema = pa.schema([("codes", pa.binary()), ("word", pa.int64()), ("before", pa.int32()), ("after", pa.int32())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch.column("text")):
                words, _ = _with_ends(part)
                places = known.places(words)
                rare = np.flatnonzero(places < 0)
                codes = np.where(places < 0, size + (words >> _SHIFT).astype(np.int64), places).astype(np.int32)
                before, after = codes[rare - 1], codes[(rare + 1) % len(codes)]  # each text follows an end
                nothing = pa.nulls(len(rare), pa.binary())
                yield pa.record_batch([nothing, pa.array(words[rare].view(np.int64)), pa.array(before), pa.array(after)], schema=schema)
                packed = [pa.array([codes.tobytes()], pa.binary()), *[pa.nulls(1, schema.field(i).type) for i in (1, 2, 3)]]
                yield pa.record_batch(packed, schema=schema)

    return texts.mapInArrow(encode, "codes binary, word bigint, before int, after int")


def _grouped(rare: DataFrame, groups: int) -> DataFrame:
    """The neighbours of rarer words in packed groups: sorted ``words``, where each one ``starts``, ``before`` and ``after``.

    Words of one key share a group.
    """

    def pack(table: pa.Table) -> pa.Table:
        words = table["word"].to_numpy().view(np.uint64)
        order = np.argsort(words, kind="stable")
        own, starts = np.unique(words[order], return_index=True)
        arrays = [own, starts, *[table[side].to_numpy()[order] for side in ("before", "after")]]
        return pa.table([pa.array([x.tobytes()], pa.binary()) for x in arrays], names=["words", "starts", "before", "after"])

    key = F.shiftrightunsigned("word", 64 - KEY_BITS)
    group = F.shiftright(key * groups, KEY_BITS).cast("int").alias("group")
    packed = rare.select(group, "word", "before", "after").groupBy("group")
    return packed.applyInArrow(pack, "words binary, starts binary, before binary, after binary")


def _class_pairs(codes: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class (column) follows each other one (row).  ``classes`` gives the class of every code."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for packed in batch.column("codes"):
                own = classes[np.frombuffer(packed.as_buffer(), np.int32)].astype(np.int64)
                total += np.bincount(np.roll(own, 1) * CLASSES + own, minlength=len(total))
        yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["pair", "n"])

    found = codes.mapInArrow(count, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = np.zeros(CLASSES * CLASSES)
    for pair, n in found.collect():  # one row for each pair of classes
        pairs[pair] = n
    return pairs.reshape(CLASSES, CLASSES)


def _fit(pairs: np.ndarray) -> np.ndarray:
    """How much each class before (first half) or after a word speaks for each class of the word."""
    before = np.log((pairs + 0.5) / (pairs.sum(axis=0) + 0.5 * CLASSES))
    after = np.log((pairs.T + 0.5) / (pairs.sum(axis=1) + 0.5 * CLASSES))
    return np.concatenate([before, after])


def _best(met: np.ndarray, fit: np.ndarray) -> np.ndarray:
    """The class that suits each word best, from how often it meets each class before and after it."""
    return np.round(met @ fit, 6).argmax(axis=1).astype(np.int32)


def _frequent_classes(codes: DataFrame, classes: np.ndarray, fit: np.ndarray, size: int) -> np.ndarray:
    """The best class of each of the ``size`` words of the head."""
    chunks = -(-size // CHUNK_WORDS)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, chunks * CHUNK_WORDS * CLASSES), np.int64)
        for batch in batches:
            for packed in batch.column("codes"):
                words = np.frombuffer(packed.as_buffer(), np.int32)
                own, met = words < size, classes[words]
                for side, other in enumerate((np.roll(met, 1), np.roll(met, -1))):
                    total[side] += np.bincount(words[own].astype(np.int64) * CLASSES + other[own], minlength=total.shape[1])
        counts = np.moveaxis(total.reshape(2, chunks, CHUNK_WORDS, CLASSES), 0, 2)
        packed = [part.tobytes() for part in np.ascontiguousarray(counts)]
        yield pa.record_batch([pa.array(range(chunks), pa.int32()), pa.array(packed, pa.binary())], names=["chunk", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_buffer(), np.int64) for counts in table["counts"])
        return pa.table({"chunk": table["chunk"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    # Added up in two steps, so no task meets the counts of all others.
    found = codes.mapInArrow(neighbours, "chunk int, counts binary")
    found = found.withColumn("part", F.shiftright(F.spark_partition_id(), 9))
    found = found.groupBy("chunk", "part").applyInArrow(add, "chunk int, counts binary")
    found = found.groupBy("chunk").applyInArrow(add, "chunk int, counts binary")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [_best(np.frombuffer(c.as_buffer(), np.int64).reshape(-1, 2 * CLASSES).astype(float), fit) for c in batch.column("counts")]
            yield pa.record_batch([batch.column("chunk"), pa.array([b.tobytes() for b in best], pa.binary())], names=["chunk", "best"])

    table = found.mapInArrow(choose, "chunk int, best binary").toArrow()  # HEAD_WORDS classes at most
    best = np.zeros((chunks, CHUNK_WORDS), np.int32)
    for chunk, packed in zip(table["chunk"].to_pylist(), table["best"].to_pylist()):
        best[chunk] = np.frombuffer(packed, np.int32)
    return best.ravel()[:size]


def _rarer_classes(groups: DataFrame, classes: np.ndarray, fit: np.ndarray, top_only: bool) -> DataFrame:
    """``word, n, class`` of the words outside the head; of all, or only of the most frequent one of each key."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, starts = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["starts"], np.int64)
                sides = [classes[np.frombuffer(row[side], np.int32)] for side in ("before", "after")]
                n = np.diff(np.append(starts, len(sides[0])))
                for i in range(0, len(words), 1 << 15):
                    own = slice(i, i + (1 << 15))
                    at = slice(starts[i], starts[i] + n[own].sum())
                    place = np.repeat(np.arange(len(n[own])), n[own]) * 2 * CLASSES
                    met = sum(np.bincount(place + k * CLASSES + side[at], minlength=len(n[own]) * 2 * CLASSES) for k, side in enumerate(sides))
                    yield _word_rows(words[own], n[own], _best(met.reshape(-1, 2 * CLASSES).astype(float), fit), top_only)

    return groups.mapInArrow(choose, "word bigint, n bigint, class int")


def _word_rows(words: np.ndarray, n: np.ndarray, classes: np.ndarray, top_only: bool) -> pa.RecordBatch:
    if top_only:
        order = np.lexsort((words, n, words >> _SHIFT))
        order = order[np.append(np.diff(words[order] >> _SHIFT) > 0, np.full(min(len(words), 1), True))]
        words, n, classes = words[order], n[order], classes[order]
    return pa.record_batch([pa.array(words.view(np.int64)), pa.array(n), pa.array(classes)], names=["word", "n", "class"])


def _key_classes(*tables: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The class of every key: that of its most frequent word."""
    words, n, classes = (np.concatenate([table[name].to_numpy() for table in tables]) for name in ("word", "n", "class"))
    words = words.view(np.uint64)
    order = np.lexsort((words, n))
    found = np.full(1 << KEY_BITS, CLASSES - 1, np.uint8)
    found[words[order] >> _SHIFT] = classes[order]  # the last one stays
    return found


@dataclass
class ClassModel:
    """``words`` is the table ``word, n, class`` of all training words; the arrays are base-10 logarithms and totals."""

    words: DataFrame
    key_classes: np.ndarray
    transitions: np.ndarray
    class_totals: np.ndarray
    unknown_class: int
    n_tokens: int
    n_words: int


def train_class_model(texts: DataFrame) -> ClassModel:
    """Learn classes and counts from the column ``text`` of all rows."""
    spark = texts.sparkSession
    counts = persist(_word_counts(texts))
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    table = counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toArrow()  # HEAD_WORDS rows at most
    head, by_count = np.sort(table["word"].to_numpy().view(np.uint64)), table["word"].to_numpy().view(np.uint64)
    head_counts = table["n"].to_numpy()[np.argsort(by_count)]
    encoded = persist(_encoded(texts, head))
    codes = encoded.filter("codes is not null").select("codes")
    groups = persist(_grouped(encoded.filter("word is not null"), int(n_tokens - head_counts.sum()) // GROUP_ROWS + 1))

    # The most frequent words start in classes of their own, all others in the last one.
    own = np.full(len(head), CLASSES - 1, np.int32)
    own[np.searchsorted(head, by_count[: CLASSES - 1])] = np.arange(len(by_count[: CLASSES - 1]))
    keys = _key_classes(_word_rows(head, head_counts, own, True))
    for _ in range(EXCHANGE_PASSES):
        classes = np.concatenate([keys[head >> _SHIFT], keys])
        fit = _fit(_class_pairs(codes, classes))
        frequent = _word_rows(head, head_counts, _frequent_classes(codes, classes, fit, len(head)), False)
        keys = _key_classes(frequent, _rarer_classes(groups, classes, fit, True).toArrow())  # a few rows for each key at most
    words = persist(spark.createDataFrame(pa.Table.from_batches([frequent])).unionByName(_rarer_classes(groups, classes, fit, False)))
    pairs = _class_pairs(codes, np.concatenate([keys[head >> _SHIFT], keys]))

    distinct, totals = np.zeros(CLASSES), np.zeros(CLASSES)
    for own, n, total in words.groupBy("class").agg(F.count("n"), F.sum("n")).collect():  # CLASSES rows at most
        distinct[own], totals[own] = n, total
    transitions = np.log10((pairs + 0.5) / (pairs.sum(axis=1, keepdims=True) + 0.5 * CLASSES))
    # New words are most like rare ones, so they count to the class with the most distinct words.
    return ClassModel(
        words, keys, transitions, np.log10(totals + 0.5 * (distinct + 1)), int(distinct.argmax()), int(n_tokens), int(n_words)
    )


def score_texts(docs: DataFrame, model: ClassModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of every row's whole text, its end included.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, one row for
    each row of ``docs``.  ``base_score`` uses word frequencies alone.  Half a count is
    added to every word, and to one unknown word in each class, so no text has
    probability zero.  A null text is scored as an empty one: its end alone.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    table = model.words.orderBy(F.desc("n"), "word").limit(SCORED_WORDS).toArrow()  # SCORED_WORDS rows at most
    order = np.argsort(table["word"].to_numpy().view(np.uint64))
    known = _Words(table["word"].to_numpy().view(np.uint64)[order])
    logs = np.append(np.log10(table["n"].to_numpy()[order] + 0.5), 0.0).astype(np.float64)
    classes = np.append(table["class"].to_numpy()[order], 0).astype(np.uint8)
    follows, key_classes = model.transitions - model.class_totals, model.key_classes
    names = ["row", "doc_id", "n_tokens", "logs", "steps", "word", "before"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with sums for each text, and one for each word that is still to be joined."""
        for batch in batches:
            ids = batch.column("doc_id")
            for first, part in text_slices(batch.column("text")):
                words, offsets = _with_ends(part)
                places = known.places(words)  # -1 takes the last element of the arrays
                before = np.roll(key_classes[words >> _SHIFT], 1)  # each text follows an end
                found = places >= 0
                steps = np.where(found, follows[before, classes[places]], 0.0)
                rows, sizes = batch.column("row").slice(first, len(part)), np.diff(offsets)
                sums = [pa.array(np.add.reduceat(x, offsets[:-1])) for x in (logs[places], steps)]
                empty = [pa.nulls(len(part), kind) for kind in (pa.int64(), pa.int32())]
                yield pa.record_batch([rows, ids.slice(first, len(part)), pa.array(sizes), *sums, *empty], names=names)
                rare = np.flatnonzero(~found)
                empty = [pa.nulls(len(rare), kind) for kind in (ids.type, pa.int64(), pa.float64(), pa.float64())]
                own = rows.to_numpy()[np.repeat(np.arange(len(part)), sizes)[rare]]
                missing = [pa.array(words[rare].view(np.int64)), pa.array(before[rare].astype(np.int32))]
                yield pa.record_batch([pa.array(own), *empty, *missing], names=names)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = f"row bigint, doc_id {id_type}, n_tokens bigint, logs double, steps double, word bigint, before int"
    rows = persist(rows.mapInArrow(look_up, schema))
    joined = rows.filter("word is not null").select("row", "word", "before").join(model.words, "word", "left")
    steps = F.array(*[F.lit(float(x)) for x in follows.ravel()])
    step = F.element_at(steps, F.col("before") * CLASSES + F.coalesce("class", F.lit(model.unknown_class)) + 1)
    rare = joined.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"),
        F.sum(step).alias("rare_steps"),
        F.count(F.when(F.col("n").isNull(), 1)).alias("unknown"),
    )
    nothing = F.lit(0.0)
    logs_sum = F.col("logs") + F.coalesce("rare_logs", nothing)
    base = float(np.log10(model.n_tokens + 0.5 * (model.n_words + 1)))
    return rows.filter("word is null").drop("word", "before").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        (logs_sum - F.col("n_tokens") * base).alias("base_score"),
        (logs_sum + F.col("steps") + F.coalesce("rare_steps", nothing)).alias("score"),
    )
