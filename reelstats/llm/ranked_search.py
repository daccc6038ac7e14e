"""The best documents for each query text, found by reading impact-sorted lists in turn.

A term adds to a document's score what it is worth (rare terms more) times how
much of it the document has for its length. Every task holds some documents and,
for each term of the queries, a list of them by falling impact. A query reads its
lists side by side. What has been read of a document is the least it can score;
the next unread impact of every other list bounds what may still come. Reading
goes on until every document that can be among the best, or tie with them, has
one possible score left (the "no random access" algorithm of Fagin, Lotem and
Naor). The best of earlier documents of the task raise the bar for later ones.

Documents never leave their task: only the best few per query and task do.
Queries travel in blocks of bounded size, each held against all documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.sources.workspace import stored

# Distinct (query, term) pairs that are sent to the tasks at a time, unless one query alone has more.
BLOCK_TERMS = 500_000
# Documents whose lists a task holds at a time.
BLOCK_DOCS = 16_384
# Entries of each list that the first step reads; every further step reads twice as many.
FIRST_READ = 32

_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z lower-cased."""
    return _TERM.findall((text or "").encode().translate(_LOWER))


def saturation(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences count for in a document of relative length ``length``; grows with ``tf``."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * length)


class Lists:
    """Impact-sorted lists of the terms of some documents, and their search."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, tf: np.ndarray, length: np.ndarray, worth: np.ndarray):
        impact = worth[term] * saturation(tf, length[doc])
        order = np.lexsort((-impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.bounds = np.searchsorted(term[order], np.arange(len(worth) + 1))
        self.worth, self.size = worth, len(length)
        self.once = saturation(np.int64(1), length)  # the least that any term of a document counts for

    def best(self, query: np.ndarray, k: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the ``k`` best beside the ``known`` scores, and their final scores."""
        at, ends = self.bounds[query].copy(), self.bounds[query + 1]
        lower = np.zeros(self.size, dtype=np.int64)
        read: list[tuple[np.ndarray, np.ndarray]] = []
        step = FIRST_READ
        while True:
            for i in np.flatnonzero(at < ends):
                part = slice(at[i], min(at[i] + step, ends[i]))
                docs = self.doc[part]
                lower[docs] += self.impact[part]  # a list has each document once
                read.append((docs, np.full(len(docs), i)))
                at[i] = part.stop
            step *= 2
            following = np.where(at < ends, self.impact[np.minimum(at, len(self.impact) - 1)], 0)
            # The k-th best score so far, at least 1: a document without a score is no answer.
            sure = np.concatenate([known, lower])
            bar = max(1, np.partition(sure, len(sure) - k)[len(sure) - k]) if len(sure) >= k else 1
            rest = following.sum()
            if not rest:
                found = np.flatnonzero(lower >= bar)
                return found, lower[found]
            docs, lists = (np.concatenate(x) for x in zip(*read))
            near = np.flatnonzero(lower + rest >= bar)
            if len(near) > BLOCK_DOCS // 8:
                continue
            # Few documents are left. An unread list whose next impact is below the least that the term
            # would add to a document does not have it.
            row = np.full(self.size, -1)
            row[near] = np.arange(len(near))
            open_ = (following > 0) & (following >= self.worth[query] * self.once[near, None])
            mine = row[docs] >= 0
            open_[row[docs[mine]], lists[mine]] = False
            upper = lower[near] + open_ @ following
            if not ((upper >= bar) & open_.any(axis=1)).any():
                found = near[upper >= bar]
                return found, lower[found]


def query_blocks(items: DataFrame, block: int = BLOCK_TERMS) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """The queries with their distinct terms, in blocks that hold a bounded number of terms."""
    held, size = [], 0
    for item in items.select("item_id", "text").toLocalIterator():
        wanted = sorted(set(terms(item.text)))
        if held and size + len(wanted) > block:
            yield held
            held, size = [], 0
        held.append((item.item_id, wanted))
        size += len(wanted)
    if held:
        yield held


def term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """doc_id, n (all terms with repeats) and, for terms of the vocabulary, their numbers and occurrences."""
    numbers = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value.get
        for batch in batches:
            n, found, occurrences = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                known = np.array([i for i in map(number, words) if i is not None], dtype=np.int32)
                values, counts = np.unique(known, return_counts=True)
                n.append(len(words))
                found.append(values)
                occurrences.append(counts.astype(np.int32))
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (found, occurrences)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "tf"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id bigint, n bigint, terms array<int>, tf array<int>"
    )


def _search_block(docs: DataFrame, queries: list[tuple[int | None, list[bytes]]], k: int) -> DataFrame:
    vocabulary = sorted({t for _, wanted in queries for t in wanted})
    numbers = {t: i for i, t in enumerate(vocabulary)}
    counted = stored(term_counts(docs, vocabulary), "term-counts")
    total = counted.where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    held = np.zeros(len(vocabulary), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[row[0]] = row[1]
    worth = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.int64)
    # Terms that (nearly) every document has are worth nothing, and terms that none has lead nowhere.
    wanted = [np.array([i for t in ts if worth[i := numbers[t]] > 0 and held[i]], dtype=np.int64) for _, ts in queries]
    shared = docs.sparkSession.sparkContext.broadcast((wanted, worth))
    n_docs, n_terms = total.docs, total.terms or 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, worth = shared.value
        scores = [np.zeros(0, dtype=np.int64) for _ in wanted]
        ids = [np.zeros(0, dtype=np.int64) for _ in wanted]

        def take(held: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            doc_ids = rows["doc_id"].to_numpy()
            length = 10 + 90 * rows["n"].to_numpy() * n_docs // n_terms
            sizes = np.diff(rows["terms"].chunk(0).offsets.to_numpy())
            term, tf = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "tf"))
            if not len(term):
                return
            lists = Lists(term, np.repeat(np.arange(len(sizes)), sizes), tf, length, worth)
            for q, query in enumerate(wanted):
                if len(query):
                    found, score = lists.best(query, k, scores[q])
                    score, found = np.concatenate([scores[q], score]), np.concatenate([ids[q], doc_ids[found]])
                    order = np.lexsort((found, -score))[:k]
                    scores[q], ids[q] = score[order], found[order]

        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                if size + part.num_rows > BLOCK_DOCS:
                    take(held)
                    held, size = [], 0
                held.append(part)
                size += part.num_rows
        if held:
            take(held)
        number = np.repeat(np.arange(len(wanted)), [len(s) for s in scores])
        if len(number):
            yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores))], ["query", "doc_id", "score"])

    found = counted.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0)).mapInArrow(search, "query bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = docs.sparkSession.createDataFrame([(q, item) for q, (item, _) in enumerate(queries)], "query bigint, item_id bigint")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .join(names, "query").select("item_id", "rank", "doc_id", "score")
    )


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, block: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` highest-scoring documents of every query: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text. Equal scores rank
    by ``doc_id``; documents that share no telling term with a query are no
    answer to it, so a query may have fewer than ``k`` rows or none. Every row
    counts as a document of its own, also if its id repeats; rows without an id
    count in the statistics but cannot be answers. Repeated items are answered
    each.
    """
    results = [stored(_search_block(docs, queries, k), "found") for queries in query_blocks(items, block)]
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    found = results[0]
    for other in results[1:]:
        found = found.unionByName(other)
    return found
