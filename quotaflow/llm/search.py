"""Exact top-k search with BM25 over an inverted index in shards.

Every task indexes its own documents in shards of bounded size.  A shard's postings are cut
into blocks of neighbouring documents, and each block knows its terms' highest impacts.
A query's rare terms have few postings and are added up first.  With the highest impacts of the
common terms they bound what any document of a block can reach, and a block is left out when
that is below the k-th best score found (block-max WAND, a block of documents at a time).
The common terms of the other blocks are multiplied out for many queries at once, in single
precision; what comes near the k-th best score is then scored exactly.
A task goes on with the best scores of its shards before, and returns k documents for a query.
Document frequencies and lengths are those of the whole corpus, so merging the shards'
best gives exactly the best of all.

Queries may be as many as one likes: they are taken in blocks of bounded size, each sent to
all shards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaflow.llm.texts import read_documents, utf8
from quotaflow.session import scratch_path

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
K1, B = 1.2, 0.75
SHARD_DOCS = 4096
SHARD_POSTINGS = 4_000_000  # a shard with very long documents ends earlier
BLOCK = 64                  # documents per block
COMMON = 256                # terms whose impacts are held for every document of a shard
TOGETHER = 64               # queries that search a shard side by side
PAIRS = 1024                # queries with documents that are scored exactly at a time
ROUGH = 1e-4                # how far single precision may be off, at most
QUERY_TERMS = 2_000_000     # distinct terms of the queries that are sent out together, about
PARTS = ["ids", "lengths", "terms", "ends", "docs", "counts"]
TYPES = ["<i8", "<i4", "<u8", "<i8", "<i4", "<i4"]


def text_terms(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct terms as 64-bit hashes, how often each occurs, and the number of all terms."""
    found = TERM.findall(text.lower())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), dtype=np.uint64, count=len(found))
    return *np.unique(hashes, return_counts=True), len(found)


def build_index(docs: DataFrame) -> DataFrame:
    """Shards of docs (doc_id bigint, text binary): n_docs, n_terms and the packed arrays of PARTS."""
    names = ["n_docs", "n_terms", *PARTS]

    def kind(row: tuple) -> tuple[int, int]:
        _, terms, counts, _ = row
        return int(terms[np.argmax(counts)]) if len(terms) else 0, len(terms)

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        # Texts with the same commonest term stand together, by size: alike documents in a
        # block lower what the block can reach at most.
        rows.sort(key=kind)
        ids, terms, counts, lengths = zip(*rows)
        sizes = [len(t) for t in terms]
        every = np.concatenate(terms)
        order = np.argsort(every, kind="stable")  # by term, and within a term by document
        distinct, repeats = np.unique(every, return_counts=True)
        arrays = [ids, lengths, distinct, np.cumsum(repeats),
                  np.repeat(np.arange(len(ids)), sizes)[order], np.concatenate(counts)[order]]
        return pa.RecordBatch.from_arrays(
            [pa.array([len(ids)], pa.int64()), pa.array([sum(lengths)], pa.int64()),
             *[pa.array([np.asarray(a).astype(t).tobytes()]) for a, t in zip(arrays, TYPES)]], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, postings = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows.append((doc_id, *text_terms(text.as_py())))
                postings += len(rows[-1][1])
                if len(rows) >= SHARD_DOCS or postings >= SHARD_POSTINGS:
                    yield pack(rows)
                    rows, postings = [], 0
        if rows:
            yield pack(rows)
    return docs.select("doc_id", "text").mapInArrow(
        run, "n_docs bigint, n_terms bigint, " + ", ".join(f"{p} binary" for p in PARTS))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


@dataclass
class Weights:
    """Queries as weighted terms, given by their places in ``distinct``.

    Those of query q are ``terms[ends[q]:ends[q + 1]]``.  ``common`` are the terms that most
    documents hold, ``columns`` their numbers (-1 for all other terms).
    """
    distinct: np.ndarray
    common: np.ndarray
    columns: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, block: QueryBlock, frequency: np.ndarray, n_docs: int) -> Weights:
        distinct = block.distinct()
        terms = np.searchsorted(distinct, np.concatenate(block.terms))
        rarity = np.log(1 + (n_docs - frequency + 0.5) / (frequency + 0.5))
        common = np.sort(np.argsort(-frequency, kind="stable")[:COMMON])
        columns = np.full(len(distinct), -1)
        columns[common] = np.arange(len(common))
        return cls(distinct, common, columns, terms, np.concatenate(block.counts) * rarity[terms],
                   np.cumsum([0, *map(len, block.terms)]))


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores with their ids, ties by smaller id."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


class Shard:
    """One shard, ready for searching; ``mean`` is the mean length of all documents."""

    def __init__(self, row: dict, mean: float, queries: Weights) -> None:
        self.ids, lengths, terms, ends, self.docs, counts = (
            np.frombuffer(row[p], t) for p, t in zip(PARTS, TYPES))
        norm = K1 * (1 - B + B * lengths / max(mean, 1e-9))
        self.impacts = counts * (K1 + 1) / (counts + norm[self.docs])
        sizes = np.diff(ends, prepend=0)
        # Copies share a row: the sum of their terms' hashes, each times an odd number for its count.
        content = np.zeros(len(self.ids), np.uint64)
        np.add.at(content, self.docs, np.repeat(terms, sizes) * (2 * counts.astype(np.uint64) + np.uint64(1)))
        _, first, group = np.unique(content, return_index=True, return_inverse=True)
        self.alike = first[group]
        # Where the postings of the queries' terms start, and how many there are.
        at = np.searchsorted(terms, queries.distinct)
        terms, sizes, ends = (np.append(a, a.dtype.type(0)) for a in (terms, sizes, ends))
        self.sizes = np.where(terms[at] == queries.distinct, sizes[at], 0)
        self.starts = ends[at] - self.sizes
        columns = np.repeat(np.arange(len(queries.common)), self.sizes[queries.common])
        postings = _ranges(self.starts[queries.common], self.sizes[queries.common])
        self.common = np.zeros((len(self.ids), len(queries.common)))
        self.common[self.docs[postings], columns] = self.impacts[postings]
        self.rough = self.common.astype(np.float32)
        self.tops = np.maximum.reduceat(self.rough, np.arange(0, len(self.ids), BLOCK), axis=0)

    def search(self, queries: Weights, start: int, end: int, k: int,
               least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, document id and score of all that may be among the best k of queries start to end.

        ``least`` is the score that each query's documents have to reach.
        """
        n, size = end - start, len(self.ids)
        own = slice(queries.ends[start], queries.ends[end])
        terms, weight = queries.terms[own], queries.weights[own]
        query, column = np.repeat(np.arange(n), np.diff(queries.ends[start:end + 1])), queries.columns[terms]
        weights = np.zeros((n, len(queries.common)))
        weights[query[column >= 0], column[column >= 0]] = weight[column >= 0]
        sizes = np.where(column < 0, self.sizes[terms], 0)
        postings = _ranges(self.starts[terms], sizes)
        places = np.repeat(query * size, sizes) + self.docs[postings]
        rare = np.bincount(places, np.repeat(weight, sizes) * self.impacts[postings], n * size)
        rare = rare.astype(float, copy=False).reshape(n, size)  # without postings they are integers
        rough = weights.astype(np.float32)
        # Bounds and rough scores are in single precision, hence the allowance.
        least = least * (1 - ROUGH)
        edges = np.arange(0, size, BLOCK)
        bounds = np.maximum.reduceat(rare, edges, axis=1) + rough @ self.tops.T
        scores = np.zeros((n, size), np.float32)
        for block, edge in enumerate(edges):
            able = np.flatnonzero(bounds[:, block] >= least)
            if len(able):
                docs = slice(edge, edge + BLOCK)
                scores[able, docs] = rare[able, docs] + rough[able] @ self.rough[docs].T
        able = (scores >= least[:, None]) & (scores > 0)
        many = np.flatnonzero(able.sum(axis=1) > k)
        if len(many):
            able[many] &= scores[many] >= np.partition(scores[many], -k, axis=1)[:, -k, None] * (1 - ROUGH)
        query, docs = np.nonzero(able)
        # Copies get one exact score, always added up in the same order, so that equal texts tie.
        pairs, group = np.unique(query * size + self.alike[docs], return_inverse=True)
        exact = rare.ravel()[pairs]
        for part in range(0, len(pairs), PAIRS):
            row, doc = np.divmod(pairs[part:part + PAIRS], size)
            exact[part:part + PAIRS] += (weights[row] * self.common[doc]).sum(axis=1)
        return query, self.ids[docs], exact[group]


@dataclass
class QueryBlock:
    ids: list
    terms: list[np.ndarray]
    counts: list[np.ndarray]

    def distinct(self) -> np.ndarray:
        return np.unique(np.concatenate([*self.terms, np.empty(0, np.uint64)]))


def _query_terms(queries: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_terms(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t, *_ in found], pa.int64()),
                 pa.array([t.tobytes() for t, *_ in found], pa.binary()),
                 pa.array([c.astype("<i4").tobytes() for _, c, _ in found], pa.binary())],
                names=["query_id", "n_terms", "terms", "counts"])
    return queries.mapInArrow(run, "query_id bigint, n_terms bigint, terms binary, counts binary")


def _document_frequencies(index: DataFrame, block: QueryBlock) -> np.ndarray:
    """In how many documents of the corpus each distinct term of the block occurs."""
    wanted = index.sparkSession.sparkContext.broadcast(block.distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted.value), np.int64)
        for batch in batches:
            for terms, ends in zip(batch.column(0), batch.column(1)):
                terms, sizes = np.frombuffer(terms.as_py(), "<u8"), np.diff(np.frombuffer(ends.as_py(), "<i8"), prepend=0)
                _, own, place = np.intersect1d(terms, wanted.value, assume_unique=True, return_indices=True)
                total[place] += sizes[own]
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["place", "n"])
    found = (index.select("terms", "ends").mapInArrow(run, "place bigint, n bigint")
             .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(len(wanted.value), np.int64)
    total[found["place"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return total


def _search_block(index: DataFrame, block: QueryBlock, n_docs: int, mean: float, k: int) -> DataFrame:
    weights = Weights.of(block, _document_frequencies(index, block), n_docs)
    shared = index.sparkSession.sparkContext.broadcast((block.ids, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The best so far for each query; the k-th of them is what the next shard has to reach.
        numbers, queries = shared.value
        best, least = [(np.empty(0, np.int64), np.empty(0))] * len(numbers), np.zeros(len(numbers))
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard({p: batch.column(p)[row].as_py() for p in PARTS}, mean, queries)
                for start in range(0, len(numbers), TOGETHER):
                    end = min(start + TOGETHER, len(numbers))
                    query, ids, scores = shard.search(queries, start, end, k, least[start:end])
                    edges = np.searchsorted(query, np.arange(end - start + 1))
                    for n in np.flatnonzero(np.diff(edges)):
                        found = slice(edges[n], edges[n + 1])
                        known = best[start + n]
                        best[start + n] = best_of(np.append(known[0], ids[found]), np.append(known[1], scores[found]), k)
                        if len(best[start + n][0]) == k:
                            least[start + n] = best[start + n][1][-1]
        queries = np.repeat(numbers, [len(ids) for ids, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(queries, pa.int64()), pa.array(np.concatenate([ids for ids, _ in best])),
             pa.array(np.concatenate([scores for _, scores in best]))], names=["query_id", "doc_id", "score"])
    return index.select(*PARTS).mapInArrow(run, "query_id bigint, doc_id bigint, score double")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """The k best documents for each query (query_id, text): query_id, rank, doc_id, score.

    Terms are runs of letters and digits with A-Z lower-cased; a term that a query repeats
    counts that often.  Equal scores rank by smaller id.  Documents without any term of the
    query are never returned, so null and empty texts neither find anything nor are found.
    Rows without an id are not searched, repeated rows are found one by one, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "search")
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("doc_id"), utf8(text_col).alias("text"))
    build_index(texts).write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    _query_terms(queries.where("query_id is not null").select(
        F.col("query_id").cast("bigint"), utf8("text"))).write.parquet(f"{path}/queries")
    wanted = spark.read.parquet(f"{path}/queries")
    size = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    blocks = -(-(wanted.agg(F.sum("n_terms")).first()[0] or 0) // QUERY_TERMS)
    schema = "query_id bigint, doc_id bigint, score double"
    for number in range(blocks if size.docs else 0):
        rows = wanted.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == number).collect()
        block = QueryBlock([r.query_id for r in rows], [np.frombuffer(r.terms, "<u8") for r in rows],
                           [np.frombuffer(r.counts, "<i4") for r in rows])
        if rows:
            (_search_block(index, block, size.docs, size.terms / size.docs, k)
             .write.mode("append").parquet(f"{path}/found"))
    spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/found")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (spark.read.schema(schema).parquet(f"{path}/found")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all documents for every hundredth document's whole text."""
    docs = read_documents(spark, folder)
    return search(docs, docs.where("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text"))
