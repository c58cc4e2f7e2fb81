"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over all their terms: words, and word beginnings,
which also catch words that the examples lack. Terms that toxic examples hold
more often than chance weigh more, by the square of the deviation. The nearest
examples by exact cosine vote with their similarity as weight; the votes are calibrated on the
examples themselves. In the index, examples that are alike share blocks, and
blocks that cannot hold a nearer example by their largest weights are skipped.
"""

from __future__ import annotations

import math
import pickle
import re
from array import array
from collections.abc import Iterator, Mapping
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.storage import stored

# Labelled rows that serve as examples, taken by the hash of their id.
EXAMPLES = 20_000
NEIGHBOURS = 15
BLOCK = 128
# Examples that the votes are calibrated on.
CALIBRATED = 500
# The terms of most examples lie in a dense matrix, all others in posting lists.
COMMON = 512
# Kinds of text (languages, mostly) that the blocks are sorted by.
GROUPS = 8
# Texts that are searched for, and whose terms are counted, at a time.
TEXTS = 128
COUNTED_TEXTS = 1000
# New terms that a task remembers before it starts afresh.
KEPT_TERMS = 500_000
# More than single precision can be off in a sum of products of unit vectors.
ROUNDING = 1e-4
_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = range(5, 9)


def word_terms(word: str) -> tuple[str, ...]:
    """A word, and its beginnings with a mark that tells them from words."""
    return (word, *(word[:size] + "-" for size in _BEGINNINGS if size <= len(word)))


def _words(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


class Vocabulary(dict):
    """Numbers words as they are met, and their terms in ``numbers``, which may
    hold terms already. A word's terms are made once."""

    def __init__(self, terms: list[str] = ()):
        self.numbers = {term: number for number, term in enumerate(terms)}
        self.given = len(self.numbers)
        self.of_words, self.ends = array("i"), array("q", [0])

    def __missing__(self, word: str) -> int:
        numbers = self.numbers
        self.of_words.extend([numbers.setdefault(term, len(numbers)) for term in word_terms(word)])
        self.ends.append(len(self.of_words))
        self[word] = len(self.ends) - 2
        return self[word]

    @property
    def full(self) -> bool:
        return len(self.numbers) - self.given > KEPT_TERMS

    def count(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's distinct terms, as the text's place, the term's number and
        how often it occurs, in this order."""
        found = [_words(text) for text in texts]
        sizes = np.array([len(words) for words in found], int)
        words = np.fromiter(map(self.__getitem__, chain.from_iterable(found)), int, sizes.sum())
        ends, of_words = np.frombuffer(self.ends, np.int64), np.frombuffer(self.of_words, np.int32)
        starts, n_terms = ends[words], ends[words + 1] - ends[words]
        at = np.repeat(starts - np.cumsum(n_terms) + n_terms, n_terms) + np.arange(n_terms.sum())
        texts_of = np.repeat(np.repeat(np.arange(len(texts)), sizes) << 32, n_terms)
        pairs, n = np.unique(texts_of | of_words[at], return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, n


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts, examples and toxic examples hold each term."""
    vocabulary, counts = Vocabulary(), np.zeros((3, 0), int)

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(vocabulary.numbers), pa.string()), *map(pa.array, counts)],
                                          ["term", "n", "n_examples", "n_toxic"])

    for whole in batches:
        for start in range(0, whole.num_rows, COUNTED_TEXTS):
            batch = whole.slice(start, COUNTED_TEXTS)
            rows, terms, _ = vocabulary.count(batch.column(0).to_pylist())
            labels = np.array([-1 if label is None else label for label in batch.column(1).to_pylist()])[rows]
            size = len(vocabulary.numbers)
            counts = np.pad(counts, ((0, 0), (0, size - counts.shape[1])))
            for total, held in zip(counts, (terms, terms[labels >= 0], terms[labels > 0]), strict=True):
                total += np.bincount(held, minlength=size)
            if vocabulary.full:
                yield result()
                vocabulary, counts = Vocabulary(), np.zeros((3, 0), int)
    yield result()


class Postings(Mapping):
    """For each term the places of its examples and its weights there, which
    lie one term after the other in two arrays."""

    def __init__(self, terms: pa.Array, starts: np.ndarray, places: np.ndarray, weights: np.ndarray):
        self.terms, self.starts, self.places, self.weights = terms, starts, places, weights

    @cached_property
    def numbers(self) -> dict[str, int]:
        return {term: number for number, term in enumerate(self.terms.to_pylist())}

    def __getitem__(self, term: str) -> tuple[np.ndarray, np.ndarray]:
        own = slice(*self.starts[self.numbers[term]:][:2])
        return self.places[own], self.weights[own].astype(float)

    def __iter__(self) -> Iterator[str]:
        return iter(self.numbers)

    def __len__(self) -> int:
        return len(self.terms)

    def sums(self, numbers: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
        """Products with the given terms, summed for each of ``size`` places."""
        starts, sizes = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.places[at], np.repeat(weights, sizes) * self.weights[at], size)


class NearestExamples:
    """The examples' vectors in a block-max index, and the calibration.

    ``terms`` are those of the examples, the most common first, and ``factors``
    their weights; ``other_factor`` is the weight of any other term. The index
    is kept as term counts; its weights are worked out where it is searched.
    """

    def __init__(self, terms: pa.Array, factors: np.ndarray, other_factor: float):
        self.terms = terms
        self.factors = np.append(factors, other_factor)
        self.ids, self.labels, self.lengths = np.empty(0, int), np.empty(0), np.empty(0)
        self.starts = np.zeros(len(terms) + 1, np.int32)
        self.places, self.counts = np.empty(0, np.int32), np.empty(0, np.int32)
        self.empty_score, self.slope, self.offset = 0.0, 1.0, 0.0

    def __getstate__(self) -> dict:
        derived = ("vocabulary", "postings", "common", "largest")
        return {name: value for name, value in self.__dict__.items() if name not in derived}

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.terms.to_pylist())

    @cached_property
    def postings(self) -> Postings:
        weights = np.empty(len(self.places), np.float32)
        for start in range(0, len(self.terms), 10_000):
            ends = self.starts[start:start + 10_001]
            own = slice(ends[0], ends[-1])
            factors = np.repeat(self.factors[start:start + len(ends) - 1], np.diff(ends))
            weights[own] = (1 + np.log(self.counts[own])) * factors / self.lengths[self.places[own]]
        return Postings(self.terms, self.starts, self.places, weights)

    @cached_property
    def common(self) -> np.ndarray:
        """Weights of the common terms by block, term and place in the block."""
        blocks, often = len(self.ids) // BLOCK + 1, self.starts[:COMMON + 1]
        places, common = self.places[:often[-1]], np.zeros((blocks, COMMON, BLOCK), np.float32)
        common[places // BLOCK, np.repeat(np.arange(len(often) - 1), np.diff(often)), places % BLOCK] = self.postings.weights[:often[-1]]
        return common

    @cached_property
    def largest(self) -> np.ndarray:
        return self.common.max(axis=2).T

    def weigh(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The weights of counted terms of ``size`` texts, and the lengths of
        the texts' vectors."""
        weights = (1 + np.log(counts)) * self.factors[np.minimum(terms, len(self.terms))]
        return weights, np.sqrt(np.bincount(rows, weights * weights, size))

    def count(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``Vocabulary.count``; terms that no example has follow the others."""
        if self.vocabulary.full:
            del self.vocabulary
        return self.vocabulary.count(texts)

    def vectors(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Unit vectors over all terms of the texts: term numbers and weights."""
        rows, terms, counts = self.count(texts)
        weights, lengths = self.weigh(rows, terms, counts, len(texts))
        ends = np.searchsorted(rows, np.arange(1, len(texts)))
        return list(zip(np.split(terms, ends), np.split(weights / lengths[rows], ends), strict=True))

    def vector(self, text: str | None) -> dict[str, float]:
        """Unit vector over all terms of the text."""
        (terms, weights), = self.vectors([text])
        of = dict(zip(terms.tolist(), weights.tolist(), strict=True))
        return {term: of[self.vocabulary.numbers[term]] for word in _words(text) for term in word_terms(word)}

    def fill(self, ids: np.ndarray, labels: np.ndarray, sizes: np.ndarray, of: np.ndarray, counts: np.ndarray) -> None:
        """Index the examples and calibrate their votes. ``of`` and ``counts``
        hold the term numbers and counts of one example after the other,
        ``sizes`` of them each."""
        bare = labels[sizes == 0]
        self.empty_score = float((bare.sum() + 0.5) / (len(bare) + 2))
        known = np.flatnonzero(sizes)
        rows = np.repeat(np.arange(len(known), dtype=np.int32), sizes[known])
        ends = np.concatenate([[0], np.cumsum(sizes[known])])
        lengths, common = np.empty(len(known)), np.zeros((len(known), COMMON), np.float32)
        for start in range(0, len(known), COUNTED_TEXTS):
            some = slice(ends[start], ends[min(start + COUNTED_TEXTS, len(known))])
            own = slice(start, start + COUNTED_TEXTS)
            weights, lengths[own] = self.weigh(rows[some] - start, of[some], counts[some], len(lengths[own]))
            often = of[some] < COMMON
            common[rows[some][often], of[some][often]] = (weights / lengths[rows[some]])[often]
        order = np.lexsort((ids[known], _groups(common)))
        del common
        places = np.empty(len(known), np.int32)
        places[order] = np.arange(len(known))
        self.ids, self.labels, self.lengths = ids[known][order], labels[known][order].astype(float), lengths[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(self.terms)))]).astype(np.int32)
        by_term = np.argsort(of, kind="stable").astype(np.int32)
        self.places, self.counts = places[rows[by_term]], counts[by_term]
        del by_term
        if len(known):
            chosen = np.unique(np.linspace(0, len(known) - 1, min(len(known), CALIBRATED)).astype(int))
            vectors = []
            for row in order[chosen]:
                own = slice(ends[row], ends[row + 1])
                weights, length = self.weigh(np.zeros(sizes[known][row], int), of[own], counts[own], 1)
                vectors.append((of[own], weights / length))
            votes = [self.vote(*found, without=place) for place, found in zip(chosen, self.search(vectors, NEIGHBOURS + 1), strict=True)]
            self._calibrate(np.array(votes), self.labels[chosen])

    def nearest(self, vector: dict[str, float], k: int) -> list[tuple[float, int]]:
        """The ``k`` nearest examples as (similarity, place), ties to the smaller id."""
        numbers = np.array([self.vocabulary.numbers.get(term, len(self.terms)) for term in vector], int)
        (similarities, places), = self.search([(numbers, np.array(list(vector.values())))], k)
        return list(zip(similarities.tolist(), places.tolist(), strict=True))

    def search(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Similarities and places of the ``k`` nearest examples of each vector,
        given as term numbers and weights."""
        for start in range(0, len(vectors), TEXTS):
            yield from self._search_some(vectors[start:start + TEXTS], k)

    def _search_some(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sum the rare terms for all examples. With the largest weights of the
        common terms, that bounds each block. The blocks with the highest
        bounds are searched first, then those that can still hold one of the
        ``k`` nearest. Single precision finds the candidates, double precision
        ranks them."""
        blocks = len(self.common)
        common, sums = np.zeros((len(vectors), COMMON)), np.empty((len(vectors), blocks, BLOCK))
        for row, (numbers, weights) in enumerate(vectors):
            often, rare = numbers < min(COMMON, len(self.terms)), (numbers >= COMMON) & (numbers < len(self.terms))
            common[row, numbers[often]] = weights[often]
            sums[row] = self.postings.sums(numbers[rare], weights[rare], blocks * BLOCK).reshape(blocks, BLOCK)
        single = common.astype(np.float32)
        bounds = sums.max(axis=2) + single @ self.largest
        scores = np.zeros(sums.shape, np.float32)

        def search(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(axis=0)):
                rows = np.flatnonzero(wanted[:, block])
                scores[rows, block] = sums[rows, block] + single[rows] @ self.common[block]

        k, few = min(k, blocks * BLOCK), min(blocks, k // BLOCK + 4)
        first = bounds >= np.partition(bounds, -few, axis=1)[:, [-few]]
        search(first)
        flat = scores.reshape(len(vectors), -1)
        search(~first & (bounds >= np.partition(flat, -k, axis=1)[:, [-k]] - ROUNDING))
        for row, least in enumerate(np.partition(flat, -k, axis=1)[:, -k]):
            places = np.flatnonzero(flat[row] >= max(least - ROUNDING, 1e-13))
            block, place = np.divmod(places, BLOCK)
            similarities = (sums[row, block, place] + self.common[block, :, place] @ common[row]).round(12)
            best = np.lexsort((self.ids[places], -similarities))[:k]
            best = best[similarities[best] > 0]
            yield similarities[best], places[best]

    def vote(self, similarities: np.ndarray, places: np.ndarray, without: int = -1) -> float:
        """Share of toxic examples among those found, weighted by similarity."""
        weights = similarities * (places != without)
        return float(weights @ self.labels[places] / weights.sum()) if weights.any() else self.empty_score

    def _calibrate(self, votes: np.ndarray, labels: np.ndarray) -> None:
        """Fit the probability of the label to the votes (a logistic curve)."""
        x = np.column_stack([votes, np.ones(len(votes))])
        w = np.array([4.0, -2.0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ w))
            slope = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.05
            w -= np.linalg.solve(slope, x.T @ (p - labels) + 0.05 * (w - [4.0, -2.0]))
        self.slope, self.offset = w.tolist()

    def score(self, similarities: np.ndarray, places: np.ndarray) -> float:
        """Calibrated probability that a text with these neighbours is toxic."""
        if not len(places):
            return self.empty_score
        return 1 / (1 + math.exp(-self.slope * self.vote(similarities, places) - self.offset))


def _groups(rows: np.ndarray) -> np.ndarray:
    """Group rows by direction, around means that start from rows at equal distances."""
    centres = rows[np.linspace(0, len(rows) - 1, GROUPS).astype(int)] if len(rows) else rows
    group = np.zeros(len(rows), int)
    for _ in range(5 if len(rows) else 0):
        group = (rows @ (centres / (np.linalg.norm(centres, axis=1, keepdims=True) + 1e-12)).T).argmax(axis=1)
        centres = np.array([rows[group == g].mean(axis=0) if (group == g).any() else centres[g] for g in range(GROUPS)])
    return group


def _share(context: SparkContext, model: NearestExamples) -> Broadcast:
    """Send the model to the executors, which keep it compressed on their disks."""
    data = pickle.dumps(model, protocol=5)
    return context.broadcast((len(data), pa.compress(data, "zstd", asbytes=True)))


@lru_cache(maxsize=1)
def _received(shared: Broadcast) -> NearestExamples:
    size, data = shared.value
    return pickle.loads(pa.decompress(data, size, "zstd"))


def fit(docs: DataFrame, labels: DataFrame) -> NearestExamples:
    """Learn from ``labels`` (doc_id, toxic: 0 or 1) and the texts of ``docs``.

    Uses EXAMPLES labelled rows at most. Rows without an id, label or text are
    no examples. Terms are weighted by the share of all ``docs`` that hold
    them; those that no example has share one weight, their root mean square,
    as they only add to a text's length. Without any example, every text
    scores 0.25.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic").limit(EXAMPLES)
    texts = docs.where("text is not null").select("doc_id", "text")
    examples = stored(texts.join(F.broadcast(chosen), "doc_id"), "examples")
    total = texts.count()
    known = examples.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    rate = min(max(known.agg(F.avg("toxic")).first()[0] or 0, 1e-6), 1 - 1e-6)
    counts = stored(
        texts.join(F.broadcast(known), "doc_id", "left").select("text", "toxic")
        .mapInArrow(_term_counts, "term string, n long, n_examples long, n_toxic long")
        .groupBy("term").agg(*[F.sum(c).alias(c) for c in ("n", "n_examples", "n_toxic")]), "term_counts")
    idf = F.log((1 + total) / F.col("n"))
    other_idf = counts.where("n_examples = 0").agg(F.sqrt(F.sum(F.col("n") * idf * idf) / F.sum("n"))).first()[0]
    deviation = (F.col("n_toxic") - F.col("n_examples") * rate) / F.sqrt(F.col("n_examples") * (rate * (1 - rate)) + 1)
    factor = idf * F.pow(F.greatest(deviation, F.lit(1.0)), F.lit(2.0))
    terms = counts.where("n_examples > 0").select("term", "n_examples", factor.alias("factor")).toArrow().sort_by(
        [("n_examples", "descending"), ("term", "ascending")])
    model = NearestExamples(terms["term"].combine_chunks(), terms["factor"].to_numpy(), other_idf or math.log(1 + max(total, 1)))
    shared = _share(docs.sparkSession.sparkContext, model)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _received(shared)
        for whole in batches:
            for start in range(0, whole.num_rows, COUNTED_TEXTS):
                batch = whole.slice(start, COUNTED_TEXTS)
                rows, terms, n = model.count(batch.column(2).to_pylist())
                ends = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), *(pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (terms, n))],
                    ["doc_id", "toxic", "terms", "counts"])

    rows = examples.select(F.col("doc_id").cast("long"), F.col("toxic").cast("long"), "text").mapInArrow(
        counted, "doc_id long, toxic long, terms array<int>, counts array<int>").toArrow()
    ids, labels = rows["doc_id"].to_numpy(), rows["toxic"].to_numpy()
    flat = lambda name: np.concatenate([np.empty(0, np.int32), *(c.flatten().to_numpy() for c in rows[name].chunks)])
    sizes = np.concatenate([np.empty(0, np.int32), *(c.value_lengths().to_numpy() for c in rows["terms"].chunks)])
    of, counts = flat("terms"), flat("counts")
    del rows, terms
    pa.default_memory_pool().release_unused()
    model.fill(ids, labels, sizes, of, counts)
    shared.unpersist()
    return model


def score_toxicity(docs: DataFrame, model: NearestExamples) -> DataFrame:
    """Score the whole text of each row of ``docs`` (doc_id: long, text).

    Returns doc_id, score (0 to 1, higher for likelier toxic) and evidence, the
    nearest examples as (doc_id, similarity, toxic), nearest first. Texts that
    share no term with an example, null and empty ones among them, have no
    evidence and score as examples without words do. Repeated rows repeat;
    other columns are ignored.
    """
    shared = _share(docs.sparkSession.sparkContext, model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _received(shared)
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS):
                batch = whole.slice(start, TEXTS)
                found = list(model.search(model.vectors(batch.column(1).to_pylist()), NEIGHBOURS))
                places = np.concatenate([p for _, p in found])
                evidence = pa.StructArray.from_arrays(
                    [pa.array(model.ids[places], pa.int64()), pa.array(np.concatenate([s for s, _ in found]), pa.float64()),
                     pa.array(model.labels[places].astype(np.int32))], ["doc_id", "similarity", "toxic"])
                ends = np.cumsum([0, *(len(p) for _, p in found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([model.score(*f) for f in found], pa.float64()),
                     pa.ListArray.from_arrays(pa.array(ends), evidence)], ["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        scores, "doc_id long, score double, evidence array<struct<doc_id: long, similarity: double, toxic: int>>")
