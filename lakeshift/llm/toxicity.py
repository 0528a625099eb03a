"""Toxic spans and document scores by a linear-chain conditional random field.

The field tags every word as toxic or not. A word's score is a sum of learned weights for the word,
its beginning and its end, and the tags of neighbouring words depend on each other along a
sentence. Forward and backward passes give each word's probability of being toxic; the sum over the likely
ones, set against the length of the text, gives the score of the document.

Only documents are labelled, so the words to learn from are labelled first: in toxic documents,
those words count as toxic that far more toxic than other documents hold, as a whole or by their
beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.arrays import RangeHashes, Texts, find_words, shingle_hashes, text_slices
from lakeshift.session import load_table

# The model is fitted on at most so many toxic and other documents, none longer than this.
TOXIC_DOCUMENTS = 1200
OTHER_DOCUMENTS = 3600
TRAINING_BYTES = 20_000
ROUNDS = 40
TOXIC_FROM = 0.7

WEIGHTS = 1 << 18
CHAIN_WORDS = 64  # longer sentences are cut into chains of so many words

_PARTING = np.array([chr(b).isalnum() is False and b < 128 for b in range(256)])
_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[[ord(c) for c in ".!?\n"]] = True


@dataclass
class Chains:
    """The words of a slice of texts, their features, and their order position by position over all chains."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    features: np.ndarray
    order: np.ndarray
    counts: np.ndarray


def _chains(texts: Texts) -> Chains:
    words = find_words(texts, _PARTING)
    ranges = RangeHashes(texts)
    length = words.ends - words.starts
    whole = ranges.of(words.starts, words.ends)
    opening = ranges.of(words.starts, words.starts + np.minimum(length, 4)) + np.uint64(1)
    closing = ranges.of(words.ends - np.minimum(length, 5), words.ends) + np.uint64(2)
    features = np.stack([whole, opening, closing]) % np.uint64(WEIGHTS)

    ends = np.cumsum(np.r_[0, _SENTENCE_END[texts.data]])[words.starts]
    new = np.ones(len(length), dtype=bool)
    new[1:] = (np.diff(ends) > 0) | (np.diff(words.text) > 0)
    heads = np.flatnonzero(new)
    position = np.arange(len(new)) - heads[np.cumsum(new) - 1]
    chain = np.cumsum(new | (position % CHAIN_WORDS == 0)) - 1
    position %= CHAIN_WORDS
    sizes = np.bincount(chain) if len(chain) else np.zeros(0, dtype=int)
    rank = np.empty(len(sizes), dtype=int)
    rank[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes))
    counts = np.bincount(position) if len(position) else np.zeros(0, dtype=int)
    order = np.empty(len(position), dtype=int)
    order[(np.cumsum(counts) - counts)[position] + rank[chain]] = np.arange(len(position))
    return Chains(words.starts, words.ends, words.text, whole, features.astype(np.int64), order, counts)


def _marginals(scores: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of the toxic tag from the words up to and including each, and from those after it.

    Words lie position by position, longest chains first; `moves[i, j]` scores tag j after tag i.
    """
    forward, backward = scores.copy(), np.zeros(len(scores))
    edges = np.r_[0, np.cumsum(counts)]
    for at, to, n in zip(edges[:-2], edges[1:-1], counts[1:]):
        before = forward[at: at + n]
        forward[to: to + n] += np.logaddexp(before + moves[1, 1], moves[0, 1]) - np.logaddexp(before + moves[1, 0], moves[0, 0])
    for at, to, n in list(zip(edges[:-2], edges[1:-1], counts[1:]))[::-1]:
        after = scores[to: to + n] + backward[to: to + n]
        backward[at: at + n] = np.logaddexp(after + moves[1, 1], moves[1, 0]) - np.logaddexp(after + moves[0, 1], moves[0, 0])
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class Tagger:
    """A trained field: word weights, tag transitions, and the weights of the document score."""

    weights: np.ndarray
    moves: np.ndarray
    bias: float
    document: np.ndarray

    def words(self, chains: Chains) -> np.ndarray:
        """The probability of the toxic tag for every word, in text order."""
        scores = self.weights[chains.features].sum(0)[chains.order] + self.bias
        forward, backward = _marginals(scores, chains.counts, self.moves)
        found = np.empty(len(scores))
        found[chains.order] = _sigmoid(forward + backward)
        return found


def _document_terms(toxic: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Per document: a constant, and the logarithms of the likely toxic words, by probability, and of all words."""
    expected, words = np.bincount(text, np.where(toxic >= 0.5, toxic, 0.0), n), np.bincount(text, minlength=n)
    return np.stack([np.ones(n), np.log(expected + 0.1), np.log(words + 20.0)], 1)


def _toxic_signs(signs: list[np.ndarray], chains: list[Chains], labels: list[np.ndarray]) -> np.ndarray:
    """The values of a word feature that far more toxic than other documents hold."""
    seen, base = [], 0
    for values, part, label in zip(signs, chains, labels):
        pairs = np.unique(np.stack([values.astype(np.uint64), (part.text + base).astype(np.uint64)], 1), axis=0)
        seen.append((pairs[:, 0], label[(pairs[:, 1] - np.uint64(base)).astype(int)]))
        base += len(label)
    values, toxic = (np.concatenate(x) for x in zip(*seen))
    found, at = np.unique(values, return_inverse=True)
    label = np.concatenate(labels)
    n_toxic, n_other = max(1, label.sum()), max(1, (1 - label).sum())
    with_toxic = np.bincount(at, toxic)
    with_other = np.bincount(at) - with_toxic
    share = (with_toxic + with_other) / (n_toxic + n_other)
    surprise = with_toxic * np.log(np.maximum(with_toxic, 1e-9) / (share * n_toxic)) + with_other * np.log(np.maximum(with_other, 1e-9) / (share * n_other))
    common = with_toxic + with_other >= 4
    # Among many values some stand out by chance: the limit rises with their number.
    limit = 2 * np.log(max(1, common.sum())) + 2
    return found[common & (with_toxic / n_toxic > 5 * with_other / n_other) & (2 * surprise > limit)]


def _without_copies(texts: list[str], labels: list[int]) -> tuple[list[str], list[int]]:
    """The first text of every group of copies, which would make all their words look like a sign of their label.

    Near copies share one of their few smallest shingle hashes with all but certainty.
    """
    seen: set[int] = set()
    kept = []
    for part in text_slices(pa.array(texts, pa.large_string())):
        for row, hashes in enumerate(shingle_hashes(part), part.first_row):
            smallest = set(hashes[:6].tolist())
            if not smallest & seen:
                kept.append(row)
            seen |= smallest
    return [texts[i] for i in kept], [labels[i] for i in kept]


def train_tagger(texts: list[str], labels: list[int], toxic_share: float) -> Tagger:
    """Fit the field on labelled documents; `toxic_share` is how common toxic ones are outside the sample.

    Without examples of both labels every document scores `toxic_share`.
    """
    tagger = Tagger(np.zeros(WEIGHTS), np.zeros((2, 2)), -6.0, np.array([np.log((toxic_share + 1e-6) / (1 - toxic_share + 1e-6)), 0.0, 0.0]))
    texts, labels = _without_copies(texts, labels)
    if len(set(labels)) < 2:
        return tagger
    slices = list(text_slices(pa.array(texts, pa.large_string())))
    chains = [_chains(s) for s in slices]
    label = np.array(labels)
    per_slice = [label[s.first_row: s.first_row + len(s)] for s in slices]
    wholes, openings = [c.hashes for c in chains], [c.features[1] for c in chains]
    toxic_words, toxic_openings = (_toxic_signs(signs, chains, per_slice) for signs in (wholes, openings))
    targets = [
        ((np.isin(whole, toxic_words) | np.isin(opening, toxic_openings)) & (lab[c.text] == 1)).astype(float)[c.order]
        for whole, opening, c, lab in zip(wholes, openings, chains, per_slice)
    ]
    features = [c.features[:, c.order] for c in chains]

    squares, move_squares, bias_square = np.full(WEIGHTS, 1e-3), np.full((2, 2), 1e-3), 1e-3
    for _ in range(ROUNDS):
        slope, move_slope, bias_slope = -0.02 * tagger.weights, -0.02 * tagger.moves, 0.0
        for part, feature, target in zip(chains, features, targets):
            scores = tagger.weights[feature].sum(0) + tagger.bias
            forward, backward = _marginals(scores, part.counts, tagger.moves)
            error = target - _sigmoid(forward + backward)
            for row in feature:
                slope += np.bincount(row, error, WEIGHTS)
            bias_slope += error.sum()
            edges = np.r_[0, np.cumsum(part.counts)]
            later = np.arange(edges[1] if len(part.counts) else 0, len(scores))
            earlier = later - np.repeat(part.counts[:-1], part.counts[1:])
            after = scores[later] + backward[later]
            joint = np.stack([np.stack([i * forward[earlier] + tagger.moves[i, j] + j * after for j in (0, 1)]) for i in (0, 1)])
            joint = np.exp(joint - joint.max((0, 1)))
            joint /= joint.sum((0, 1))
            for i in (0, 1):
                for j in (0, 1):
                    move_slope[i, j] += ((target[earlier] == i) & (target[later] == j)).sum() - joint[i, j].sum()
        squares += slope**2
        move_squares += move_slope**2
        bias_square += bias_slope**2
        tagger.weights += 0.5 * slope / np.sqrt(squares)
        tagger.moves += 0.2 * move_slope / np.sqrt(move_squares)
        tagger.bias += 0.2 * bias_slope / np.sqrt(bias_square)

    terms = np.concatenate([_document_terms(tagger.words(c), c.text, len(s)) for c, s in zip(chains, slices)])
    fitted = np.zeros(3)
    for _ in range(30):  # Newton steps of a slightly damped logistic regression
        p = _sigmoid(terms @ fitted)
        curve = (terms * (p * (1 - p))[:, None]).T @ terms + 0.01 * np.eye(3)
        fitted += np.linalg.solve(curve, terms.T @ (label - p) - 0.01 * fitted)
    share = label.mean()
    fitted[0] += np.log((toxic_share + 1e-6) / (1 - toxic_share + 1e-6)) - np.log(share / (1 - share))
    tagger.document = fitted
    return tagger


def fit_on(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> Tagger:
    """Fit a tagger on a bounded sample of the labelled documents: the first of each label in the order of their hashed ids."""
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    share = labels.agg(F.avg("label")).first()[0] or 0.0
    pick = lambda value, n: labels.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(n)
    chosen = F.broadcast(pick(0, OTHER_DOCUMENTS).union(pick(1, TOXIC_DOCUMENTS)))
    rows = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .where(F.octet_length("text").between(1, TRAINING_BYTES)).join(chosen, "id").select("id", "text", "label").toPandas()
    ).sort_values(["id", "text"])
    return train_tagger(rows["text"].tolist(), rows["label"].astype(int).tolist(), float(share))


def score_toxicity(docs: DataFrame, tagger: Tagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per input row: the id, score (0 to 1), predicted (1 from a score of 0.7 on) and toxic spans.

    A span is a run of neighbouring words that are likelier toxic than not, as positions of its first
    character and after its last. The whole text is read and nothing but the text counts. Null and
    empty texts are scored like a text without toxic words and have no spans.
    """
    tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tagger.value
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                chains = _chains(texts)
                toxic = model.words(chains)
                scores = _sigmoid(_document_terms(toxic, chains.text, len(texts)) @ model.document)
                spans: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
                hits = np.flatnonzero(toxic >= 0.5)
                if len(hits):
                    characters = np.r_[0, np.cumsum((texts.data & 0xC0) != 0x80)]
                    for hit in hits.tolist():
                        text = int(chains.text[hit])
                        begin, end = (int(characters[x] - characters[texts.bounds[text]]) for x in (chains.starts[hit], chains.ends[hit]))
                        if spans[text] and hit - 1 == last:
                            spans[text][-1]["end"] = end
                        else:
                            spans[text].append({"start": begin, "end": end})
                        last = hit
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), pa.array(scores), pa.array((scores >= TOXIC_FROM).astype(np.int32)), pa.array(spans, kind)],
                    ["id", "score", "predicted", "spans"],
                )

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {docs.schema['id'].dataType.simpleString()}, score double, predicted int, spans array<struct<start:int,end:int>>"
    return docs.mapInArrow(score, schema).withColumnRenamed("id", id_column)


def held_out(id_column: str = "doc_id"):
    """Whether a document's label is kept back from training: one in three, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all `documents`, learned from the `labels` that are not held out."""
    docs = load_table(spark, tables, "documents")
    tagger = fit_on(docs, load_table(spark, tables, "labels").where(~held_out()))
    return score_toxicity(docs, tagger).select("doc_id", held_out().alias("held_out"), "score", "predicted", "spans")
