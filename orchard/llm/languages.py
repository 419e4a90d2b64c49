"""Language identification of documents that may mix languages.

A model holds the frequency of byte n-grams in every language.  Each word of a
document has a likelihood under each language, the product over its n-grams.
Expectation-maximization finds the proportions of languages that explain the
words best.  Nested sets of the most frequent languages are then compared by
likelihood less a penalty for each language (the Bayesian information
criterion), and the best set is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.batches import pieces
from orchard.llm.hashing import fold_words, word_spans
from orchard.tables import table

GRAM_BYTES = 4
BINS = 1 << 16
MAX_TRAINING_DOCS = 3000  # of each language, chosen by a hash of doc_id
UNDETERMINED = "und"
_EM_STEPS = 8


class LanguageModel(NamedTuple):
    """``log_p[gram, language]`` is the log-probability of a hashed n-gram."""

    languages: list[str]
    log_p: np.ndarray


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of the texts, the first n-gram of each word, and the first word of each text.

    Words are runs of letters, in lower case.  Each byte of a word ends an n-gram
    that does not reach back beyond the word.  The offsets of texts include the end.
    """
    folded = fold_words(data)
    folded[(folded >= 48) & (folded <= 57)] = 0
    starts, ends = word_spans(folded, bounds)
    length = ends - starts
    first = np.cumsum(length) - length
    age = np.arange(int(length.sum())) - np.repeat(first, length)
    at = age + np.repeat(starts, length)
    grams = folded[at].astype(np.uint32)
    for k in range(1, GRAM_BYTES):
        before = folded[np.maximum(at - k, 0)].astype(np.uint32) << np.uint32(8 * k)
        grams |= np.where(age >= k, before, 0).astype(np.uint32)
    return (grams * np.uint32(2654435761)) >> np.uint32(16), first, np.searchsorted(starts, bounds)


def train_language_model(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> LanguageModel:
    """Count n-grams of labelled documents (doc_id, text, lang) in every language.

    Rows without text or lang are left out.  A language with more than
    ``max_docs`` documents is learned from about that many.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").count()
    share = F.least(F.lit(1.0), F.lit(float(max_docs)) / F.col("count"))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for rows, data, bounds in pieces(batches):
            grams, word, text = _grams(data, bounds)
            cuts = np.append(word, len(grams))[text]
            for lang, low, high in zip(rows.column("lang").to_pylist(), cuts[:-1], cuts[1:]):
                own = totals.setdefault(lang, np.zeros(BINS, np.int64))
                own += np.bincount(grams[low:high], minlength=BINS)
        for lang, own in totals.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "gram": seen, "n": own[seen]})

    counts = (
        labelled.join(F.broadcast(sizes), "lang")
        .where(chosen)
        .select("text", "lang")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )  # at most BINS rows for each language
    languages = sorted(counts["lang"].unique())
    n = np.zeros((BINS, len(languages)))
    n[counts["gram"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    smooth = n + 0.05
    return LanguageModel(languages, np.log(smooth / smooth.sum(axis=0)).astype(np.float32))


def _mixtures(likelihood: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Language proportions of each text from the likelihoods of its words.

    ``likelihood`` has a row for each word, scaled so that its greatest value is
    1; text i has the words from ``first[i]`` to ``first[i + 1]``, at least one.
    """
    n_words = np.diff(first)
    owner = np.repeat(np.arange(len(n_words)), n_words)
    n_languages = likelihood.shape[1]

    def step(weights: np.ndarray) -> np.ndarray:
        joint = likelihood * weights[owner]
        joint /= joint.sum(axis=1, keepdims=True)
        return np.add.reduceat(joint, first[:-1], axis=0) / n_words[:, None]

    weights = np.full((len(n_words), n_languages), 1 / n_languages, np.float32)
    for _ in range(_EM_STEPS):
        weights = np.maximum(step(weights), 1e-9).astype(np.float32)

    rank = np.argsort(np.argsort(-weights, axis=1, kind="stable"), axis=1)
    best, chosen = np.full(len(n_words), -np.inf), np.zeros_like(weights)
    for size in range(1, n_languages + 1):
        own = np.where(rank < size, weights, 0)
        own /= own.sum(axis=1, keepdims=True)
        fit = np.add.reduceat(np.log((likelihood * own[owner]).sum(axis=1) + 1e-30), first[:-1])
        fit -= (size - 1) * 0.5 * np.log(n_words + 1.0)
        better = fit > best
        best[better], chosen[better] = fit[better], own[better]
    return chosen


class Found(NamedTuple):
    """The main language of each text, its share of the words, and the shares of all languages."""

    main: list[str]
    score: np.ndarray
    shares: list[list[tuple[str, float]]]


def identify(data: np.ndarray, bounds: np.ndarray, model: LanguageModel) -> Found:
    """Languages of texts given as bytes; ``und`` with a score of 0 for a text without letters."""
    n_texts = len(bounds) - 1
    main, score = [UNDETERMINED] * n_texts, np.zeros(n_texts)
    shares: list[list[tuple[str, float]]] = [[] for _ in main]
    grams, word, text = _grams(data, bounds)
    if len(word) and model.languages:
        fit = np.add.reduceat(model.log_p[grams], word, axis=0)
        likelihood = np.exp(fit - fit.max(axis=1, keepdims=True))
        some = np.flatnonzero(np.diff(text))
        found = _mixtures(likelihood, np.append(text[some], len(word)))
        for k, own in zip(some.tolist(), found):
            top = int(own.argmax())
            main[k], score[k] = model.languages[top], min(float(own[top]), 1.0)
            shares[k] = [(model.languages[i], float(own[i])) for i in np.flatnonzero(own)]
    for k in _without_ascii_letters(data, bounds):
        if not any(map(str.isalpha, data[bounds[k] : bounds[k + 1]].tobytes().decode())):
            main[k], score[k], shares[k] = UNDETERMINED, 0.0, []
    return Found(main, score, shares)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The languages of each text of ``docs`` (doc_id, text); other columns are ignored.

    Returns doc_id; ``lang_pred``, the main language, or ``und`` if the text is null
    or has no letter; ``score``, its share of the words; and ``languages``, the
    shares of all languages of the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in pieces(batches):
            main, score, shares = identify(data, bounds, shared.value)
            languages = pa.array(shares, pa.map_(pa.string(), pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(main), pa.array(score), languages],
                names=["doc_id", "lang_pred", "score", "languages"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, lang_pred string, score double, languages map<string, double>"
    )


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` for which a language is found, alone or in a mixture; all columns stay.

    Texts that are null or without letters have no language and go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in pieces(batches):
            found = identify(data, bounds, shared.value)
            yield rows.filter(pa.array([lang != UNDETERMINED for lang in found.main], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def _without_ascii_letters(data: np.ndarray, bounds: np.ndarray) -> list[int]:
    """Texts whose only letters, if any, are not ASCII."""
    letters = np.concatenate([[0], np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122))])
    return np.flatnonzero(np.diff(letters[bounds]) == 0).tolist()


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model of the documents that are not held out."""
    docs = table(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages"
    )
