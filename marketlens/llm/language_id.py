"""Language identification by multilingual mixture inference.

A document is taken as a mixture of languages and noise. Expectation-maximisation estimates the share of
each language from the likelihoods of the document's byte 4-grams; nested sets of the likeliest languages
are fitted, and the set with the best likelihood after a penalty for each language is chosen. A document
gets further languages for as long as they can improve that value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.store import read_documents, slices, whole_text

GRAMS = 4096  # hashed 4-gram classes
UNKNOWN = "und"
STEPS = 12
TRAINING_ROWS = 1_000_000


@dataclass
class LanguageModel:
    """The languages, and for each (and for noise, last) the probability of every 4-gram class."""
    languages: list[str]
    chances: np.ndarray


def gram_classes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 4-gram classes of ``texts`` (lower-cased, padded with spaces), and the text that each belongs to."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), "  ", "")
    sizes = pc.binary_length(padded).to_numpy(zero_copy_only=False).astype(np.int64)
    raw = np.frombuffer(b"".join(padded.cast(pa.binary()).to_pylist()), np.uint8).astype(np.uint32)
    grams = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
    owner = np.repeat(np.arange(len(sizes)), sizes)[:len(grams)]
    inside = np.ones(len(raw), bool)
    for k in (1, 2, 3):  # windows that reach into the next text
        inside[np.cumsum(sizes) - k] = False
    inside = inside[:len(grams)]
    return (grams[inside] * np.uint32(2654435761)) >> np.uint32(20), owner[inside]


def gram_counts(texts: pa.Array) -> np.ndarray:
    classes, owner = gram_classes(texts)
    return np.bincount(owner * GRAMS + classes, minlength=len(texts) * GRAMS).reshape(len(texts), GRAMS)


def fit_languages(docs: DataFrame, text: str = "text", language: str = "lang",
                  rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn 4-gram frequencies per language from labelled documents.

    At most about ``rows`` labelled documents are used, a random share of all of them when there are more.
    Rows with a null language or text do not count."""
    labelled = docs.select(F.col(language).cast("string").alias("lang"), F.col(text).cast("string").alias("text")
                           ).where("lang is not null and text is not null")
    total = labelled.count()
    if total > rows:
        labelled = labelled.sample(rows / total, seed=1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text", 4 << 20):
            classes, owner = gram_classes(batch.column("text"))
            coded = batch.column("lang").dictionary_encode()
            of = coded.indices.to_numpy()[owner]
            for k, name in enumerate(coded.dictionary.to_pylist()):
                sums[name] = sums.get(name, 0) + np.bincount(classes[of == k], minlength=GRAMS)
        for name, sum_ in sums.items():
            used = np.flatnonzero(sum_)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(used), "gram": used.astype(np.int32), "n": sum_[used]})

    cells = labelled.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = cells.collect()  # languages x classes
    languages = sorted({r["lang"] for r in found})
    counts = np.full((len(languages) + 1, GRAMS), 0.5)
    for r in found:
        counts[languages.index(r["lang"]), r["gram"]] += r["n"]
    return LanguageModel(languages, counts / counts.sum(1, keepdims=True))


def infer_shares(counts: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Shares of each language and of noise (last) in documents with the given 4-gram counts."""
    counts = counts.astype(np.float32)
    chances = model.chances.astype(np.float32)

    def maximise(counts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total = np.maximum(counts.sum(1, keepdims=True), 1)
        for _ in range(STEPS):
            shares = shares * ((counts / np.maximum(shares @ chances, 1e-30)) @ chances.T) / total
            shares = shares / np.maximum(shares.sum(1, keepdims=True), 1e-30)
        return shares, (counts * np.log(np.maximum(shares @ chances, 1e-30))).sum(1)

    known = len(model.languages)
    every, most = maximise(counts, np.full((len(counts), known + 1), 1 / (known + 1), np.float32))
    place = np.argsort(np.argsort(-every[:, :known], axis=1, kind="stable"), axis=1)  # 0: the largest share
    penalty = np.log(np.maximum(counts.sum(1), 1) + 1)
    best, best_value = every.copy(), np.full(len(counts), -np.inf)
    open_ = np.arange(len(counts))
    for size in range(1, known + 1):
        chosen = np.column_stack([place[open_] < size, np.ones(len(open_), bool)])
        shares, likelihood = maximise(counts[open_], (chosen / chosen.sum(1, keepdims=True)).astype(np.float32))
        value = likelihood - size * penalty[open_]
        better = value > best_value[open_]
        best[open_[better]], best_value[open_[better]] = shares[better], value[better]
        # No set is likelier than all languages together, so some documents cannot gain from a larger one.
        open_ = open_[better | (most[open_] - (size + 1) * penalty[open_] > best_value[open_])]
        if not len(open_):
            break
    return best


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``document``, with lang_pred, score and languages.

    ``lang_pred`` has the largest share of the text, ``score`` is that share (0 to 1), and ``languages``
    are all found ones. A text that is null or has no letter, and any text for a model without languages,
    is ``und`` with score 0. Input columns stay inside ``document``, so their names cannot clash."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, "_text", 1 << 20):
            texts = batch.column("_text")
            lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            names, scores, sets = [UNKNOWN] * len(texts), np.zeros(len(texts)), [[] for _ in texts]
            if model.languages and lettered.any():
                shares = infer_shares(gram_counts(texts), model)[:, :-1].astype(float)
                top = shares.argmax(1)
                scores = np.where(lettered, np.clip(shares.max(1), 0, 1), 0.0)
                names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(top, lettered)]
                sets = [[model.languages[k] for k in np.flatnonzero(row > 0.01)] if ok else []
                        for row, ok in zip(shares, lettered)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(names), pa.array(scores), pa.array(sets, pa.list_(pa.string()))],
                names=["document", "lang_pred", "score", "languages"])

    packed = docs.select(F.struct("*").alias("document"), whole_text(text).alias("_text"))
    kind = packed.schema["document"].dataType.simpleString()
    return packed.mapInArrow(predict, f"document {kind}, lang_pred string, score double, languages array<string>")


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter that is never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model of the documents outside the held-out quarter."""
    docs = read_documents(spark, folder)
    model = fit_languages(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text").withColumn("held_out", held_out()).select(
        "doc_id", "held_out", "text"), model).select("document.doc_id", "document.held_out", "lang_pred", "score")
