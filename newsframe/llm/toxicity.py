"""Toxic documents and the sentences that make them so, learned from document labels alone.

Multiple-instance learning: a document is a bag of sentences, each with a probability of
being offensive given by its words. A noisy-or joins them: a document is toxic unless every
sentence is harmless. Only documents are labelled, so the word weights are fitted through
the noisy-or, and afterwards tell which sentences offend.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.llm.words import slices, split_words
from newsframe.session import materialize

#: Labelled documents that the model is fitted on at most, chosen by a hash of their id.
MOST_LABELLED = 100_000
#: A word may make a sentence offensive if it is in this many labelled documents, and these are toxic so many times as
#: often as all are, and more often by so many standard deviations. Words that merely go with long texts don't pass.
LEAST_DOCUMENTS = 5
LEAST_RATIO = 2.0
LEAST_DEVIATION = 5.0
#: Words in the model at most, those of the largest deviation.
MOST_WORDS = 20_000
#: Weight of the squared word weights in the loss.
PENALTY = 0.1
#: Besides whole words, the model knows longer words by their first letters, so that inflected and compound forms of an insult share evidence.
BEGINNINGS = (3, 4, 5, 6, 7)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SENTENCE_END = "[.!?…。]['\")\\]”’»]*$"
PUNCTUATION = ".,;:!?…。'\"()[]{}<>“”‘’«»*%$&#|-_~"


@dataclass
class ToxicityModel:
    """Weights of words in a sentence, its log odds without any of them, and those of a document without cause."""

    words: list[str]
    weights: np.ndarray
    bias: float
    leak: float


@dataclass
class Sentences:
    """Words of a batch of texts: their normalised forms, the form of each word, and its sentence and text."""

    forms: pa.Array
    form: np.ndarray
    sentence: np.ndarray
    text_of: np.ndarray
    counts: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Cut whole texts into sentences, which end with a line or behind a word with a closing mark."""
    lines = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), "\n")
    words, line_ends = split_words(lines.flatten())
    coded = words.dictionary_encode()
    code = coded.indices.to_numpy()
    closing = pc.match_substring_regex(coded.dictionary, SENTENCE_END).to_numpy(zero_copy_only=False).astype(bool)
    begins = np.zeros(len(words) + 1, bool)
    begins[0] = True
    begins[line_ends] = True
    begins[1:] |= closing[code]
    begins = begins[:-1]
    text_ends = line_ends[lines.offsets.to_numpy()[1:] - lines.offsets[0].as_py() - 1] if len(texts) else np.empty(0, np.int64)
    text_of_word = np.repeat(np.arange(len(texts)), np.diff(text_ends, prepend=0))
    text_of = text_of_word[begins]
    forms = pc.utf8_trim(pc.utf8_lower(coded.dictionary.cast(pa.string())), characters=PUNCTUATION).dictionary_encode()
    return Sentences(forms.dictionary, forms.indices.to_numpy()[code], np.cumsum(begins) - 1, text_of, np.bincount(text_of, minlength=len(texts)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """A model fitted on the documents that ``labels`` marks 0 or 1.

    At most ``MOST_LABELLED`` labels are used. A document labelled both ways is toxic; NULL
    labels and ids are left out; repeated rows of a document each count. Each step of the fit
    is one pass over a table that holds, for every labelled document, the model's words in its
    sentences. Without labels of both kinds all documents get the same score.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(F.col(label_col).cast("int")).alias("__toxic"))
    known = materialize(known.orderBy(F.xxhash64(id_col), id_col).limit(MOST_LABELLED))
    labelled = docs.select(id_col, text_col).join(F.broadcast(known), id_col).select(F.col(text_col).alias("text"), F.col("__toxic").alias("toxic"))
    words = _telling_words(labelled)
    bags = materialize(labelled.mapInArrow(lambda b: _bags(b, pa.array(words, pa.string())), "toxic int, plain bigint, features array<int>, ends array<int>").hint("rebalance"))
    size = len(words)

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        parts = [np.array(row.part) for row in bags.mapInArrow(lambda b: _loss(b, x), "part array<double>").collect()]
        total = np.sum(sorted(parts, key=tuple), axis=0) if parts else np.zeros(size + 3)
        total[0] += PENALTY * (x[:size] ** 2).sum()
        total[1 : size + 1] += 2 * PENALTY * x[:size]
        return total[0], total[1:]

    x = minimize(loss, np.concatenate([np.full(size, 0.5), [-7.0, -3.0]]))
    return ToxicityModel(words, x[:size], x[size], x[size + 1])


def _telling_words(labelled: DataFrame) -> list[str]:
    """Words whose documents are labelled toxic clearly more often than others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                toxic = part.column("toxic").to_numpy()
                s = split_sentences(part.column("text"))
                texts, forms = np.divmod(np.unique(s.text_of[s.sentence] * max(1, len(s.forms)) + s.form), max(1, len(s.forms)))
                for keys in _keys(s.forms):
                    coded = keys.dictionary_encode()
                    size = max(1, len(coded.dictionary))
                    key = pc.fill_null(coded.indices, -1).to_numpy()[forms]
                    text, key = np.divmod(np.unique(texts[key >= 0] * size + key[key >= 0]), size)
                    documents = np.bincount(key, minlength=len(coded.dictionary))
                    marked = np.bincount(key, toxic[text], len(coded.dictionary)).astype(np.int64)
                    often = documents > 0
                    yield pa.RecordBatch.from_arrays([coded.dictionary.filter(pa.array(often)), pa.array(documents[often]), pa.array(marked[often])], ["word", "n", "marked"])
                # the row without a word counts the documents
                yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.string()), pa.array([len(toxic)]), pa.array([toxic.sum()], pa.int64())], ["word", "n", "marked"])

    counts = labelled.mapInArrow(count, "word string, n bigint, marked bigint").groupBy("word").agg(F.sum("n").alias("n"), F.sum("marked").alias("marked"))
    counts = materialize(counts.where(F.col("word").isNull() | (F.col("n") >= LEAST_DOCUMENTS)))
    all_docs = counts.where("word is null").first()
    if all_docs is None or not 0 < all_docs.marked < all_docs.n:
        return []
    share = all_docs.marked / all_docs.n
    spread = F.sqrt(F.col("n") * share * (1 - share) * F.greatest(F.lit(1.0), all_docs.n - F.col("n")) / all_docs.n)
    deviation = (F.col("marked") - F.col("n") * share) / spread
    found = counts.where("word <> ''").withColumn("d", deviation).where((F.col("d") >= LEAST_DEVIATION) & (F.col("marked") >= LEAST_RATIO * share * F.col("n")))
    telling = sorted((row.n, row.marked, row.word) for row in found.orderBy(F.desc("d"), "word").limit(MOST_WORDS).collect())
    # a beginning that stands in no other documents than the next longer one says no more than that
    longer = telling[1:] + [(0, 0, "")]
    return [word for (n, marked, word), after in zip(telling, longer) if not (word.endswith("*") and after[:2] == (n, marked) and after[2].startswith(word[:-1]))]


def _keys(forms: pa.Array) -> Iterator[pa.Array]:
    """What the model may know each word form by: itself, and the beginnings of longer ones (else NULL)."""
    yield forms
    for n in BEGINNINGS:
        longer = pc.greater(pc.utf8_length(forms), n)
        yield pc.if_else(longer, pc.binary_join_element_wise(pc.utf8_slice_codeunits(forms, 0, n), "*", ""), None)


def _features(s: Sentences, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sentence and model word of every different pair of them that occurs, in order."""
    size, pairs = max(1, len(words)), []
    for keys in _keys(s.forms):
        known = pc.fill_null(pc.index_in(keys, words), -1).to_numpy()[s.form]
        pairs.append(s.sentence[known >= 0] * size + known[known >= 0])
    return np.divmod(np.unique(np.concatenate(pairs)), size)


def _bags(batches: Iterator[pa.RecordBatch], words: pa.Array) -> Iterator[pa.RecordBatch]:
    """Per document: its label, how many sentences have no word of the model, and the words of the others, with the end of each sentence."""
    for batch in batches:
        for part in slices(batch, "text"):
            s = split_sentences(part.column("text"))
            sentence, feature = _features(s, words)
            told, ends = np.unique(sentence, return_index=True)
            ends = np.append(ends[1:], len(sentence))[: len(told)]
            sentences = np.bincount(s.text_of[told], minlength=part.num_rows)
            features = np.bincount(s.text_of[sentence], minlength=part.num_rows)
            cuts = lambda sizes: pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            within = ends - np.repeat(np.cumsum(features) - features, sentences)
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic"), pa.array(s.counts - sentences), pa.ListArray.from_arrays(cuts(features), pa.array(feature, pa.int32())), pa.ListArray.from_arrays(cuts(sentences), pa.array(within, pa.int32()))],
                ["toxic", "plain", "features", "ends"])


def _loss(batches: Iterator[pa.RecordBatch], x: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Negative log likelihood of a part of the bags, followed by its gradient."""
    weights, bias, leak = x[:-2], x[-2], x[-1]
    total = np.zeros(len(x) + 1)
    for batch in batches:
        toxic, plain = batch.column("toxic").to_numpy() == 1, batch.column("plain").to_numpy()
        feature = batch.column("features").flatten().to_numpy()
        lengths = lambda name: pc.list_value_length(batch.column(name)).to_numpy()
        ends = batch.column("ends").flatten().to_numpy() + np.repeat(np.cumsum(lengths("features")) - lengths("features"), lengths("ends"))
        sentence = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        text_of = np.repeat(np.arange(len(toxic)), lengths("ends"))
        logit = bias + np.bincount(sentence, weights[feature], len(ends))
        harmless = -softplus(leak) - plain * softplus(bias) - np.bincount(text_of, softplus(logit), len(toxic))
        marked = np.log(np.maximum(-np.expm1(harmless), 1e-300))
        total[0] -= np.where(toxic, marked, harmless).sum()
        # derivative by the log probability that the document is harmless
        slope = np.where(toxic, np.exp(harmless - marked), -1.0)
        by_logit = -slope[text_of] * sigmoid(logit)
        total[1:-2] += np.bincount(feature, by_logit[sentence], len(weights))
        total[-2] += by_logit.sum() - (slope * plain).sum() * sigmoid(bias)
        total[-1] -= slope.sum() * sigmoid(leak)
    yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["part"])


def softplus(x):
    return np.logaddexp(0.0, x)


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -700, 700)))


def minimize(f: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, most_steps: int = 40, kept: int = 8) -> np.ndarray:
    """A minimum of ``f``, which gives a value and gradient, by limited-memory quasi-Newton steps."""
    value, slope = f(x)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(most_steps):
        step, parts = slope.copy(), []
        for s, y in reversed(moves):
            parts.append((s @ step) / (s @ y))
            step -= parts[-1] * y
        step *= (moves[-1][0] @ moves[-1][1]) / (moves[-1][1] @ moves[-1][1]) if moves else 1.0 / max(1.0, np.abs(slope).max())
        for (s, y), part in zip(moves, reversed(parts)):
            step += (part - (y @ step) / (s @ y)) * s
        size, before = 1.0, value
        while True:
            new_value, new_slope = f(x - size * step)
            if new_value <= value - 1e-4 * size * (slope @ step) or size < 1e-4:
                break
            size /= 4
        if new_value >= value:
            return x
        move = (-size * step, new_slope - slope)
        if move[0] @ move[1] > 0:
            moves = [*moves, move][-kept:]
        x, value, slope = x + move[0], new_value, new_slope
        if before - value < 1e-5 * max(1.0, abs(value)):
            break
    return x


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``score`` and offending ``sentences`` of every row of ``docs``.

    ``score`` is the probability that the whole text is toxic; a NULL or blank text gets
    that of a document without cause. ``sentences`` lists ``start``, ``end`` (code points,
    end exclusive) and ``score`` of the sentences that are more likely offensive than not,
    and of a toxic text at least the likeliest one.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.array(model.words, pa.string())
        for batch in batches:
            for part in slices(batch, "text"):
                s = split_sentences(part.column("text"))
                sentence, feature = _features(s, words)
                logit = model.bias + np.bincount(sentence, model.weights[feature], len(s.text_of))
                harmless = -softplus(model.leak) - np.bincount(s.text_of, softplus(logit), part.num_rows)
                scores = -np.expm1(harmless)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores), pa.array(_located(part.column("text"), s, sigmoid(logit), scores), SPANS)], ["id", "score", "sentences"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(score, f"id {kind}, score double, sentences array<struct<start: bigint, end: bigint, score: double>>")
    return scored.withColumnRenamed("id", id_col)


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def _located(texts: pa.Array, s: Sentences, chance: np.ndarray, scores: np.ndarray) -> list[list[dict]]:
    """Places of the offending sentences; only texts that have some are looked through again."""
    found: list[list[dict]] = [[] for _ in scores]
    first_word = np.searchsorted(s.sentence, np.arange(len(chance) + 1))
    first_sentence = np.concatenate([[0], np.cumsum(s.counts)])
    for text in np.union1d(s.text_of[chance >= 0.5], np.flatnonzero((scores >= 0.5) & (s.counts > 0))):
        own = np.arange(first_sentence[text], first_sentence[text + 1])
        places = [m.span() for m in WORD.finditer(texts[int(text)].as_py())]
        start = first_word[own[0]]
        for i in own[(chance[own] >= 0.5) | (own == own[chance[own].argmax()])]:
            found[text].append({"start": places[first_word[i] - start][0], "end": places[first_word[i + 1] - start - 1][1], "score": chance[i]})
    return found
