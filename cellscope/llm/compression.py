"""Toxicity by compression distance, with one zstandard dictionary per class and language.

Each dictionary holds the words that are frequent in the labelled texts of its
class. A window that compresses clearly better with the toxic dictionary
resembles toxic text. Windows are single words between a fixed opening and
closing, which let the compressor use short matches, inflected forms of known
words included; equal windows are compressed once. The share of such windows
that best parts the sample of a language is its threshold. A text's language is
recognised by its own function words; no column but the text takes part.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cellscope.llm.divergence import COMMON_WORDS
from cellscope.llm.labelled import held_out, sample_rows, score_texts
from cellscope.llm.storage import tell_workers_package
from cellscope.llm.words import hash_words, slices, text_buffer

SAMPLE_TEXTS = 4000
# Shares of the toxic and of the ordinary texts in which a word is frequent, and the
# texts it needs at least. The lower ordinary share keeps words of both classes, whose
# counts differ by chance, from being in the toxic dictionary alone.
TOXIC_SHARE, ORDINARY_SHARE, LEAST_TEXTS = 0.1, 0.03, 3
# Bytes a window must save to count as toxic.
SAVED_BYTES = 4
# Bytes of a dictionary at most; the compressor's tables hold all of it.
DICTIONARY_BYTES = 600_000
# Languages with fewer toxic labels, and texts of no known language, are judged by
# dictionaries of all texts. They hold every word of LEAST_TEXTS texts, whatever its share,
# since no word is frequent across languages.
LEAST_TOXIC = 10
# Windows start with bytes that both dictionaries end with and close with bytes
# that neither has, because the compressor neither stores tiny gains nor
# searches the last eight bytes.
OPENING, CLOSING = bytes(range(128, 176)), bytes(range(180, 190))
SHORTEST_WORD = 3
REMEMBERED = 1 << 19
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def frequent_words(texts: list[bytes], share: float) -> list[bytes]:
    """Words that occur in at least ``share`` of the texts, the most frequent last."""
    counts = Counter()
    for text in texts:
        counts.update({w for w in _WORD.findall(text) if len(w) >= SHORTEST_WORD})
    least = max(LEAST_TEXTS, share * len(texts))
    return [w for n, w in sorted((n, w) for w, n in counts.items() if n >= least)]


class CompressionClassifier:
    """Two dictionaries and a threshold; the compressors are made once per process."""

    def __init__(self, toxic_words: list[bytes], ordinary_words: list[bytes], threshold: float = 1.0):
        self.threshold = threshold
        self.contents = tuple(b"-" * 8 + b"".join(b" " + w + b"  " for w in words)[-DICTIONARY_BYTES:] + OPENING
                              for words in (toxic_words, ordinary_words))
        self._open()

    def _open(self):
        log = max(18, max(map(len, self.contents)).bit_length())
        parameters = zstandard.ZstdCompressionParameters(
            window_log=log, chain_log=log, hash_log=log, search_log=9, min_match=5, target_length=64,
            strategy=zstandard.STRATEGY_LAZY2, write_checksum=0, write_content_size=0, write_dict_id=0)
        self.toxic, self.ordinary = (zstandard.ZstdCompressor(
            compression_params=parameters, dict_data=zstandard.ZstdCompressionDict(c, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for c in self.contents)
        self.seen: dict[int, bool] = {}

    def __getstate__(self):
        return {"threshold": self.threshold, "contents": self.contents}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._open()

    def is_toxic(self, word: bytes) -> bool:
        window = OPENING + b" " + word + b" " + CLOSING
        return len(self.ordinary.compress(window)) - len(self.toxic.compress(window)) >= SAVED_BYTES

    def toxic_shares(self, texts: pa.Array) -> np.ndarray:
        """The share of toxic windows among the words of every text; 0 without words."""
        shares = []
        for a, b in slices(texts):
            part = texts.slice(a, b - a)
            words, (raw, offsets) = hash_words(part), text_buffer(part)
            hashes, at, back = np.unique(words.hashes, return_index=True, return_inverse=True)
            base = np.repeat(offsets[:-1], np.diff(words.first))
            starts, ends = (base + words.starts)[at], (base + words.ends)[at]
            if len(self.seen) > REMEMBERED:
                self.seen.clear()
            toxic = np.zeros(len(hashes), bool)
            for i in np.flatnonzero(ends - starts >= SHORTEST_WORD):
                key = int(hashes[i])
                if key not in self.seen:
                    self.seen[key] = self.is_toxic(raw[starts[i]:ends[i]].tobytes())
                toxic[i] = self.seen[key]
            hits = np.concatenate([[0], np.cumsum(toxic[back])])
            shares.append((hits[words.first[1:]] - hits[words.first[:-1]]) / np.maximum(np.diff(words.first), 1))
        return np.concatenate(shares) if shares else np.empty(0)

    def score(self, texts: pa.Array) -> np.ndarray:
        """0 without toxic windows, 0.5 at the threshold, towards 1 above it."""
        shares = self.toxic_shares(texts)
        return shares / (shares + self.threshold)


def recognise_languages(texts: pa.Array) -> np.ndarray:
    """For every text the place in COMMON_WORDS of the language it has most words of; -1 without any of them."""
    lists = [hash_words(pa.array(words), lower=True).hashes for words in COMMON_WORDS.values()]
    found = []
    for a, b in slices(texts):
        words = hash_words(texts.slice(a, b - a), lower=True)
        hits = np.stack([np.concatenate([[0], np.cumsum(np.isin(words.hashes, known))]) for known in lists])
        counts = hits[:, words.first[1:]] - hits[:, words.first[:-1]]
        found.append(np.where(counts.any(0), counts.argmax(0), -1))
    return np.concatenate(found) if found else np.empty(0, int)


class LanguageClassifiers:
    """A classifier for each recognised language with enough toxic labels, and one of all texts for the others."""

    def __init__(self, by_language: dict[int, CompressionClassifier], other: CompressionClassifier):
        self.by_language, self.other = by_language, other

    def score(self, texts: pa.Array) -> np.ndarray:
        scores, languages = np.zeros(len(texts)), recognise_languages(texts)
        for language in np.unique(languages):
            rows = np.flatnonzero(languages == language)
            scores[rows] = self.by_language.get(int(language), self.other).score(texts.take(pa.array(rows)))
        return scores


def train(texts: list[bytes], labels: list[int], toxic_share: float = TOXIC_SHARE,
          ordinary_share: float = ORDINARY_SHARE) -> CompressionClassifier:
    """Build both dictionaries and set the threshold that is right most often in both classes."""
    toxic_rows = np.array(labels, int) == 1
    if toxic_rows.all() or not toxic_rows.any():
        return CompressionClassifier([], [])
    model = CompressionClassifier(frequent_words([t for t, x in zip(texts, toxic_rows) if x], toxic_share),
                                  frequent_words([t for t, x in zip(texts, toxic_rows) if not x], ordinary_share))
    shares = model.toxic_shares(pa.array([t.decode() for t in texts], pa.large_string()))
    marks = np.unique(np.concatenate([[0.0], shares]))
    cuts = (marks[1:] + marks[:-1]) / 2
    if len(cuts):
        toxic, ordinary = np.sort(shares[toxic_rows]), np.sort(shares[~toxic_rows])
        right = (1 - np.searchsorted(toxic, cuts) / len(toxic)) + np.searchsorted(ordinary, cuts) / len(ordinary)
        model.threshold = float(cuts[right.argmax()])
    return model


def train_languages(texts: list[bytes], labels: list[int]) -> LanguageClassifiers:
    """Train on the texts of each language apart, and on all of them for the other languages."""
    languages = recognise_languages(pa.array([t.decode() for t in texts], pa.large_string()))
    toxic = Counter(int(lang) for lang, label in zip(languages, labels) if label == 1 and lang >= 0)
    rows = {lang: np.flatnonzero(languages == lang) for lang, n in toxic.items() if n >= LEAST_TOXIC}
    return LanguageClassifiers({lang: train([texts[i] for i in at], [labels[i] for i in at]) for lang, at in rows.items()},
                               train(texts, labels, 0, 0))


def trained_in_task(sample: DataFrame) -> LanguageClassifiers:
    """Train on a small table of ids, texts and labels in one task, so that the driver holds no more than the dictionaries."""
    def run(batches):
        rows = sorted((row_id, text or "", label) for batch in batches for row_id, text, label in zip(*batch.to_pydict().values()))
        model = train_languages([text.encode() for _, text, _ in rows], [label for *_, label in rows])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])
    tell_workers_package(sample.sparkSession)
    trained = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(trained[0]["model"]) if trained else train_languages([], [])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", parts: int = 5, part: int = 0, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """Toxicity scores of all documents by dictionaries built from at most ``sample`` labelled ones.

    Rows whose id has checksum remainder ``part`` modulo ``parts`` are never learnt
    from. NULL and empty texts score 0, as do all texts without toxic labels.
    """
    apart = held_out(id_col, parts, part)
    model = trained_in_task(sample_rows(docs, labels, id_col, text_col, label_col, apart, sample))
    return score_texts(docs, id_col, text_col, model.score, apart.alias("held_out"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               label_col: str = "toxic", parts: int = 5, part: int = 0, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """``docs`` without the rows that :func:`score_toxicity` would predict as toxic, in one pass and without a join."""
    apart = held_out(id_col, parts, part)
    model = trained_in_task(sample_rows(docs, labels, id_col, text_col, label_col, apart, sample))
    place = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column(place)) < 0.5, pa.bool_()))
    tell_workers_package(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)
