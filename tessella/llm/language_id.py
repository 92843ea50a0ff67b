"""Tell the language of a text from the pieces of a fixed public vocabulary, over all ways to cut its words.

Each language has a probability for every piece of a SentencePiece vocabulary.  The probability of a word is the sum,
over all its segmentations into pieces, of the product of their probabilities; a forward pass along the word computes
it.  A text is scored by the product over its words, and its language is the one with the greatest.

Words are runs of letters in lower case; all else in a text says nothing here.  A run of more than 24 letters, as in
scripts without spaces, is cut every 24 letters.  The piece probabilities come from expectation maximisation on the
words of at most ``documents_each`` documents per language, drawn by a hash of their text.

A null text, or one without a letter, has the language ``und`` and score 0, as has every text if nothing could be
learned.  Ties go to the language that sorts first.  Texts without a known language are not learned from.
Repeated rows are judged alike.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .byte_hash import SubstringHash
from .common import land, map_batches, table

#: documents of each language that the piece probabilities are fitted on, about
DOCUMENTS_EACH = 2_000
PASSES = 3
LONGEST = 24
#: what marks the start of a word in the vocabulary
START = "▁"
#: probability of a letter that no piece covers, in every language
UNKNOWN = 1e-9
#: how many pieces of the average language are added to what was counted of each
PRIOR = 1_000.0
#: words scored and letters read at a time; words whose scores a task keeps
WORDS_AT_ONCE, LETTERS_AT_ONCE, WORDS_KEPT = 20_000, 1 << 20, 1_000_000
#: documents read at a time
ROWS_AT_ONCE = 500
#: high bits of a hash that tell most other strings from pieces
SIEVE_BITS = 20
UNDETERMINED = "und"


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(k).isalpha() for k in range(0x110000)), bool, 0x110000)


@dataclass(frozen=True)
class Words:
    """The words of a stretch of texts: where they lie in ``codes``, the text of each, and a hash of each."""

    codes: np.ndarray
    start: np.ndarray
    length: np.ndarray
    text: np.ndarray
    hashes: np.ndarray

    def spelled(self, at: np.ndarray) -> np.ndarray:
        """Code points of words of equal length, a row each."""
        return self.codes[self.start[at][:, None] + np.arange(self.length[at[0]])]


def find_words(texts: list[str | None]) -> Iterator[Words]:
    """All words of ``texts``, a bounded number of letters at a time."""
    lowered = [(text or "").lower() for text in texts]
    ends = np.cumsum([len(text) + 1 for text in lowered])
    codes = _codes(" ".join(lowered) + " ")
    inside = np.concatenate([[False], _letters()[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, length = edges[::2], edges[1::2] - edges[::2]
    parts = -(-length // LONGEST)
    if (parts > 1).any():
        step = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * LONGEST
        start, length = np.repeat(start, parts) + step, np.minimum(np.repeat(length, parts) - step, LONGEST)
    text = np.searchsorted(ends, start, "right")
    first = 0
    while first < len(start):
        last = np.searchsorted(start, start[first] + LETTERS_AT_ONCE)
        low, now = start[first], slice(first, last)
        near = codes[low:start[last - 1] + length[last - 1]]
        hashes = SubstringHash(near).of(start[now] - low, start[now] - low + length[now])
        yield Words(near, start[now] - low, length[now], text[now], hashes)
        first = last


@dataclass(frozen=True)
class Pieces:
    """The vocabulary's letter pieces: sorted hashes, their high bits, and the length of the longest."""

    hashes: np.ndarray
    sieve: np.ndarray
    longest: int

    @classmethod
    def read(cls, path: str) -> Pieces:
        """The pieces of a SentencePiece model that words in lower case can contain."""
        model = SentencePieceProcessor(model_file=path)
        pieces = {model.id_to_piece(k) for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_byte(k))}
        by_length = defaultdict(list)
        for piece in pieces:
            if piece == piece.lower() and (piece == START or piece.removeprefix(START).isalpha()):
                by_length[len(piece)].append(piece)
        hashes = [SubstringHash(_codes("".join(p)).reshape(-1, n)).of(np.zeros(len(p), int), np.full(len(p), n), np.arange(len(p)))
                  for n, p in by_length.items()]
        known = np.unique(np.concatenate(hashes))
        sieve = np.zeros(1 << SIEVE_BITS, bool)
        sieve[known >> np.uint64(64 - SIEVE_BITS)] = True
        return cls(known, sieve, max(by_length))

    def cuts(self, words: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """For words of equal length, by start and end: each word's piece there, or the number of pieces if there is none."""
        codes = np.insert(words, 0, ord(START), axis=1)
        hashes, rows, found = SubstringHash(codes), np.arange(len(words)), {}
        for end in range(1, codes.shape[1] + 1):
            for start in range(max(0, end - self.longest), end):
                key = hashes.of(np.full(len(words), start), np.full(len(words), end), rows)
                likely = np.flatnonzero(self.sieve[key >> np.uint64(64 - SIEVE_BITS)])
                at = np.minimum(np.searchsorted(self.hashes, key[likely]), len(self.hashes) - 1)
                found[start, end] = np.full(len(words), len(self.hashes))
                found[start, end][likely] = np.where(self.hashes[at] == key[likely], at, len(self.hashes))
        return found


def _by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of words of equal length, a bounded number at a time."""
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield from np.array_split(at, -(-len(at) // WORDS_AT_ONCE))


def _arc(table: np.ndarray, pieces: np.ndarray, start: int, end: int) -> np.ndarray:
    """Probability of each word's piece, by language; a single letter without one has the floor."""
    found = table[pieces]
    return np.maximum(found, UNKNOWN) if end == start + 1 else found


def word_scores(words: Words, chosen: np.ndarray, pieces: Pieces, table: np.ndarray) -> np.ndarray:
    """Log probability in each language of the ``chosen`` words, summed over all segmentations.

    ``table`` has a row per piece and one of zeros, and a column per language.
    """
    scores = np.zeros((len(chosen), table.shape[1]))
    for at in _by_length(words.length[chosen]):
        cuts = pieces.cuts(words.spelled(chosen[at]))
        n = max(end for _, end in cuts)
        forward = np.zeros((n + 1, len(at), table.shape[1]))
        forward[0] = 1
        for (start, end), piece in cuts.items():
            forward[end] += forward[start] * _arc(table, piece, start, end)
        scores[at] = np.log(forward[n])
    return scores


def expected_pieces(words: list[str], counts: np.ndarray, pieces: Pieces, column: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``words``, seen ``counts`` times, under one language's ``column`` of the table."""
    table, total = column[:, None], np.zeros(len(column))
    for at in _by_length(np.fromiter(map(len, words), int, len(words))):
        cuts = pieces.cuts(_codes("".join(words[k] for k in at)).reshape(len(at), -1))
        n = max(end for _, end in cuts)
        arcs = {cut: _arc(table, piece, *cut)[:, 0] for cut, piece in cuts.items()}
        forward, backward = np.zeros((n + 1, len(at))), np.zeros((n + 1, len(at)))
        forward[0] = backward[n] = 1
        for (start, end), p in arcs.items():
            forward[end] += forward[start] * p
        for (start, end), p in reversed(arcs.items()):
            backward[start] += p * backward[end]
        for (start, end), p in arcs.items():
            weight = forward[start] * p * backward[end] / forward[n] * counts[at]
            total += np.bincount(cuts[start, end], weight, len(column))
    total[-1] = 0
    return total


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, the vocabulary, and the probability of every piece in every language."""

    languages: list[str]
    pieces: Pieces
    table: np.ndarray


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words of each language within a batch."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in np.unique(langs):
            texts = batch.column("text").filter(pa.array(langs == lang)).to_pylist()
            for words in find_words(texts):
                _, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
                spelled = [words.codes[words.start[k]:words.start[k] + words.length[k]].tobytes().decode("utf-32-le", "replace")
                           for k in first]
                yield pa.record_batch([pa.array([lang] * len(n), pa.string()), pa.array(spelled, pa.string()), pa.array(n)],
                                      names=["lang", "word", "n"])


def fit_languages(docs: DataFrame, vocabulary: str, documents_each: int = DOCUMENTS_EACH) -> LanguageModel:
    """Learn piece probabilities from documents (text, lang), with the vocabulary of the SentencePiece model file.

    The model comes to the driver; it has one number for each piece and language, whatever the corpus.
    """
    pieces = Pieces.read(vocabulary)
    known = docs.where("text is not null and lang is not null").select("lang", "text")
    share = known.groupBy("lang").agg((F.lit(documents_each) / F.count(F.lit(1))).alias("share"))
    # one row per language, and no text has to move
    drawn = known.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    words = land(map_batches(drawn.select("lang", "text"), _tally, "lang string, word string, n bigint")
                 .groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    # few words make a small table, which Spark would read in one task
    words = words.repartition(docs.sparkSession.sparkContext.defaultParallelism, "lang", "word")
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    size = len(pieces.hashes)
    table = np.full((size + 1, len(languages)), 1 / size)
    table[size] = 0
    column = {lang: k for k, lang in enumerate(languages)}
    for _ in range(PASSES if languages else 0):
        before = table

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = {}
            for batch in batches:
                langs = np.array([column[x] for x in batch.column("lang").to_pylist()])
                spelled, counts = np.array(batch.column("word").to_pylist(), object), batch.column("n").to_numpy()
                for k in np.unique(langs):
                    of = langs == k
                    found = expected_pieces(list(spelled[of]), counts[of], pieces, before[:, k])
                    totals[k] = totals.get(k, 0) + found
            for k, total in totals.items():
                at = np.flatnonzero(total)
                yield pa.record_batch([pa.array(np.full(len(at), k, np.int64)), pa.array(at), pa.array(total[at])],
                                      names=["language", "piece", "n"])

        sums = map_batches(words, expect, "language bigint, piece bigint, n double").groupBy("language", "piece").agg(
            F.sum("n").alias("n")).toArrow()
        counts = np.zeros_like(table)
        counts[sums["piece"].to_numpy(), sums["language"].to_numpy()] = sums["n"].to_numpy()
        average = (counts / np.maximum(counts.sum(axis=0), 1)).mean(axis=1, keepdims=True) * 0.9 + 0.1 / size
        table = (counts + PRIOR * average) / (counts.sum(axis=0) + PRIOR)
        table[size] = 0
    return LanguageModel(languages, pieces, table)


class Judge:
    """Tells the languages of texts, and keeps the scores of the words it has met, sorted by hash."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._scores = np.zeros(0, np.uint64), np.zeros((0, len(self.model.languages)))

    def _scored(self, words: Words) -> np.ndarray:
        """Scores of all ``words``; every distinct one that is new is looked at once."""
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self._hashes, assume_unique=True)
        if len(self._hashes) + new.sum() > WORDS_KEPT:
            self._forget()
            new[:] = True
        fresh = word_scores(words, first[new], self.model.pieces, self.model.table)
        hashes = np.concatenate([self._hashes, distinct[new]])
        order = np.argsort(hashes, kind="stable")
        self._hashes, self._scores = hashes[order], np.concatenate([self._scores, fresh])[order]
        return self._scores[np.searchsorted(self._hashes, distinct)][which]

    def judge(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text."""
        n, languages = len(texts), self.model.languages
        total, spoken = np.zeros((n, len(languages))), np.zeros(n, bool)
        for words in find_words(texts) if languages else ():
            scores = self._scored(words)
            spoken[words.text] = True
            for k in range(len(languages)):
                total[:, k] += np.bincount(words.text, scores[:, k], n)
        if not spoken.any():
            return [UNDETERMINED] * n, [0.0] * n
        sure = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return ([languages[k] if s else UNDETERMINED for k, s in zip(total.argmax(axis=1), spoken, strict=True)],
                np.where(spoken, sure, 0.0).tolist())


def identify_languages(docs: DataFrame, model: LanguageModel, *columns: str) -> DataFrame:
    """``columns`` of every document with lang_pred and score: the probability of that language, all being equal before."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                langs, scores = judge.judge(batch.column("__text").to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                                 names=[*columns, "lang_pred", "score"])

    rows = docs.select(F.col("text").alias("__text"), *columns)
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[1:])
    return map_batches(rows, identify, f"{kinds}lang_pred string, score double")


def held_out_languages(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): two thirds of the documents, by a checksum of their id, teach the model."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3, F.lit(0))
    marked = docs.select("doc_id", "text", "lang", (fold == 1).alias("held_out"))
    model = fit_languages(marked.where("not held_out"), vocabulary)
    return identify_languages(marked, model, "doc_id", "held_out")


def held_out_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``held_out_languages`` of the table documents, with the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return held_out_languages(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
