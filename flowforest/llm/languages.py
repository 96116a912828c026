"""Language identification by unigram piece models, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word can be
cut into pieces in many ways; its probability in a language is the sum over all of them,
found by a forward pass over its characters. A text's words are scored independently, and
the language with the highest total wins. The piece probabilities are learned by expectation
maximisation on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowforest.llm.text import portions
from flowforest.llm.vocabulary import SPACE_MARK, read_vocabulary

UNDETERMINED = "und"
#: Longer runs of letters are scored in stretches of this length with the space mark that opens
#: each, so that products of piece probabilities stay within the range of doubles.
WORD_CHARS = 40
LETTERS = re.compile(rf"[^\W\d_]{{1,{WORD_CHARS - 1}}}")
UNKNOWN_CHARACTER = 1e-7
CACHED_WORDS = 60_000
SLOT_BITS = 18
STEP, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class PieceModel:
    """Piece probabilities by language: ``probability[piece, language]``.

    The last two rows stand for a character outside the vocabulary and for "no such piece".
    """

    def __init__(self, languages: list[str], pieces: dict[str, int], probability: np.ndarray):
        self.languages, self.pieces, self.probability = languages, pieces, probability
        self.longest = max(map(len, pieces))
        self.unknown, self.none = len(probability) - 2, len(probability) - 1
        # A chained hash table over arrays: the last piece of each slot, and the one before each piece.
        self.hashes = np.array([piece_hash(piece) for piece in pieces], np.uint64)
        self.rows = np.array([*pieces.values()])
        self.latest, self.before = np.full(1 << SLOT_BITS, -1, np.int32), np.full(len(pieces), -1, np.int32)
        for number, slot in enumerate(slots(self.hashes).tolist()):
            self.before[number], self.latest[slot] = self.latest[slot], number

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of the piece with each hash, or ``none``."""
        number = self.latest[slots(hashes)]
        known = np.flatnonzero(number >= 0)
        other = known[self.hashes[number[known]] != hashes[known]]
        while len(other):
            number[other] = self.before[number[other]]
            other = other[number[other] >= 0]
            other = other[self.hashes[number[other]] != hashes[other]]
        return np.where(number >= 0, self.rows[number], self.none)

    def arcs(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For words of one length: (start, end, words with a piece there, its row), by rising start."""
        length = len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length).T.astype(np.uint64)
        for start in range(length):
            hashes = np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(length, start + self.longest) + 1):
                hashes = hashes * STEP + codes[end - 1]
                found = self.find(hashes)
                if end - start == 1:
                    found[found == self.none] = self.unknown
                here = np.flatnonzero(found != self.none)
                if len(here):
                    yield start, end, here, found[here]

    def log_probabilities(self, words: Iterable[str]) -> Iterator[tuple[list[str], np.ndarray]]:
        """Log-probability of every word in every language, in groups of equal word length."""
        for group in by_length(words):
            reach = np.zeros((len(group[0]) + 1, len(group), len(self.languages)))
            reach[0] = 1
            for start, end, here, found in self.arcs(group):
                reach[end, here] += reach[start, here] * self.probability[found]
            yield group, np.log(reach[-1])

    def expected_counts(self, words: pd.DataFrame) -> np.ndarray:
        """Expected uses of every piece, over all segmentations, in rows (word, language, n)."""
        counts = np.zeros_like(self.probability)
        rows = words.groupby(words["word"].str.len())
        for length, group in rows:
            language, weight = group["language"].to_numpy(), group["n"].to_numpy(float)
            arcs = [(*arc, self.probability[arc[3], language[arc[2]]]) for arc in self.arcs(list(group["word"]))]
            before, after = np.zeros((2, length + 1, len(group)))
            before[0] = after[-1] = 1
            for start, end, here, _, p in arcs:
                before[end, here] += before[start, here] * p
            for start, end, here, _, p in reversed(arcs):
                after[start, here] += after[end, here] * p
            weight = weight / before[-1]
            for start, end, here, found, p in arcs:
                np.add.at(counts, (found, language[here]), before[start, here] * p * after[end, here] * weight[here])
        return counts


def piece_hash(piece: str) -> int:
    """Polynomial in the code points, modulo 2**64."""
    value = 0
    for character in piece:
        value = (value * int(STEP) + ord(character)) % (1 << 64)
    return value


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes * SPREAD) >> np.uint64(64 - SLOT_BITS)


def words_of(text: str) -> list[str]:
    """Runs of letters in a text; number signs such as ½ only count beside a letter."""
    return [word for word in LETTERS.findall(text.lower()) if word.isalpha() or any(map(str.isalpha, word))]


def by_length(words: Iterable[str]) -> list[list[str]]:
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    return list(groups.values())


def labelled_sample(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` documents of each language at most, chosen by a hash of the text."""
    labelled = docs.where("text is not null and lang is not null").select("lang", "text")
    share = labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    return labelled.join(F.broadcast(share), "lang").where(chance < F.col("share")).select("lang", "text")


def fit_languages(
    docs: DataFrame, vocabulary: str | None = None, per_language: int = 2000, rounds: int = 2
) -> PieceModel:
    """Learn a ``PieceModel`` from the columns ``text`` and ``lang``.

    ``per_language`` bounds the labelled documents used for each language. The model holds one
    number for each piece and language; word statistics stay on the executors. With no labelled
    text the model has no language and every prediction is undetermined.
    """
    pieces = read_vocabulary(vocabulary).pieces
    pieces = {piece: row for row, piece in enumerate(pieces)}
    sample = labelled_sample(docs, per_language)
    words = F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)"))
    words = sample.select("lang", words.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    words = words.select(
        "lang", F.concat(F.lit(SPACE_MARK), F.substring("word", 1, WORD_CHARS - 1)).alias("word"), "n"
    ).persist()
    languages = sorted(row["lang"] for row in words.select("lang").distinct().collect())

    prior = 1 / (np.arange(len(pieces)) + 100.0)  # frequent pieces come first in the vocabulary
    prior = np.repeat((prior / prior.sum())[:, None], max(len(languages), 1), axis=1)
    ends = np.repeat([[UNKNOWN_CHARACTER], [0.0]], prior.shape[1], axis=1)
    model = PieceModel(languages, pieces, np.vstack([prior, ends]))
    indexed = words.select(F.array_position(F.lit(languages), F.col("lang")).alias("language"), "word", "n")
    for _ in range(rounds if languages else 0):
        counts = expected_piece_counts(indexed, model)
        learned = (counts + prior) / (counts.sum(axis=0) + 1)
        model = PieceModel(languages, pieces, np.vstack([learned, ends]))
    words.unpersist()
    return model


def expected_piece_counts(words: DataFrame, model: PieceModel) -> np.ndarray:
    """One expectation step over (language from 1, word, n); the result has the model's size."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(model.probability)
        for batch in batches:
            total += model.expected_counts(batch.assign(language=batch["language"] - 1))
        piece, language = np.nonzero(total[:-2])
        yield pd.DataFrame({"piece": piece, "language": language, "n": total[piece, language]})

    found = words.mapInPandas(count, "piece int, language int, n double")
    counts = np.zeros((len(model.probability) - 2, len(model.languages)))
    found = found.groupBy("piece", "language").agg(F.sum("n").alias("n")).toArrow()
    piece, language, n = (column.to_numpy() for column in found.columns)
    counts[piece, language] = n
    return counts


def language_of(text: Column, model: PieceModel) -> Column:
    """Struct (``lang``, ``score``) of a whole text: the likeliest language and its posterior.

    Null texts and texts without a letter are ``und`` with score 0. Equally likely languages
    resolve to the first in alphabetical order.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index: dict[str, int] = {}
        table = np.zeros((0, len(model.languages)))
        for texts in batches:
            total = np.zeros((len(texts), len(model.languages)))
            seen = np.zeros(len(texts), dtype=bool)
            for portion in portions(text.as_py() for text in texts):
                words = [(row, words_of(part)) for row, part in portion]
                if len(index) > CACHED_WORDS:
                    index, table = {}, table[:0]
                fresh = set().union(*(of_part for _, of_part in words)).difference(index)
                scored = [table]
                for group, scores in model.log_probabilities(SPACE_MARK + word for word in fresh):
                    new = range(len(index), len(index) + len(group))
                    index.update(zip((word[1:] for word in group), new, strict=True))
                    scored.append(scores)
                table = np.concatenate(scored)
                for row, of_part in words:
                    if of_part:
                        seen[row] = True
                        places = np.fromiter(map(index.__getitem__, of_part), np.int64, len(of_part))
                        total[row] += table[places].sum(axis=0)
            yield verdicts(total, seen)

    def verdicts(total: np.ndarray, seen: np.ndarray) -> pa.Array:
        if not model.languages:
            return as_struct([UNDETERMINED] * len(total), np.zeros(len(total)))
        best = total.argmax(axis=1)
        posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names = np.array(model.languages, dtype=object)[best]
        return as_struct(np.where(seen, names, UNDETERMINED), np.where(seen, posterior, 0.0))

    def as_struct(lang: np.ndarray | list[str], score: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return identify(text)
