"""Language of each word, and so of each text, by a linear-chain conditional random field.

A word's features are its byte trigrams, of which those at its edges act as
affixes, and its entry in a lexicon of frequent words. Learned transition
weights tie neighbouring words together, so that a text may switch language
while single odd words do not. Forward-backward gives each word's
probabilities; a text's language is the one with the largest share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavshift.llm.text import chunks, word_hashes

RUN = 32  # words that one chain holds; longer texts are several chains
TRIGRAM_BITS = 16
LEXICON_WORDS = 4000
SAMPLE_TEXTS = 6000  # training passages, drawn by hash from all different labelled texts, as many of each language
LEAST_TEXTS = 100  # of a language, if it has so many
SAMPLE_CHARS = 300
STEPS = 40
UNKNOWN = "und"
CHUNK = 1 << 20
FIT_CHAINS = 512  # chains that a training step holds at a time
TAG_CHAINS = 2048  # chains that are tagged at a time

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_BYTE_CODE = np.arange(7, 263, dtype=np.uint64)


@dataclass
class Words:
    """The words of some texts: where their trigrams begin, their lexicon keys and their texts."""

    trigrams: np.ndarray
    starts: np.ndarray
    keys: np.ndarray
    letters: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        texts = pc.utf8_lower(pc.fill_null(texts, ""))
        data = np.frombuffer((" " + "\n".join(texts.to_pylist()) + "  ").encode(), np.uint8)
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.r_[0, np.cumsum(sizes + 1)] + 1
        blank = _BLANK[data]
        data = np.where(blank, np.uint8(32), data)
        starts = np.flatnonzero(~blank[1:] & blank[:-1]) + 1
        ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
        wide = data.astype(np.uint32)
        code = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)
        letters = np.r_[np.int32(0), np.cumsum(_LETTER[data], dtype=np.int32)]
        code >>= np.uint32(32 - TRIGRAM_BITS)
        return cls(code.view(np.int32), starts - 1, word_hashes(data, _BYTE_CODE, starts, ends),
                   letters[ends] > letters[starts], np.searchsorted(first, starts, "right") - 1)

    def part(self, start: int, stop: int) -> Words:
        """The words from number ``start`` up to ``stop``."""
        ends = np.r_[self.starts, len(self.trigrams)]
        return Words(self.trigrams[ends[start]:ends[stop]], self.starts[start:stop] - ends[start],
                     self.keys[start:stop], self.letters[start:stop], self.text[start:stop])


@dataclass
class Tagger:
    """Weights of the field over ``languages``."""

    languages: list[str]
    trigrams: np.ndarray
    lexicon: np.ndarray
    lexicon_weights: np.ndarray
    moves: np.ndarray

    def lexicon_entry(self, words: Words) -> np.ndarray:
        """Each word's place in the lexicon; the last place, of weight 0, is for all others."""
        at = np.minimum(np.searchsorted(self.lexicon, words.keys), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == words.keys, at, len(self.lexicon))

    def emissions(self, words: Words) -> np.ndarray:
        total = np.add.reduceat(self.trigrams[words.trigrams], words.starts, axis=0)
        return total + self.lexicon_weights[self.lexicon_entry(words)]

    def marginals(self, emissions: np.ndarray, chain: np.ndarray, place: np.ndarray,
                  count_moves: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each word's label probabilities by forward-backward and, if asked for, the expected moves between labels.

        Word i is number ``place[i]`` of chain ``chain[i]``.
        """
        shape = (RUN, int(chain[-1]) + 1, len(self.languages))
        local, real = np.ones(shape), np.zeros((*shape[:2], 1), bool)
        local[place, chain] = np.exp(emissions - emissions.max(axis=1, keepdims=True)) + 1e-30
        real[place, chain] = True
        moves = np.exp(self.moves)
        ahead, behind = local.copy(), np.ones(shape)
        for t in range(1, RUN):
            step = ahead[t - 1] @ moves
            ahead[t] *= step / step.sum(axis=1, keepdims=True)
        for t in range(RUN - 2, -1, -1):
            back = (behind[t + 1] * local[t + 1]) @ moves.T
            behind[t] = np.where(real[t + 1], back / back.sum(axis=1, keepdims=True), 1)
        both = (ahead * behind)[place, chain]
        both /= both.sum(axis=1, keepdims=True)
        if not count_moves:
            return both, None
        pair = ahead[:-1, :, :, None] * moves * (local[1:] * behind[1:])[:, :, None, :]
        return both, (pair / pair.sum(axis=(2, 3), keepdims=True) * real[1:, :, :, None]).sum(axis=(0, 1))

    def chances(self, words: Words) -> np.ndarray:
        """Each word's label probabilities in its text, of TAG_CHAINS chains at a time."""
        chain, place = _chains(words.text)
        cuts = np.searchsorted(chain, np.arange(0, chain[-1] + 1 + TAG_CHAINS, TAG_CHAINS))
        return np.concatenate([
            self.marginals(self.emissions(words.part(a, b)), chain[a:b] - chain[a], place[a:b])[0] for a, b in zip(cuts, cuts[1:])])


def _chains(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text's words into chains of RUN: every word's chain and its place in it."""
    first = np.r_[True, text[1:] != text[:-1]]
    order = np.arange(len(text))
    within = order - np.maximum.accumulate(np.where(first, order, 0))
    return np.cumsum(first | (within % RUN == 0)) - 1, within % RUN


def fit_tagger(rows: list[tuple[str, str]], seed: int = 0) -> Tagger | None:
    """Learn from (text, language) passages; None if there are none with words.

    Passages in random order are joined to chains, so that chains switch
    language now and then as code-switched text does.
    """
    rnd = np.random.RandomState(seed)
    rows = [rows[i] for i in rnd.permutation(len(rows))]
    languages = sorted({language for _, language in rows})
    words = Words.of(pa.array([text for text, _ in rows], pa.string()))
    if not len(words.keys):
        return None
    label = np.array([languages.index(language) for _, language in rows])[words.text]
    frequent = np.sort(np.array([w for w, n in Counter(words.keys.tolist()).most_common(LEXICON_WORDS)], np.uint64))
    k = len(languages)
    model = Tagger(languages, np.zeros((1 << TRIGRAM_BITS, k)), frequent, np.zeros((len(frequent) + 1, k)), np.zeros((k, k)))
    truth, squares = np.eye(k)[label], [1e-8] * 3
    moved = np.arange(1, len(label)) % RUN > 0
    seen = np.zeros((k, k))
    np.add.at(seen, (label[:-1][moved], label[1:][moved]), 1)
    for _ in range(STEPS):
        slopes = [-0.1 * model.trigrams, -0.1 * model.lexicon_weights, seen - 0.1 * model.moves]
        for start in range(0, len(label), FIT_CHAINS * RUN):
            some = words.part(start, min(start + FIT_CHAINS * RUN, len(label)))
            guess, moves = model.marginals(model.emissions(some), *_chains(np.zeros(len(some.keys), np.int64)), count_moves=True)
            error = truth[start:start + len(guess)] - guess
            owner = np.repeat(np.arange(len(guess)), np.diff(np.r_[some.starts, len(some.trigrams)]))
            entry = model.lexicon_entry(some)
            slopes[2] -= moves
            for j in range(k):
                slopes[0][:, j] += np.bincount(some.trigrams, error[owner, j], 1 << TRIGRAM_BITS)
                slopes[1][:, j] += np.bincount(entry, error[:, j], len(frequent) + 1)
        for i, (weights, slope) in enumerate(zip((model.trigrams, model.lexicon_weights, model.moves), slopes)):
            squares[i] = squares[i] + slope**2
            weights += 0.3 * slope / np.sqrt(squares[i])
        model.lexicon_weights[-1] = 0
    model.trigrams = model.trigrams.astype(np.float32)
    return model


def learn_languages(labelled: DataFrame) -> Tagger | None:
    """Fit on ``labelled(text, lang)``: one random passage from each of about SAMPLE_TEXTS different texts.

    Every language gets the same share of them, or all its texts if it has
    fewer, and copies count once. Only about as many passages reach the
    driver as are used, however many rows and partitions there are.
    """
    draw, at = F.xxhash64("text", F.lit(1)), F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1)))
    rows = labelled.where("lang is not null and text is not null").select("lang", "text", draw.alias("draw"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n")).collect()}
    quota = max(SAMPLE_TEXTS // max(len(sizes), 1), LEAST_TEXTS)
    large = {lang: 1.2 * quota / n for lang, n in sizes.items() if n > quota}
    limit = F.lit(1.0)
    for lang, share in large.items():
        limit = F.when(F.col("lang") == lang, share).otherwise(limit)
    drawn = (
        rows.where(F.col("draw") / 2.0**64 + 0.5 <= limit)
        .groupBy("lang", "draw").agg(F.first(F.substring("text", at.cast("int") + 1, F.lit(SAMPLE_CHARS))).alias("text")).collect()
    )
    return fit_tagger([(r["text"], r["lang"]) for r in sorted(drawn, key=lambda r: (r["lang"], r["draw"]))])


def identify_language(docs: DataFrame, model: Tagger | None) -> DataFrame:
    """Add lang_pred and score to ``docs(text)``, replacing columns of those names.

    The score is the mean probability of the predicted language over the
    text's words with letters. A null text, one without any letter, and every
    text if there is no model, is ``und`` with score 0. All of a text counts.
    """
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*(model.languages if model else []), UNKNOWN], object)
        for batch in batches:
            for part in chunks(batch, "text", CHUNK):
                best, score = np.full(part.num_rows, len(names) - 1), np.zeros(part.num_rows)
                words = Words.of(part["text"])
                if model and len(words.keys):
                    chance = model.chances(words)
                    total = np.stack([np.bincount(words.text, p * words.letters, part.num_rows) for p in chance.T], axis=1)
                    count = np.bincount(words.text, words.letters, part.num_rows)
                    letter = pc.fill_null(pc.match_substring_regex(part["text"], r"\pL"), False).to_numpy(zero_copy_only=False)
                    known = letter & (count > 0)
                    best[known] = total[known].argmax(axis=1)
                    score[known] = np.minimum(total[known].max(axis=1) / count[known], 1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[best], pa.string()), pa.array(score)],
                    [*part.schema.names, "lang_pred", "score"])

    schema = kept.withColumns({"lang_pred": F.lit("x"), "score": F.lit(0.5)}).schema
    return kept.mapInArrow(tag, schema)
