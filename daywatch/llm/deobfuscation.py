"""Decode obfuscated words (`1d10t`, `i d i o t`, `idiooot`) with a noisy channel model.

Each input character is one column of a lattice: it can be kept, replaced by a letter it resembles,
or deleted. The channel model assigns a cost to each candidate, a character language model scores
the resulting spelling, and the Viterbi algorithm finds the most probable path.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from daywatch.llm.arrays import (
    to_list_array,
    iter_chunks,
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from daywatch.llm.texts import CHUNK_BYTES, apply_chunked_udf, sanitize_text

# Candidate letters for each symbol; an asterisk masks a vowel.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}

# Channel cost of each type of obfuscation, as a negative natural log probability.
LEET_COST = 1.5
SPACING_COST = 1.0
DOUBLING_COST = 4.0
STRETCHING_COST = 0.5

# Sentence punctuation, stripped from both ends of a word before decoding.
_PUNCTUATION = ".,;:?\"')[]"
_MIN_SPACED_LETTERS = 3
_MAX_LATTICE_LENGTH = 64
# Small enough that a word index and a state can be packed into one long.
_BATCH_BYTES = 1 << 15

# An n-gram is packed into one integer, 12 bits per character. Spaces pad the start of a word and mark its end.
_ORDER, _BITS = 5, 12
_NOTHING, _SPACE = 0, ord(" ")
_WORD_START = sum(_SPACE << (_BITS * i) for i in range(_ORDER - 1))
_PRIOR_STRENGTH = 5.0


def _ngram_suffix(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & ((1 << (_BITS * length)) - 1)


def _encode_chars(characters: np.ndarray) -> np.ndarray:
    """Encode characters in 12 bits: the first 2,048 code points exactly, and the rest hashed into 2,048 buckets."""
    return np.where(characters < 2048, characters, 2048 + characters % 2048).astype(
        np.int64
    )


def _is_letter(characters: np.ndarray) -> np.ndarray:
    lookup = np.bincount(characters, minlength=1) > 0
    lookup[lookup] = [
        unicodedata.category(chr(code_point))[0] in "LM"
        for code_point in np.flatnonzero(lookup)
    ]
    return lookup[characters]


@dataclass(frozen=True)
class _NgramTable:
    """N-gram statistics for one order. `log_backoffs` ends with a sentinel 0 for unseen contexts (index -1)."""

    grams: pd.Index
    log_probabilities: np.ndarray
    contexts: pd.Index
    log_backoffs: np.ndarray


class SpellingModel:
    """A character 5-gram model of words, with each order smoothed towards the next lower order."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self._levels: list[_NgramTable] = []
        for length in range(1, _ORDER + 1):
            seen, gram_idx = np.unique(
                _ngram_suffix(grams, length), return_inverse=True
            )
            contexts, context_idx = np.unique(seen >> _BITS, return_inverse=True)
            seen_counts = np.bincount(gram_idx, counts)
            totals = np.bincount(context_idx, seen_counts) + _PRIOR_STRENGTH
            smoothed = (
                seen_counts + _PRIOR_STRENGTH * np.exp(self.log_probabilities(seen))
            ) / totals[context_idx]
            backoffs = np.append(np.log(_PRIOR_STRENGTH / totals), 0.0)
            self._levels.append(
                _NgramTable(
                    pd.Index(seen), np.log(smoothed), pd.Index(contexts), backoffs
                )
            )

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the log probability of each n-gram's last character given the preceding ones."""
        gram_idx, grams = pd.factorize(grams)
        result = np.zeros(len(grams))
        unseen = np.arange(len(grams))
        for length, level in reversed(list(enumerate(self._levels, start=1))):
            suffixes = _ngram_suffix(grams[unseen], length)
            match_idx = level.grams.get_indexer(suffixes)
            result[unseen[match_idx >= 0]] += level.log_probabilities[
                match_idx[match_idx >= 0]
            ]
            if not len(unseen := unseen[match_idx < 0]):
                break
            result[unseen] += level.log_backoffs[
                level.contexts.get_indexer(suffixes[match_idx < 0] >> _BITS)
            ]
        result[unseen] -= _BITS * np.log(2)
        return result[gram_idx]


def _count_char_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_chunks(batch["text"], CHUNK_BYTES):
            words = pc.value_counts(
                pc.utf8_trim(_split_words(texts).flatten(), _PUNCTUATION)
            )
            words = words.filter(
                pc.match_substring_regex(words.field("values"), r"^[\pL\pM]+$")
            )
            padded = pc.binary_join_element_wise(
                " " * (_ORDER - 1), words.field("values"), " ", ""
            )
            characters, lengths = to_code_points(padded)
            symbols, grams_per_word = _encode_chars(characters), lengths - (_ORDER - 1)
            ends = concat_ranges(
                lengths_to_offsets(lengths)[:-1] + _ORDER - 1, grams_per_word
            )
            gram_idx, grams = pd.factorize(
                sum(symbols[ends - lag] << (_BITS * lag) for lag in range(_ORDER))
            )
            counts = np.bincount(
                gram_idx, np.repeat(words.field("counts").to_numpy(), grams_per_word)
            )
            yield pa.record_batch({"gram": grams, "count": counts.astype(np.int64)})


def fit_spelling_model(documents: DataFrame, max_grams: int = 500_000) -> SpellingModel:
    """Fit a spelling model on the purely alphabetic words in the `text` column.

    All n-grams are counted, but the model is sent to every task and keeps only the `max_grams` most frequent.
    """
    counts = (
        documents.select(sanitize_text().alias("text"))
        .mapInArrow(_count_char_ngrams, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "gram")
        .limit(max_grams)
        .toArrow()
    )
    return SpellingModel(counts["gram"].to_numpy(), counts["count"].to_numpy())


@dataclass(frozen=True)
class _Lattice:
    """Candidate symbols and their costs. The arcs for input character `i` span `offsets[i] .. offsets[i + 1]`."""

    offsets: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray


def _build_lattice(characters: np.ndarray, word_ends: np.ndarray) -> _Lattice:
    """Build the candidate arcs for each character. Those at `word_ends` can only be word terminators."""
    is_letter = _is_letter(characters)
    in_word = np.ones(len(characters), bool)
    in_word[word_ends] = False
    is_repeat = in_word & (characters == np.roll(characters, 1))
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    # No word has the same letter three times in a row, so only the first two symbols of a run can be substituted.
    substitutable = np.where(is_repeat & np.roll(is_repeat, 1), _NOTHING, characters)
    edit_rules = [
        (in_word & ~is_letter, _NOTHING, SPACING_COST),
        (is_repeat & ~is_elongated, _NOTHING, DOUBLING_COST),
        (is_elongated, _NOTHING, STRETCHING_COST),
        *(
            (substitutable == ord(char), ord(letter), LEET_COST)
            for char, letters in LEETSPEAK.items()
            for letter in letters
        ),
    ]
    arcs = [
        (
            np.arange(len(characters)),
            np.where(is_letter, characters, _SPACE),
            np.zeros(len(characters)),
        )
    ]
    for mask, symbol, cost in edit_rules:
        positions = np.flatnonzero(mask)
        arcs.append(
            (positions, np.full(len(positions), symbol), np.full(len(positions), cost))
        )
    positions, symbols, costs = map(np.concatenate, zip(*arcs))
    order = np.argsort(positions, kind="stable")
    return _Lattice(
        lengths_to_offsets(np.bincount(positions)), symbols[order], costs[order]
    )


def _argmax_per_key(keys: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum score for each key, in ascending key order."""
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    scores = scores[order]
    max_idx = order[
        scores
        == np.repeat(
            np.maximum.reduceat(scores, starts), np.diff(starts, append=len(keys))
        )
    ]
    return max_idx[find_run_starts(keys[max_idx])]


def _viterbi(words: pa.Array, model: SpellingModel) -> pa.Array:
    """Return the most probable decoding of each word, vectorized across words with one character per step."""
    characters, lengths = to_code_points(pc.binary_join_element_wise(words, " ", ""))
    starts = lengths_to_offsets(lengths)
    lattice = _build_lattice(characters, starts[1:] - 1)

    word_idx = np.arange(len(words))
    state = np.full(len(words), _WORD_START)
    score = np.zeros(len(words))
    backpointers = []
    for step in range(lengths.max()):
        active = np.flatnonzero(lengths[word_idx] > step)
        column = starts[word_idx[active]] + step
        arc_counts = lattice.offsets[column + 1] - lattice.offsets[column]
        parent = np.repeat(active, arc_counts)
        arc_idx = concat_ranges(lattice.offsets[column], arc_counts)
        word_idx = word_idx[parent]
        state = state[parent]
        score = score[parent] - lattice.costs[arc_idx]

        symbol = lattice.symbols[arc_idx]
        symbol[(symbol == _SPACE) & (state == _WORD_START)] = _NOTHING
        emitted = np.flatnonzero(symbol != _NOTHING)
        grams = (state[emitted] << _BITS) | _encode_chars(symbol[emitted])
        score[emitted] += model.log_probabilities(grams)
        state[emitted] = np.where(
            symbol[emitted] == _SPACE, _WORD_START, _ngram_suffix(grams, _ORDER - 1)
        )

        best = _argmax_per_key((word_idx << (_BITS * (_ORDER - 1))) | state, score)
        word_idx = word_idx[best]
        state = state[best]
        score = score[best]
        backpointers.append((word_idx, parent[best], symbol[best]))

    # The trailing space merges all paths of a word into one state, so only the best path remains at its last step.
    path = np.zeros((len(words), len(backpointers)), "<u4")
    cursor = np.zeros(0, np.int64)
    for step, (word_idx, parent, symbol) in reversed(list(enumerate(backpointers))):
        cursor = np.concatenate((cursor, np.flatnonzero(lengths[word_idx] == step + 1)))
        path[word_idx[cursor], step] = symbol[cursor]
        cursor = parent[cursor]
    path = np.take_along_axis(
        path, np.argsort(path == _NOTHING, axis=1, kind="stable"), axis=1
    )
    return pc.utf8_rtrim(
        pa.array(path.view(f"<U{len(backpointers)}").ravel().tolist(), pa.string()), " "
    )


def _deobfuscate_words(words: pa.Array, model: SpellingModel) -> pa.Array:
    """Decode ambiguous words that contain at least one letter, splitting very long words into segments."""
    characters, lengths = to_code_points(words)
    word_idx = np.repeat(np.arange(len(words)), lengths)
    is_letter = _is_letter(characters)
    is_ambiguous = ~is_letter
    is_ambiguous[1:] |= (characters[1:] == characters[:-1]) & (
        word_idx[1:] == word_idx[:-1]
    )
    needs_decoding = np.bincount(word_idx[is_ambiguous], minlength=len(words)) > 0
    needs_decoding &= np.bincount(word_idx[~is_letter], minlength=len(words)) < lengths
    if not needs_decoding.any():
        return words
    size = _MAX_LATTICE_LENGTH
    segments = [
        word[i : i + size]
        for word in words.filter(needs_decoding).to_pylist()
        for i in range(0, len(word), size)
    ]
    # Batch segments of similar length together, since the longest one determines the number of steps.
    length_order = np.argsort(list(map(len, segments)), kind="stable")
    batches = iter_chunks(pa.array(segments).take(length_order), _BATCH_BYTES)
    decoded = pa.concat_arrays([_viterbi(batch, model) for batch in batches]).take(
        np.argsort(length_order)
    )
    return pc.replace_with_mask(
        words,
        needs_decoding,
        pc.binary_join(to_list_array(decoded, -(-lengths[needs_decoding] // size)), ""),
    )


def _split_words(texts: pa.Array) -> pa.ListArray:
    return pc.utf8_split_whitespace(pc.utf8_lower(texts.cast(pa.string())))


def deobfuscate_batch(texts: pa.Array, model: SpellingModel) -> pa.Array:
    """Decode a batch for `deobfuscate_text`. A run of single characters forms one lattice, including its spaces."""
    tokenized = _split_words(texts)
    words = pc.utf8_trim(tokenized.flatten(), _PUNCTUATION)
    text_idx = tokenized.value_parent_indices().to_numpy()
    is_single_char = pc.utf8_length(pc.utf8_rtrim(words, "!")).to_numpy() <= 1
    run_starts = find_run_starts(is_single_char, text_idx)
    run_lengths = np.diff(run_starts, append=len(words))
    is_token_start = ~(
        is_single_char & np.repeat(run_lengths >= _MIN_SPACED_LETTERS, run_lengths)
    )
    is_token_start[run_starts] = True
    starts = np.flatnonzero(is_token_start)

    tokens = pc.binary_join(
        to_list_array(words, np.diff(starts, append=len(words))), " "
    ).dictionary_encode()
    decoded = _deobfuscate_words(tokens.dictionary, model).take(tokens.indices)
    return pc.binary_join(
        to_list_array(decoded, np.bincount(text_idx[starts], minlength=len(texts))), " "
    )


def deobfuscate_text(text: Column | str, model: SpellingModel) -> Column:
    """Return the deobfuscated text as lowercase, space-separated words without sentence punctuation.

    Null text becomes an empty string. Words with no letters, such as numbers, are left unchanged.
    """
    return apply_chunked_udf(
        lambda texts: deobfuscate_batch(texts, model), sanitize_text(text), "string"
    )
