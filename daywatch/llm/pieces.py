"""SentencePiece byte-pair encoding (BPE) and decoding, vectorized over flat NumPy arrays.

The distinct words in a chunk of texts are concatenated into one symbol array. Each round merges the
leftmost lowest-ranked pair of every word at once. Words with no mergeable pair left are removed from
the array, and rounds continue until it is empty.
"""

import heapq
import re
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact

from daywatch.llm.arrays import (
    to_list_array,
    to_string_array,
    to_code_points,
    flatten_lists,
    get_lengths,
    lengths_to_offsets,
    find_run_starts,
    to_utf8_buffer,
)
from daywatch.llm.texts import apply_chunked_udf, sanitize_text

_SPACE_MARK = "▁"
_NO_MERGE = np.iinfo(np.int32).max
# Vectorized merging takes one round per merge, which is quadratic in word length, so longer words use a heap.
_MAX_VECTORIZED_WORD_LENGTH = 256


class PieceTokenizer:
    """A BPE tokenizer with byte fallback. Build it with `load_tokenizer`.

    `surfaces[id]` is what an id decodes to, `scores` maps the ids of normal pieces to their scores, and
    `byte_ids[b]` is the fallback id for byte `b` of an out-of-vocabulary character.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        scores: Mapping[int, float],
        byte_ids: Sequence[int],
    ):
        piece_to_id = {surfaces[piece_id].decode(): piece_id for piece_id in scores}
        score_to_rank = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        merges = [
            (
                piece_to_id[text[:split_idx]] * len(surfaces)
                + piece_to_id[text[split_idx:]],
                score_to_rank[scores[piece_id]],
                piece_id,
            )
            for text, piece_id in piece_to_id.items()
            for split_idx in range(1, len(text))
            if text[:split_idx] in piece_to_id and text[split_idx:] in piece_to_id
        ]
        pairs, ranks, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        self._size = len(surfaces)
        # Looking up a missing pair returns -1, which selects the sentinel appended to both arrays.
        self._pairs = pd.Index(pairs)
        self._ranks = np.append(ranks, _NO_MERGE).astype(np.int32)
        self._merged = np.append(merged_ids, -1).astype(np.int32)

        code_point_to_id = {
            ord(text): piece_id
            for text, piece_id in piece_to_id.items()
            if len(text) == 1
        }
        self._character_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
        self._character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        self._byte_ids = np.array(byte_ids, np.int32)

        # The second half holds each surface's start-of-text form, without the dummy prefix space.
        initial_surfaces = [
            text.removeprefix(b" ") if piece_id in scores else text
            for piece_id, text in enumerate(surfaces)
        ]
        self._surfaces = pa.array([*surfaces, *initial_surfaces], pa.binary())

    def encode(self, text: Column | str) -> Column:
        """Encode the whole text as piece ids, without BOS or EOS. A null or empty text gives an empty array."""
        return apply_chunked_udf(self.encode_array, sanitize_text(text), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ids. Null arrays and null ids decode to empty text; an out-of-range id is an error."""
        return apply_chunked_udf(self.decode_array, array_compact(ids), "string")

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        """Like `encode`, for an Arrow array without nulls."""
        normalized = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        normalized = pc.if_else(
            get_lengths(texts) > 0, pc.binary_join_element_wise(" ", normalized, ""), ""
        )
        utf8 = to_utf8_buffer(normalized)
        text_offsets = lengths_to_offsets(get_lengths(normalized))

        # A word is a run of spaces and what follows up to the next space; no piece crosses a word boundary.
        is_space = utf8 == ord(" ")
        is_word_start = np.zeros(len(utf8) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_string_array(utf8, np.diff(word_offsets)).dictionary_encode()

        encoded = self._encode_words(words.dictionary).take(words.indices)
        id_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return to_list_array(encoded.values, np.diff(id_offsets))

    def decode_array(self, id_lists: pa.Array) -> pa.Array:
        """Like `decode`, for an Arrow array. Each invalid UTF-8 byte is replaced with U+FFFD."""
        ids = flatten_lists(id_lists).astype(np.int64)
        lengths = get_lengths(id_lists)
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._size:
            raise ValueError(f"Piece ids must lie between 0 and {self._size - 1}")
        non_empty_idx = np.flatnonzero((get_lengths(self._surfaces) > 0)[ids])
        first_non_empty = np.unique(
            np.searchsorted(non_empty_idx, lengths_to_offsets(lengths))
        )
        ids[
            non_empty_idx[first_non_empty[first_non_empty < len(non_empty_idx)]]
        ] += self._size
        joined = pc.binary_join(to_list_array(self._surfaces.take(ids), lengths), b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                raw.decode(errors="surrogateescape") for raw in joined.to_pylist()
            )
            return pa.array(
                [re.sub(r"[\udc80-\udcff]", "�", text) for text in escaped], pa.string()
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        utf8 = to_utf8_buffer(words)
        is_lead_byte = (utf8 & 0xC0) != 0x80
        character_ids = self._character_ids.take(to_code_points(words)[0], mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        symbol_mask = is_lead_byte | (character_ids < 0)
        symbols = np.where(character_ids < 0, self._byte_ids[utf8], character_ids)[
            symbol_mask
        ]
        word_idx = np.repeat(np.arange(len(words), dtype=np.int32), get_lengths(words))[
            symbol_mask
        ]

        lengths = np.bincount(word_idx, minlength=len(words))
        offsets = lengths_to_offsets(lengths)
        is_short = lengths <= _MAX_VECTORIZED_WORD_LENGTH
        finished = self._merge_in_rounds(
            symbols[is_short[word_idx]], word_idx[is_short[word_idx]]
        )
        for word in np.flatnonzero(~is_short):
            ids = self._merge_long_word(
                symbols[offsets[word] : offsets[word + 1]].tolist()
            )
            finished.append(
                (np.array(ids, np.int32), np.full(len(ids), word, np.int32))
            )
        ids, word_idx = map(np.concatenate, zip(*finished))
        return to_list_array(
            ids[np.argsort(word_idx, kind="stable")],
            np.bincount(word_idx, minlength=len(words)),
        )

    def _merges_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_idx: np.ndarray
    ) -> np.ndarray:
        """Return the merge index for the symbol at each position and the next in its word, or -1 if there is none."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        merges = self._pairs.get_indexer(
            symbols[positions].astype(np.int64) * self._size + symbols[next_positions]
        )
        return np.where(
            (next_positions > positions)
            & (word_idx[positions] == word_idx[next_positions]),
            merges,
            -1,
        )

    def _merge_in_rounds(
        self, symbols: np.ndarray, word_idx: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply vectorized merges, returning (symbols, word indices) for the words finished in each round."""
        finished = [(symbols[:0], word_idx[:0])]
        merges = self._merges_at(np.arange(len(symbols)), symbols, word_idx)
        while len(symbols):
            # With the position in the low bits, each word's minimum is its leftmost lowest-ranked pair.
            starts = find_run_starts(word_idx)
            best = np.minimum.reduceat(
                (self._ranks[merges].astype(np.int64) << 32) | np.arange(len(symbols)),
                starts,
            )
            can_merge = (best >> 32) != _NO_MERGE
            is_active = np.repeat(can_merge, np.diff(starts, append=len(symbols)))
            finished.append((symbols[~is_active], word_idx[~is_active]))

            left = best[can_merge] & 0xFFFFFFFF
            symbols[left] = self._merged[merges[left]]
            is_active[left + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            word_idx = word_idx[active_idx]
            merges = merges[active_idx]
            left = find_run_starts(word_idx) + left - starts[can_merge]
            changed_idx = np.concatenate((left, left[left > 0] - 1))
            merges[changed_idx] = self._merges_at(changed_idx, symbols, word_idx)
        return finished

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        """Merge one word using a heap, applying the same merges in the same order as `_merge_in_rounds`."""
        num_symbols, heap = len(symbols), []
        prev_idx = list(range(-1, num_symbols))
        next_idx = list(range(1, num_symbols + 1))

        def push_candidate(left: int, right: int) -> None:
            if (
                left >= 0
                and right < num_symbols
                and (pair := symbols[left] * self._size + symbols[right]) in self._pairs
            ):
                merge = self._pairs.get_loc(pair)
                heapq.heappush(
                    heap,
                    (
                        int(self._ranks[merge]),
                        left,
                        right,
                        symbols[left],
                        symbols[right],
                        merge,
                    ),
                )

        for position in range(num_symbols):
            push_candidate(position, position + 1)
        while heap:
            _, left, right, left_symbol, right_symbol, merge = heapq.heappop(heap)
            if symbols[left] == left_symbol and symbols[right] == right_symbol:
                symbols[left], symbols[right] = int(self._merged[merge]), -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left], left)
                push_candidate(left, next_idx[left])
        return [symbol for symbol in symbols if symbol >= 0]


def load_tokenizer(model_file: str) -> PieceTokenizer:
    """Load the vocabulary of a SentencePiece model. The file is read only on the driver.

    It must be a BPE model with byte fallback and without user-defined or unused pieces, which adds a
    leading space, applies no other normalisation, and has no piece that spans two words. Any
    other model is rejected, since its ids would not be reproduced.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    surfaces, scores, byte_ids = [], {}, {}
    for piece_id in range(model.vocab_size()):
        text = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            byte_ids[int(text[1:-1], 16)] = piece_id
            surfaces.append(bytes([int(text[1:-1], 16)]))
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            surfaces.append(model.decode([piece_id]).encode())
        else:
            scores[piece_id] = model.get_score(piece_id)
            surfaces.append(text.replace(_SPACE_MARK, " ").encode())

    if len(byte_ids) == 256 and not any(
        b" " in surfaces[piece_id].lstrip(b" ") for piece_id in scores
    ):
        tokenizer = PieceTokenizer(
            surfaces, scores, [byte_ids[byte] for byte in range(256)]
        )
        validation_text = (
            "  \tＡ "
            + b" ".join(surfaces[piece_id] for piece_id in scores).decode()
            + " "
        )
        if tokenizer.encode_array(pa.array([validation_text]))[
            0
        ].as_py() == model.encode(validation_text):
            return tokenizer
    raise ValueError(f"{model_file} is not a plain BPE model with byte fallback")


def encode_documents(documents: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Return one row (doc_id, ids, decoded) per input row, preserving duplicates and order, without a shuffle.

    `decoded` is what the ids decode to: the original text, except that U+2581 becomes a space. A null
    or empty text has no ids and decodes to an empty string, and long texts are never truncated. Pairs of
    equal rank merge from the left. Null document ids pass through, other columns are ignored, and empty
    input returns no rows.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode_array(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode_array(ids)], ["ids", "decoded"]
        )

    pieces = apply_chunked_udf(
        round_trip, sanitize_text(), "ids array<int>, decoded string"
    )
    return documents.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", "pieces.*"
    )
