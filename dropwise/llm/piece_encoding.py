"""SentencePiece BPE encoding and decoding using vectorised merge rounds.

The distinct words of a batch are stored in one flat symbol array. Each round finds every word's best-ranked pair
with a segmented minimum, merges its leftmost occurrence in all words at once, and compacts the array, until no
mergeable pairs remain. Encoding and decoding are both column functions, so neither requires a shuffle.
"""

import codecs
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, make_valid_utf8
from sentencepiece import sentencepiece_model_pb2

from dropwise.llm.arrays import (
    find_sorted_indices,
    from_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_heads,
    to_list_array,
)
from dropwise.llm.text import batched_udf, code_points, split_at_positions, flat_bytes

SPACE_MARK = "▁"

_SPACE = ord(" ")
_CODE_POINTS = 0x110000
_NO_MERGE = np.iinfo(np.int32).max


@dataclass
class PieceModel:
    """An array-backed BPE model. A symbol is a piece id, or `size` plus an out-of-vocabulary character's code point."""

    size: int
    end_id: int
    adds_space: bool
    characters: np.ndarray  # Sorted code points of the single-character pieces.
    character_ids: np.ndarray  # Piece id for each entry in `characters`.
    neighbours: (
        np.ndarray
    )  # Sorted pairs of code points that are adjacent in at least one piece.
    pairs: np.ndarray  # Sorted pairs of piece ids that can be merged.
    pair_ids: np.ndarray  # Merged piece id for each entry in `pairs`.
    ranks: np.ndarray  # Merge rank of each piece; lower ranks merge first.
    settled: (
        np.ndarray
    )  # Whether each piece's rank is unique and lower than that of every piece built from it.
    byte_ids: np.ndarray
    surfaces: list[bytes]  # Decoded bytes of each piece.
    longest_blank: int

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a SentencePiece model file. The model must use BPE with byte fallback and no input normalisation."""
        with open(path, "rb") as file:
            proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        _check_supported(proto)
        vocab_size = len(proto.pieces)
        pieces = list(enumerate(proto.pieces))
        vocab = {
            piece.piece.replace(SPACE_MARK, " "): i
            for i, piece in pieces
            if piece.type == piece.NORMAL
        }
        splits = (
            (text[:pos], text[pos:], i)
            for text, i in vocab.items()
            for pos in range(1, len(text))
        )
        left, right, merged_ids = np.array(
            sorted(
                (vocab[a], vocab[b], i)
                for a, b, i in splits
                if a in vocab and b in vocab
            )
        ).T
        ranks = np.unique([-piece.score for _, piece in pieces], return_inverse=True)[
            1
        ].astype(np.int32)
        can_batch_merge = np.bincount(ranks)[ranks] == 1
        for operand_ids in (left, right):
            can_batch_merge[operand_ids[ranks[merged_ids] <= ranks[operand_ids]]] = (
                False
            )
        characters, character_ids = np.array(
            sorted((ord(text), i) for text, i in vocab.items() if len(text) == 1)
        ).T
        return cls(
            size=vocab_size,
            end_id=proto.trainer_spec.eos_id,
            adds_space=proto.normalizer_spec.add_dummy_prefix,
            characters=characters.copy(),
            character_ids=character_ids.copy(),
            neighbours=np.unique(
                [
                    ord(a) * _CODE_POINTS + ord(b)
                    for text in vocab
                    for a, b in zip(text, text[1:])
                ]
            ),
            pairs=left << 32 | right,
            pair_ids=merged_ids.copy(),
            ranks=ranks,
            settled=can_batch_merge,
            byte_ids=np.array([i for i, piece in pieces if piece.type == piece.BYTE]),
            surfaces=[
                _piece_to_bytes(piece, proto.trainer_spec.unk_surface)
                for _, piece in pieces
            ],
            longest_blank=max(len(text) for text in vocab if not text.strip(" ")),
        )


def _check_supported(proto) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    checks = {
        "is not a BPE model": trainer.model_type != trainer.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "normalises its input": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "has user-defined or unused pieces": any(
            p.type in (p.USER_DEFINED, p.UNUSED) for p in proto.pieces
        ),
        "has pieces that span words": any(
            SPACE_MARK in p.piece.lstrip(SPACE_MARK) for p in proto.pieces
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"The model {' and '.join(errors)}")


def _piece_to_bytes(piece, unk_surface: str) -> bytes:
    if piece.type == piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    return (
        {piece.CONTROL: "", piece.UNKNOWN: unk_surface}
        .get(piece.type, piece.piece.replace(SPACE_MARK, " "))
        .encode()
    )


def encode(text: Column, model: PieceModel, add_eos: bool = True) -> Column:
    """Encode a text column as token ids. Null and empty texts produce no ids other than the optional EOS id."""
    ids = batched_udf(
        lambda texts: encode_texts(texts, model), "array<int>", budget=2**21
    )(make_valid_utf8(text))
    return concat(ids, array(lit(model.end_id))) if add_eos else ids


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode token ids to text. Control ids and null lists decode to empty text, and each invalid byte to U+FFFD."""
    return batched_udf(
        lambda id_lists: decode_ids(id_lists, model), "string", budget=2**19
    )(ids)


def encode_documents(
    docs: DataFrame, model: PieceModel, add_eos: bool = True
) -> DataFrame:
    """Return `doc_id`, `ids` and `n_tokens` for every row, including duplicates and rows with a null id."""
    encoded = docs.select("doc_id", encode(col("text"), model, add_eos).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def encode_texts(texts: pa.Array, model: PieceModel) -> pa.ListArray:
    texts = pc.replace_substring(texts.cast(pa.string()).fill_null(""), SPACE_MARK, " ")
    if model.adds_space:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
    data, offsets = flat_bytes(texts)
    words = split_at_positions(
        data, offsets, np.flatnonzero((data[1:] == _SPACE) & (data[:-1] != _SPACE)) + 1
    )

    char_codes, word_offsets = code_points(words.distinct)
    positions, symbols = _merge(
        _initial_symbols(char_codes, model),
        _assign_merge_segments(char_codes, word_offsets, model),
        model,
    )
    id_offsets, ids = _with_byte_fallback(symbols, model)
    return words.expand(
        to_list_array(id_offsets[np.searchsorted(positions, word_offsets)], ids)
    )


def _initial_symbols(char_codes: np.ndarray, model: PieceModel) -> np.ndarray:
    symbol_lookup = np.arange(model.size, model.size + _CODE_POINTS)
    symbol_lookup[model.characters] = model.character_ids
    return symbol_lookup[char_codes]


def _assign_merge_segments(
    char_codes: np.ndarray, word_offsets: np.ndarray, model: PieceModel
) -> np.ndarray:
    """Assign segment ids, splitting words where no merge is possible so that very long words need few rounds."""
    is_start = np.ones(len(char_codes), bool)
    is_start[1:] = (
        find_sorted_indices(
            model.neighbours, char_codes[:-1] * _CODE_POINTS + char_codes[1:]
        )
        < 0
    )
    is_start[word_offsets[:-1]] = True
    # Except near its end, a run of spaces encodes as repetitions of the longest all-space piece.
    run_starts = np.flatnonzero(is_start | run_heads(char_codes))
    repeats = np.diff(run_starts, append=len(char_codes)) // model.longest_blank - 2
    is_long_space_run = (char_codes[run_starts] == _SPACE) & (repeats > 0)
    for start, count in zip(run_starts[is_long_space_run], repeats[is_long_space_run]):
        is_start[start : start + count * model.longest_blank : model.longest_blank] = (
            True
        )
    return np.cumsum(is_start)


def _merge(
    symbols: np.ndarray, segment_ids: np.ndarray, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges until none remain. Return the start positions and values of the final symbols."""
    final_symbols = np.full(len(symbols), -1)
    positions = dirty_indices = np.arange(len(symbols))
    merged_ids = np.full(
        len(symbols), -1
    )  # Piece id from merging each symbol with the next, or -1 if there is none.
    pair_ids = np.append(model.pair_ids, -1)
    piece_ranks = np.append(model.ranks, np.int32(_NO_MERGE))
    while len(symbols):
        next_indices = np.minimum(dirty_indices + 1, len(symbols) - 1)
        candidate_ids = pair_ids[
            find_sorted_indices(
                model.pairs, symbols[dirty_indices] << 32 | symbols[next_indices]
            )
        ]
        merged_ids[dirty_indices] = np.where(
            (next_indices > dirty_indices)
            & (segment_ids[next_indices] == segment_ids[dirty_indices]),
            candidate_ids,
            -1,
        )

        ranks = piece_ranks[merged_ids]
        segment_starts = np.flatnonzero(run_heads(segment_ids))
        best_ranks = np.repeat(
            np.minimum.reduceat(ranks, segment_starts),
            np.diff(segment_starts, append=len(symbols)),
        )
        is_active = best_ranks != _NO_MERGE
        final_symbols[positions[~is_active]] = symbols[~is_active]
        merge_indices = _select_merge_positions(
            np.flatnonzero(is_active & (ranks == best_ranks)),
            segment_ids,
            merged_ids,
            model,
        )
        symbols[merge_indices] = merged_ids[merge_indices]
        is_active[merge_indices + 1] = False

        is_dirty = np.zeros(len(symbols), bool)
        is_dirty[merge_indices] = is_dirty[np.maximum(merge_indices - 1, 0)] = True
        active_indices = np.flatnonzero(is_active)
        symbols = symbols[active_indices]
        segment_ids = segment_ids[active_indices]
        positions = positions[active_indices]
        merged_ids = merged_ids[active_indices]
        dirty_indices = np.flatnonzero(is_dirty[active_indices])
    positions = np.flatnonzero(final_symbols >= 0)
    return positions, final_symbols[positions]


def _select_merge_positions(
    candidates: np.ndarray,
    segment_ids: np.ndarray,
    merged_ids: np.ndarray,
    model: PieceModel,
) -> np.ndarray:
    """Select the best-ranked pair positions to merge this round: the first in each segment, plus others where safe.

    If the merged piece cannot enable a higher-priority merge, the pair's other occurrences would be merged next
    anyway. They are included in the same round, skipping every other one where they overlap.
    """
    indices = np.arange(len(candidates))
    offset_in_run = indices - np.maximum.accumulate(
        np.where(run_heads(candidates - indices), indices, 0)
    )
    return candidates[
        run_heads(segment_ids[candidates])
        | model.settled[merged_ids[candidates]] & (offset_in_run % 2 == 0)
    ]


def _with_byte_fallback(
    symbols: np.ndarray, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Encode out-of-vocabulary characters as byte pieces. Return each symbol's offset into the ids, and the ids."""
    oov_indices = np.flatnonzero(symbols >= model.size)
    char_codes = symbols[oov_indices] - model.size
    lengths = np.ones(len(symbols), np.int64)
    lengths[oov_indices] += np.searchsorted([0x80, 0x800, 0x10000], char_codes, "right")
    offsets = lengths_to_offsets(lengths)
    ids = np.repeat(symbols, lengths).astype(np.int32)
    utf8_bytes = char_codes.astype("<u4").tobytes().decode("utf-32-le").encode()
    ids[ranges(offsets[oov_indices], lengths[oov_indices])] = model.byte_ids[
        np.frombuffer(utf8_bytes, np.uint8)
    ]
    return offsets, ids


def decode_ids(id_lists: pa.ListArray, model: PieceModel) -> pa.Array:
    offsets, ids = from_list_array(id_lists)
    data, byte_offsets = flat_bytes(
        pa.array(model.surfaces, pa.large_binary()).take(ids)
    )
    starts = byte_offsets[offsets[:-1]]
    ends = byte_offsets[offsets[1:]]
    if model.adds_space:
        # Strip the dummy prefix space from the first non-empty piece, unless it is a byte piece or the unknown piece.
        non_empty = np.flatnonzero(ends > starts)
        first_ids = ids[np.searchsorted(byte_offsets, starts[non_empty], "right") - 1]
        is_normal = np.isin(first_ids, model.pair_ids) | np.isin(
            first_ids, model.character_ids
        )
        starts[non_empty] += is_normal & (data[starts[non_empty]] == _SPACE)
    # A control id terminates a byte sequence, so the chunks on either side of it are decoded separately.
    control_indices = np.flatnonzero(np.diff(byte_offsets) == 0)
    chunk_starts_by_text = [[start] for start in starts.tolist()]
    for text_index, boundary in zip(
        offsets_to_segment_ids(offsets)[control_indices].tolist(),
        byte_offsets[control_indices].tolist(),
    ):
        chunk_starts_by_text[text_index].append(
            max(boundary, chunk_starts_by_text[text_index][0])
        )
    codecs.register_error(
        "replace_each_byte", lambda error: ("\ufffd", error.start + 1)
    )
    raw_bytes = data.tobytes()
    texts = [
        "".join(
            raw_bytes[a:b].decode(errors="replace_each_byte")
            for a, b in zip(chunk_starts, [*chunk_starts[1:], end])
        )
        for chunk_starts, end in zip(chunk_starts_by_text, ends.tolist())
    ]
    return pa.array(texts, pa.string())
