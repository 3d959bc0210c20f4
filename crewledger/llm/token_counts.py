"""Exact token counting with a finite-state transducer, without materializing the tokens.

A transducer reads bytes sequentially. To vectorize it, texts are split into chunks and each chunk
is converted to a state map, which maps each possible entry state to an exit state and the number
of tokens emitted. State maps compose associatively, so a parallel prefix scan gives the cumulative
token count at the end of every chunk. No shuffle is required.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from crewledger.llm.tasks import (
    sizes_to_offsets,
    positions_in_runs,
    slice_by_size,
    prepare_executors,
)
from crewledger.llm.transducer import END_OF_TEXT, START_STATE, Transducer
from crewledger.llm.vocabulary import Vocabulary

CHUNK_BYTES = 192

_CHUNK_BATCH_SIZE = 4096
_LOOKBACK_BYTES = 24
# Cached per Python worker so that later tasks reuse the compiled transitions.
_transducer_cache: dict[str, Transducer] = {}


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add ``n_tokens``, the number of token ids ``bpe.encode`` would return for each full text.

    The output has one row per input row, including duplicates, and is empty for empty input. Only
    the text column is read. Null and empty texts count as 0 tokens, a special token counts as 1,
    and invalid UTF-8 is replaced with U+FFFD. ``chunk_bytes`` does not affect the counts.
    """
    prepare_executors(docs.sparkSession)
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            count_tokens_per_text(
                _get_transducer(vocab_broadcast.value), texts, chunk_bytes
            )
        )

    sanitized_text = make_valid_utf8(coalesce(col(text), lit("")))
    return docs.withColumn("n_tokens", count_tokens_udf(sanitized_text.cast("binary")))


def count_tokens_per_text(
    transducer: Transducer, texts: pa.Array, chunk_bytes: int
) -> np.ndarray:
    """Count the tokens in each UTF-8 text, padding it with ``END_OF_TEXT`` to a chunk boundary."""
    chunk_counts = (
        pc.binary_length(texts).to_numpy().astype(np.int64) // chunk_bytes + 1
    )
    token_counts = np.zeros(len(texts), np.int64)
    for text_slice in slice_by_size(chunk_counts, _CHUNK_BATCH_SIZE):
        padded = b"".join(
            text.ljust(num_chunks * chunk_bytes, END_OF_TEXT)
            for text, num_chunks in zip(
                texts[text_slice].to_pylist(), chunk_counts[text_slice]
            )
        )
        chunks = np.frombuffer(padded, np.uint8).reshape(-1, chunk_bytes)
        totals, state = [[0]], START_STATE
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            batch = chunks[start : start + _CHUNK_BATCH_SIZE]
            prefix_sums, state = _prefix_scan(
                *_build_state_maps(transducer, batch, transducer.make_room(state))
            )
            totals.append(totals[-1][-1] + prefix_sums)
        token_counts[text_slice] = np.diff(
            np.concatenate(totals)[sizes_to_offsets(chunk_counts[text_slice])]
        )
    return token_counts


def _get_transducer(vocabulary: Vocabulary) -> Transducer:
    if vocabulary.digest not in _transducer_cache:
        _transducer_cache.clear()
        _transducer_cache[vocabulary.digest] = Transducer(vocabulary)
    return _transducer_cache[vocabulary.digest]


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk entries in ascending order, with each one's exit and token count.

    An entry packs a chunk index in the high 32 bits and a state in the low 32; its exit is the
    resulting entry into the next chunk. The transducer converges quickly from any start state, so
    the bytes just before a chunk almost always predict its entry state. Mispredicted exits are
    added as entries until the maps are closed under transition. Long repetitive input causes the
    same misprediction in many chunks, so these states are also tried speculatively, with a growing
    lookahead, in later chunks that had the same prediction.
    """
    predicted, _ = transducer.run(
        np.full(len(chunks) - 1, START_STATE), _get_lookback_bytes(chunks)
    )
    predicted = np.append(initial_state, predicted)
    pending = np.arange(len(chunks)) << 32 | predicted
    state_maps = np.empty((3, 0), np.int64)
    lookahead = 1
    while len(pending):
        states, token_counts = transducer.run(
            pending & 0xFFFFFFFF, chunks[pending >> 32]
        )
        exits = ((pending >> 32) + 1) << 32 | states
        state_maps = np.hstack([state_maps, [pending, exits, token_counts]])
        mispredicted = exits[
            ~np.isin(exits, state_maps[0]) & (exits >> 32 < len(chunks))
        ]
        lookahead = max(1, min(lookahead, len(chunks) // max(1, len(mispredicted))))
        candidates = mispredicted[:, None] + (np.arange(lookahead) << 32)
        predicted_ahead = predicted.take(candidates >> 32, mode="clip")
        pending = np.setdiff1d(
            candidates[predicted_ahead == predicted_ahead[:, :1]], state_maps[0]
        )
        pending = pending[pending >> 32 < len(chunks)]
        lookahead = 2 * lookahead
    return tuple(state_maps[:, np.argsort(state_maps[0])])


def _get_lookback_bytes(chunks: np.ndarray) -> np.ndarray:
    """Return the ``_LOOKBACK_BYTES`` bytes before each chunk except the first, for any chunk size."""
    chunk_bytes = chunks.shape[1]
    padded = np.frombuffer(END_OF_TEXT * _LOOKBACK_BYTES + chunks.tobytes(), np.uint8)
    return sliding_window_view(padded, _LOOKBACK_BYTES)[chunk_bytes:-1:chunk_bytes]


def _prefix_scan(
    entries: np.ndarray, exits: np.ndarray, token_counts: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return cumulative token counts per chunk and the final state, using a Hillis-Steele scan.

    Row ``c`` starts as the state map of chunk ``c``. Each step composes it with row ``c - stride``,
    doubling the number of chunks it covers, until it extends back to the first chunk.
    """
    chunk_states = np.union1d(entries, exits)
    slots = positions_in_runs(chunk_states >> 32)
    cells = entries >> 32, slots[: len(entries)]
    transitions = np.zeros((cells[0][-1] + 1, slots.max() + 1), np.int64)
    emitted = np.zeros_like(transitions)
    transitions[cells], emitted[cells] = (
        slots[np.searchsorted(chunk_states, exits)],
        token_counts,
    )
    stride = 1
    while stride < len(transitions):
        intermediate = transitions[:-stride]
        emitted[stride:] = emitted[:-stride] + np.take_along_axis(
            emitted[stride:], intermediate, axis=1
        )
        transitions[stride:] = np.take_along_axis(
            transitions[stride:], intermediate, axis=1
        )
        stride *= 2
    return emitted[:, 0], int(
        chunk_states[len(entries) + transitions[-1, 0]] & 0xFFFFFFFF
    )
