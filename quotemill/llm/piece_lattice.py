"""Segment words into SentencePiece pieces using Viterbi search with prefix sharing.

Iterating over sorted words is a depth-first traversal of their trie. A character's Viterbi column
depends only on the prefix up to it, so each word reuses the columns of its common prefix with the
previous word and computes only the rest.

For a unigram model, the best path maximizes the sum of scores. BPE scores are merge priorities,
so maximizing their sum would not give the expected segmentation. For BPE, an edge is therefore
valid only if merging preserves the boundary between its piece and the previous one. This leaves
exactly one path to each character, which is the one that BPE merging produces.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from math import inf

from sentencepiece import SentencePieceProcessor

WORD_BOUNDARY_MARKER = "▁"
# Unknown characters score this much below the lowest-scoring piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10
_CACHE_SIZE = 1 << 16


@dataclass(frozen=True)
class PieceModel:
    """A model's normal pieces, with a space as the word boundary marker, and each id's bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    spellings: list[bytes]
    is_bpe: bool
    marks_first_word: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model file. The model must use identity normalization and byte fallback."""
        model = SentencePieceProcessor(model_file=path)
        ids, byte_ids, piece_bytes = {}, {}, []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id).replace(WORD_BOUNDARY_MARKER, " ")
            if model.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(piece[3:5]))
                byte_ids[piece_bytes[-1]] = piece_id
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                piece_bytes.append(b"")
            else:
                piece_bytes.append(piece.encode())
                ids[piece] = piece_id
        if len(byte_ids) < 256 or not model.normalize("Ａ\n  b ").endswith("Ａ\n▁▁b▁"):
            raise ValueError(
                f"{path} normalises or drops characters, so it cannot be decoded"
            )
        if any(" " in piece.lstrip(" ") for piece in ids):
            raise ValueError(f"{path} has pieces that span words")
        return cls(
            ids,
            {piece: model.get_score(piece_id) for piece, piece_id in ids.items()},
            [piece_id for _, piece_id in sorted(byte_ids.items())],
            piece_bytes,
            is_bpe=not _supports_nbest(model),
            marks_first_word=model.normalize("a") != "a",
        )

    @cached_property
    def lattice(self) -> tuple[Callable, Callable]:
        """The LRU-cached functions from ``_build_automaton`` and ``_build_merge_predicate``."""
        memoize = lru_cache(_CACHE_SIZE)
        return memoize(_build_automaton(self)), memoize(
            _build_merge_predicate(self.scores)
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "lattice"}


def encode_sorted(model: PieceModel, words: Iterable[str]) -> Iterator[list[int]]:
    """Yield each word's token ids. Any input order works, but sorting maximizes prefix reuse."""
    transition, is_valid_split = model.lattice
    is_bpe = model.is_bpe
    # One Viterbi column per prefix on the current trie path: the automaton state, the forward
    # score, and the best path's last edge as its piece, its ids and a backpointer to its column.
    columns = [("", 0.0, "", (), None)]
    prev_word = ""
    for word in words:
        prefix_len = 0
        for word_char, prev_word_char in zip(word, prev_word):
            if word_char != prev_word_char:
                break
            prefix_len += 1
        del columns[prefix_len + 1 :]
        state = columns[-1][0]
        for char in word[prefix_len:]:
            state, edges = transition(state, char)
            best = None
            for length, piece, ids, score in edges:
                predecessor = columns[-length]
                if is_bpe and not is_valid_split(predecessor[2], piece):
                    continue
                if best is None or predecessor[1] + score > best[1]:
                    best = (state, predecessor[1] + score, piece, ids, predecessor)
                    if is_bpe:
                        break
            columns.append(best)
        prev_word = word
        yield _best_path(columns[-1])


def _best_path(column: tuple) -> list[int]:
    reversed_ids = []
    while column[4] is not None:
        reversed_ids += column[3][::-1]
        column = column[4]
    return reversed_ids[::-1]


def _build_automaton(
    model: PieceModel,
) -> Callable[[str, str], tuple[str, list[tuple]]]:
    """Build a transition function from (state, character) to (next state, incoming edges).

    A state is the longest input suffix that is a prefix of some piece, or else the last character.
    An edge is (length, piece, ids, score). Edges are ordered longest first, so the longest wins ties.
    """
    ids = model.ids
    scores = model.scores
    byte_ids = model.byte_ids
    prefixes = {piece[:length] for piece in ids for length in range(1, len(piece) + 1)}
    unknown_score = min(scores.values()) - _UNKNOWN_PENALTY

    @cache
    def resolve_state(state: str) -> tuple[str, list[tuple]]:
        pieces = [state[start:] for start in range(len(state)) if state[start:] in ids]
        edges = [(len(piece), piece, (ids[piece],), scores[piece]) for piece in pieces]
        if state[-1] not in ids:
            fallback_ids = tuple(byte_ids[byte] for byte in state[-1].encode())
            edges.append((1, state[-1], fallback_ids, unknown_score))
        return state, edges

    def transition(state: str, char: str) -> tuple[str, list[tuple]]:
        state += char
        while len(state) > 1 and state not in prefixes:
            state = state[1:]
        return resolve_state(state)

    return transition


def _build_merge_predicate(scores: dict[str, float]) -> Callable[[str, str], bool]:
    """Build a predicate for whether BPE encodes two concatenated pieces as the same two pieces."""

    @cache
    def trace_merges(piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next score) before each merge and after the last."""
        symbols, states = list(piece), []
        while len(symbols) > 1:
            merge_scores = [
                scores.get(a + b, -inf) for a, b in zip(symbols, symbols[1:])
            ]
            i = merge_scores.index(best_score := max(merge_scores))
            if best_score == -inf:
                return []
            states.append((symbols[0], symbols[-1], best_score))
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return [*states, (piece, piece, -inf)]

    def is_valid_split(left: str, right: str) -> bool:
        left_trace = trace_merges(left)
        right_trace = trace_merges(right)
        if not (left and right_trace):
            return bool(right_trace)
        i = j = 0
        while True:
            (_, last, left_score), (first, _, right_score) = (
                left_trace[i],
                right_trace[j],
            )
            # On equal scores, the leftmost merge is applied first.
            if left_score < scores.get(last + first, -inf) >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    return is_valid_split


def _supports_nbest(model: SentencePieceProcessor) -> bool:
    """Probe for unigram-only n-best encoding, as the library does not expose the model type."""
    try:
        return bool(model.nbest_encode_as_ids("a", 1))
    except RuntimeError:
        return False
