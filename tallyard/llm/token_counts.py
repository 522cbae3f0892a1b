"""Token counting under a unigram model, using a trie to share the Viterbi computation.

The best segmentation of a prefix doesn't depend on the characters that follow. The distinct
pre-tokens of a batch of texts are therefore stored in one trie, the forward score is computed once
per node, and each pre-token's count is read from its terminal node. Token lists are never built.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from tallyard.llm.arrays import change_mask, lookup_sorted, expand_ranges
from tallyard.llm.workers import make_text_udf

# Score penalty for an unknown character relative to the rarest piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

# SentencePiece's space marker. A pre-token is a word with its leading spaces.
_SPACE = "▁"
_PRE_TOKEN = re.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+")
_CODE_POINT_BITS = 21
# The first code points that take one, two, three and four bytes in UTF-8.
_UTF8_STARTS = (0, 0x80, 0x800, 0x10000)


def count_tokens(
    docs: DataFrame, model_file: str, trie_chars: int = 4_000_000
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_pre_tokens`` and ``log_prob`` for every row.

    Results describe the most likely segmentation under the SentencePiece ``model_file``; see
    :class:`UnigramModel`. Ties are broken in favour of the longer last piece. Each trie covers a
    batch of texts totalling ``trie_chars`` characters, which bounds memory without affecting results.

    Null or empty texts return zeros, and long texts and words aren't truncated. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(model_file).read_bytes())
    count_udf = make_text_udf(
        spark,
        lambda texts: _count_block(_load_model(definition.value), texts),
        "n_tokens bigint, n_pre_tokens bigint, log_prob double",
        trie_chars,
    )
    return docs.select("doc_id", count_udf("text").alias("counts")).select(
        "doc_id", "counts.*"
    )


class UnigramModel:
    """The pieces of a SentencePiece model with their log probabilities.

    Unigram model files store the probabilities, so counts match the tokenizer's exactly. BPE files
    only rank their pieces, so probabilities are assigned by Zipf's law and counts are estimates. An
    unknown character counts as one token per byte if the model has byte fallback, otherwise as one.
    """

    def __init__(self, definition: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        pieces, scores = model.id_to_piece(ids), model.get_score(ids)
        if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError("the model's pieces must not span words")
        if all(score.is_integer() for score in scores):
            total = sum(1 / rank for rank in range(1, len(ids) + 1))
            scores = [-math.log(rank * total) for rank in range(1, len(ids) + 1)]
        self.normalize = model.normalize
        self.log_probs = dict(zip(pieces, scores, strict=True))
        self.unknown_log_prob = min(scores) - UNKNOWN_PENALTY
        self.spells_bytes = any(map(model.is_byte, range(len(model))))

        # Build a trie of the reversed pieces, with one state per suffix.
        suffixes = sorted(
            {piece[i:] for piece in pieces for i in range(len(piece) + 1)}
        )
        state_ids = {suffix: state for state, suffix in enumerate(suffixes)}
        transitions = np.array(
            [state_ids[s[1:]] << _CODE_POINT_BITS | ord(s[0]) for s in suffixes[1:]]
        )
        self._steps = np.sort(transitions)
        self._step_states = np.argsort(transitions) + 1
        self._state_log_probs = np.array(
            [self.log_probs.get(s, -np.inf) for s in suffixes]
        )

    def step_back(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prepend a character to each state's suffix; state 0 is the empty suffix.

        Return the indices that still match a suffix of some piece, their new states, and their log
        probabilities, which are ``-inf`` for suffixes that aren't complete pieces.
        """
        matched, transitions = lookup_sorted(
            self._steps, states << _CODE_POINT_BITS | code_points
        )
        states = self._step_states[transitions]
        return matched, states, self._state_log_probs[states]


class PrefixTrie:
    """A trie of sorted, distinct words. Nodes are numbered in level order; 0 is the root."""

    def __init__(self, words: Sequence[str]):
        self._letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), int)
        word_ids, depths = expand_ranges(np.ones_like(lengths), lengths)
        positions = np.arange(len(depths))

        # Characters past the common prefix with the previous word need new nodes.
        prev_lengths = np.append(0, lengths)[word_ids]
        differs = (depths > prev_lengths) | (
            self._letters != self._letters[positions - prev_lengths]
        )
        is_new = np.maximum.accumulate(positions * differs) > positions - depths
        by_level = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._node_at = np.empty_like(positions)
        self._node_at[by_level] = np.cumsum(is_new[by_level])

        # Character position and prefix length of each non-root node.
        self._places = by_level[is_new[by_level]]
        self._depths = depths[self._places]
        self._terminals = self._node_at[np.cumsum(lengths) - 1]

    def __len__(self) -> int:
        return len(self._places) + 1

    def segment(self, model: UnigramModel) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and score of each word's best segmentation."""
        nodes, ancestors, log_probs, n_tokens = self._edges(model)
        bounds = np.searchsorted(nodes, np.arange(len(self) + 1))
        levels = np.append(np.flatnonzero(change_mask(self._depths)) + 1, len(self))
        scores = np.zeros(len(self))
        for low, high in pairwise(levels.tolist()):
            level_edges = slice(bounds[low], bounds[high])
            candidates = scores[ancestors[level_edges]] + log_probs[level_edges]
            scores[low:high] = np.maximum.reduceat(
                candidates, bounds[low:high] - level_edges.start
            )

        best = np.flatnonzero(scores[ancestors] + log_probs == scores[nodes])
        best = best[change_mask(nodes[best])]
        # Sum tokens along the best path by pointer jumping; each pass doubles the length covered.
        counts = np.append(0, n_tokens[best])
        backpointers = np.append(0, ancestors[best])
        while backpointers.any():
            counts = counts + counts[backpointers]
            backpointers = backpointers[backpointers]
        return counts[self._terminals], scores[self._terminals]

    def _edges(self, model: UnigramModel) -> list[np.ndarray]:
        """Return the node, ancestor, log probability and token count of every lattice edge.

        Each edge is a piece that ends at a node. Edges are sorted by node, then longest first.
        """
        active_nodes, states, edges = (
            np.arange(1, len(self)),
            np.zeros(len(self) - 1, int),
            [],
        )
        while len(active_nodes):
            length = len(edges) + 1
            starts = self._places[active_nodes - 1] - length + 1
            at_root = self._depths[active_nodes - 1] == length
            matched, states, matched_log_probs = model.step_back(
                states, self._letters[starts]
            )
            log_probs, n_tokens = np.full(len(starts), -np.inf), np.ones(
                len(starts), np.int8
            )
            log_probs[matched] = matched_log_probs
            if length == 1:
                unknown = np.isinf(log_probs)
                log_probs[unknown] = model.unknown_log_prob
                if model.spells_bytes:
                    n_tokens[unknown] = np.digitize(
                        self._letters[starts[unknown]], _UTF8_STARTS
                    )
            ancestors = np.where(at_root, 0, self._node_at[starts - 1])
            is_piece = np.isfinite(log_probs)
            edges.append(
                [
                    arr[is_piece]
                    for arr in (active_nodes, ancestors, log_probs, n_tokens)
                ]
            )
            active_nodes, states = (
                active_nodes[matched][~at_root[matched]],
                states[~at_root[matched]],
            )
        columns = [
            np.concatenate(parts) for parts in zip(*reversed(edges), strict=True)
        ]
        by_node = np.argsort(columns[0], kind="stable")
        return [column[by_node] for column in columns]


@lru_cache(maxsize=1)
def _load_model(definition: bytes) -> UnigramModel:
    return UnigramModel(definition)


def _count_block(
    model: UnigramModel, texts: Sequence[str]
) -> list[tuple[int, int, float]]:
    word_ids = defaultdict(count().__next__)
    pre_tokens = (_PRE_TOKEN.findall(model.normalize(text)) for text in texts)
    ids_by_text = [
        np.fromiter(map(word_ids.__getitem__, words), np.int32) for words in pre_tokens
    ]
    counts = np.zeros(len(word_ids), int)
    scores = np.zeros(len(word_ids))
    if words := sorted(word_ids):
        order = np.fromiter(map(word_ids.__getitem__, words), int)
        counts[order], scores[order] = PrefixTrie(words).segment(model)
    return [(counts[ids].sum(), len(ids), scores[ids].sum()) for ids in ids_by_text]
