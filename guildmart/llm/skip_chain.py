"""A skip-chain conditional random field (Sutton and McCallum, 2004) for document-level entity tagging.

Adjacent tokens are linked as in a linear-chain CRF. Each token is also linked to its next case-insensitive
match in the document, at any distance, and all these skip edges share one potential. For example,
"Dr. Okoro" in the first line is evidence for a standalone "OKORO" in the last. Skip edges create cycles, so
both training and inference use loopy belief propagation.

Over a long chain of mentions, that evidence decays and is outweighed by mentions without useful context.
During tagging, the most confident mention of a spelling in a document therefore also acts as a *hub*,
which sends its message directly to all the other mentions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from guildmart.llm.batches import RangeHashes, lengths_to_offsets, mix64, find_true_runs
from guildmart.llm.learning import Adam

# Each sweep propagates messages across one edge.
SWEEPS = 10

_LETTER, _CAPITAL, _DIGIT = 1, 2, 4
_BASIC_PLANE = list(map(chr, range(0x10000)))
_CHAR_CLASSES = np.array(
    [
        _CAPITAL if char.isupper() else _DIGIT if char.isdigit() else char.isalpha()
        for char in _BASIC_PLANE
    ],
    np.uint8,
)
_LOWERCASE_TABLE = np.array([ord(char.lower()[0]) for char in _BASIC_PLANE], np.uint16)
# Digits separated by one of these characters form a single token.
_DIGIT_SEPARATORS = list(b" .-")
# Pad with two lowercase words so that context features never cross from one text into another.
_TEXT_SEPARATOR = "\nx\nx\n"
_MIN_SKIP_LENGTH, _MIN_FEATURE_COUNT = 3, 5
# L1 and L2 regularisation strengths. L1 keeps weights at zero for words that appear next to entities by chance.
_LASSO, _RIDGE = 0.7, 0.01


class Span(NamedTuple):
    """An entity span, with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class TokenGraph:
    """A graph of candidate entity tokens: those with an uppercase letter or a digit. Others only provide context.

    ``edges`` holds a pair of token index arrays per potential: adjacent tokens one character apart, other adjacent
    tokens, and skip edges. ``mentions`` indexes the tokens long enough for a skip edge. ``spellings`` holds
    case-insensitive token hashes, salted per text.
    """

    def __init__(self, texts: Sequence[str]):
        code_points = np.frombuffer(
            _TEXT_SEPARATOR.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        char_classes = _CHAR_CLASSES.take(code_points, mode="clip")
        between_digits = 1 + np.flatnonzero(
            (char_classes[:-2] == _DIGIT) & (char_classes[2:] == _DIGIT)
        )
        char_classes[
            between_digits[np.isin(code_points[between_digits], _DIGIT_SEPARATORS)]
        ] = _DIGIT
        starts, ends = find_true_runs(char_classes > 0, np.array([0]))
        class_flags = np.bitwise_or.reduceat(char_classes, starts)
        hashes = RangeHashes(_LOWERCASE_TABLE.take(code_points, mode="clip"))
        candidates = np.flatnonzero(class_flags > _LETTER)

        def hash_word(offset: int) -> np.ndarray:
            return hashes.of(starts[candidates + offset], ends[candidates + offset])

        def encode_shape(offset: int) -> np.ndarray:
            token_idx = candidates + offset
            length_bin = np.digitize(
                ends[token_idx] - starts[token_idx], (2, 3, 4, 5, 9, 16)
            )
            length_bin = np.where(
                class_flags[token_idx] < _DIGIT, np.minimum(length_bin, 2), length_bin
            )
            return (
                length_bin << 6
                | char_classes[starts[token_idx]] << 3
                | class_flags[token_idx]
            ).astype(np.uint64)

        # Learn separate weights for alphabetic, numeric and alphanumeric tokens, splitting the last two by length.
        is_mixed = class_flags[candidates] > _DIGIT
        is_long = ends[candidates] - starts[candidates] >= 8
        token_type = np.where(
            class_flags[candidates] < _DIGIT, 0, 1 + is_mixed + 2 * is_long
        ).astype(np.uint64)
        word, prev_word = hash_word(0), hash_word(-1)
        left_sep = hashes.of(ends[candidates - 1], starts[candidates])
        right_sep = hashes.of(ends[candidates], starts[candidates + 1])
        feature_templates = (
            [],
            [encode_shape(0)],
            [word],
            [left_sep],
            [right_sep],
            [prev_word],
            [prev_word, left_sep],
            [hash_word(-2), prev_word, left_sep],
            [right_sep, hash_word(1)],
            [encode_shape(-1), left_sep],
            [right_sep, encode_shape(1)],
            [encode_shape(-1), left_sep, encode_shape(0), right_sep, encode_shape(1)],
            [hash_word(-2), encode_shape(-1), left_sep],
            [word == prev_word, word == hash_word(1)],
        )
        self.features = np.array(
            [
                reduce(
                    lambda acc, part: mix64(acc) + part,
                    parts,
                    token_type + np.uint64(template_id << 16),
                )
                for template_id, parts in enumerate(feature_templates)
            ]
        )

        text_starts = lengths_to_offsets(
            [len(text) + len(_TEXT_SEPARATOR) for text in texts]
        ) + len(_TEXT_SEPARATOR)
        self.rows = text_starts.searchsorted(starts[candidates], "right") - 1
        self.starts, self.ends = (
            starts[candidates] - text_starts[self.rows],
            ends[candidates] - text_starts[self.rows],
        )

        chain_sources = np.flatnonzero(np.diff(candidates) == 1)
        has_one_char_gap = (
            self.starts[chain_sources + 1] - self.ends[chain_sources] == 1
        )
        spellings = mix64(word) + self.rows.astype(np.uint64)
        mentions = np.flatnonzero(self.ends - self.starts >= _MIN_SKIP_LENGTH)
        mentions = mentions[np.argsort(spellings[mentions], kind="stable")]
        skip_idx = np.flatnonzero(
            (np.diff(spellings[mentions]) == 0) & (np.diff(candidates[mentions]) > 1)
        )
        self.edges = [
            (src, src + 1)
            for src in (
                chain_sources[has_one_char_gap],
                chain_sources[~has_one_char_gap],
            )
        ]
        self.edges.append((mentions[skip_idx], mentions[skip_idx + 1]))
        self.mentions = mentions
        self.spellings = spellings


class SkipChainTagger(NamedTuple):
    """A skip-chain CRF entity tagger.

    Label 0 is "no entity", and label i + 1 is ``kinds[i]``. The last column of ``weights`` is reserved for unknown
    features and is always 0.
    """

    kinds: list[str]
    features: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, Sequence[Span]]], steps: int = 120
    ) -> SkipChainTagger:
        """Train on annotated texts by regularised maximum likelihood, with marginals from loopy belief propagation.

        Pairwise potentials may only penalise label disagreement. If they could reward agreement on an entity label,
        a long enough run of repeated words would be tagged as an entity without any evidence.
        """
        kinds = sorted({span.kind for _, spans in examples for span in spans})
        graph = TokenGraph([text for text, _ in examples])
        labels = np.zeros(len(graph.rows), np.int64)
        for row, (_, spans) in enumerate(examples):
            doc_slice = slice(*graph.rows.searchsorted([row, row + 1]))
            for kind, start, end in spans:
                labels[doc_slice][
                    (graph.starts[doc_slice] >= start) & (graph.ends[doc_slice] <= end)
                ] = 1 + kinds.index(kind)
        targets = np.eye(len(kinds) + 1, dtype=np.float32)[:, labels]

        features, counts = np.unique(graph.features, return_counts=True)
        features = features[counts >= _MIN_FEATURE_COUNT]
        weights = np.zeros((len(targets), len(features) + 1), np.float32)
        tagger = cls(
            kinds,
            features,
            weights,
            np.zeros((len(graph.edges), len(targets), len(targets)), np.float32),
        )
        columns = tagger._columns(graph)
        optimiser = Adam([weights, tagger.potentials], 0.3, steps)
        observed = np.array(
            [targets[:, src] @ targets[:, dst].T for src, dst in graph.edges]
        )
        for _ in range(steps):
            beliefs, expected = tagger._propagate(graph.edges, tagger._local(columns))
            errors = np.tile(beliefs - targets, len(columns))
            weight_grad = np.array(
                [
                    np.bincount(columns.ravel(), error, len(features) + 1)
                    for error in errors
                ]
            )
            weight_grad[:, -1] = 0
            weight_grad += _LASSO * np.sign(weights) + _RIDGE * weights
            optimiser.step(
                [weight_grad, expected - observed + _RIDGE * tagger.potentials]
            )
            tagger.potentials[:] = np.minimum(tagger.potentials, 0) * (
                1 - np.eye(len(targets))
            )
        return tagger

    def beliefs(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label (rows) for each token (columns)."""
        return self._propagate(graph.edges, self._local(self._columns(graph)))[0]

    def tag(self, texts: Sequence[str], confidence: float = 0.5) -> list[list[Span]]:
        """Return each text's spans, merging adjacent tokens whose belief in the same kind exceeds ``confidence``."""
        graph = TokenGraph(texts)
        spans = [[] for _ in texts]
        for token, label in zip(
            *np.nonzero(self._through_hubs(graph, confidence)[1:].T > confidence),
            strict=True,
        ):
            doc_spans = spans[graph.rows[token]]
            span = Span(
                self.kinds[label], int(graph.starts[token]), int(graph.ends[token])
            )
            if (
                doc_spans
                and doc_spans[-1].kind == span.kind
                and span.start - doc_spans[-1].end <= 2
            ):
                span = span._replace(start=doc_spans.pop().start)
            doc_spans.append(span)
        return spans

    def _through_hubs(self, graph: TokenGraph, confidence: float) -> np.ndarray:
        """Return, per token, the more confident of its :meth:`beliefs` and the beliefs from its neighbours and hub.

        A hub's message can turn an adjacent token into the hub of another spelling, so this iterates until no new
        hubs appear. Each hub sends a single one-way message, so mentions without context cannot outweigh it.
        """

        def max_entity_prob(beliefs: np.ndarray) -> np.ndarray:
            return beliefs[1:].max(axis=0, initial=0)

        unary_scores = self._local(self._columns(graph))
        pending = graph.mentions
        beliefs = self._propagate(graph.edges, unary_scores)[0]
        while True:
            chain_beliefs = self._propagate(graph.edges[:-1], unary_scores)[0]
            beliefs = np.where(
                max_entity_prob(chain_beliefs) > max_entity_prob(beliefs),
                chain_beliefs,
                beliefs,
            )
            hub_candidates = pending[max_entity_prob(beliefs[:, pending]) > confidence]
            if not len(hub_candidates):
                return beliefs
            hub_candidates = hub_candidates[
                np.argsort(-max_entity_prob(beliefs[:, hub_candidates]), kind="stable")
            ]
            spellings, best_idx = np.unique(
                graph.spellings[hub_candidates], return_index=True
            )
            has_hub = np.isin(graph.spellings[pending], spellings)
            receivers = pending[has_hub]
            pending = pending[~has_hub]
            hubs = hub_candidates[best_idx][
                spellings.searchsorted(graph.spellings[receivers])
            ]
            unary_scores[:, receivers] += np.log(
                np.exp(self.potentials[-1]).T @ beliefs[:, hubs]
            ) * (receivers != hubs)

    def _columns(self, graph: TokenGraph) -> np.ndarray:
        columns = pc.index_in(pa.array(graph.features.ravel()), pa.array(self.features))
        return (
            columns.fill_null(len(self.features))
            .to_numpy()
            .reshape(graph.features.shape)
        )

    def _local(self, columns: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(column, axis=1) for column in columns)

    def _propagate(
        self, edges: Sequence[tuple], unary_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run sum-product sweeps. Return token beliefs and the pairwise beliefs summed over each potential's edges."""
        couplings = np.exp(self.potentials[: len(edges)])
        src_nodes, dst_nodes = (
            np.concatenate(side) for side in zip(*edges, strict=True)
        )
        endpoints = np.concatenate([src_nodes, dst_nodes])
        bounds = lengths_to_offsets([len(src) for src, _ in edges] * 2)[1:-1]

        # ``log_messages`` holds the message that each edge endpoint receives from the opposite endpoint.
        log_messages, logits = (
            np.zeros((len(unary_scores), len(endpoints)), np.float32),
            unary_scores,
        )
        for _ in range(SWEEPS):
            cavities = np.split(
                _softmax(logits.take(endpoints, axis=1) - log_messages), bounds, axis=1
            )
            src_cavities, dst_cavities = (
                cavities[: len(couplings)],
                cavities[len(couplings) :],
            )
            backward = map(np.matmul, couplings, dst_cavities)
            forward = map(np.matmul, couplings.swapaxes(1, 2), src_cavities)
            log_messages = np.log(np.hstack([*backward, *forward]))
            logits = unary_scores + np.array(
                [
                    np.bincount(endpoints, message, unary_scores.shape[1])
                    for message in log_messages
                ],
                np.float32,
            )

        pairwise_beliefs = [
            coupling * ((src / (src * (coupling @ dst)).sum(axis=0)) @ dst.T)
            for coupling, src, dst in zip(
                couplings, src_cavities, dst_cavities, strict=True
            )
        ]
        return _softmax(logits), np.array(pairwise_beliefs)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(np.maximum(logits - logits.max(axis=0), -40))
    return weights / weights.sum(axis=0)
