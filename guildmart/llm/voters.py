"""Lexicon and regex labeling functions for toxicity, and the term extraction they rely on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from guildmart.llm.batches import (
    binary_array,
    changes,
    flatten_to_bytes,
    list_array,
    lengths_to_offsets,
    find_true_runs,
)

# Common abusive terms, by category and language.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile loser losers clown jerk fool dumbass scum scumbag".split(),
    "contempt": "stupid dumb pathetic worthless disgusting ugly filthy trash garbage vermin".split(),
    "profanity": "fuck fucking shit bitch bastard asshole crap".split(),
    "violence": "kill murder strangle stab lynch".split(),
    "german": "arschloch dummkopf trottel vollidiot abschaum mistkerl scheiße".split(),
    "french": "connard connasse abruti crétin imbécile salaud ordure merde".split(),
    "spanish": "idiota imbécil estúpido gilipollas pendejo cabrón escoria mierda".split(),
}

# Phrase patterns, in RE2 syntax.
PATTERNS = {
    "personal_attack": r"(?i)\b(you are|you're|du bist|tu es|eres) (such |so )?(an? |ein |un )",
    "dismissal": r"(?i)\b(shut up|go to hell|drop dead|get lost|nobody likes you|halt die klappe|ta gueule)\b",
    "masked_word": r"(?i)\b(f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|[i1]d[1!][o0]t|idi0t)",
    "shouting": r"[A-Z]{4,}!{2,}",
}

# A word also matches by its prefixes of these lengths, so a lexicon can contain a stem like "idio*".
STEM_LETTERS = (4, 6)

_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte >= 0x80 for byte in range(256)])
# Non-ASCII whitespace and punctuation.
_WIDE_SEPARATORS = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


class LabelingFunctions(NamedTuple):
    """Labeling functions that fire when a text contains a lexicon term or matches a pattern anywhere."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> list[str]:
        return sorted(set().union(*self.lexicons.values()))

    def votes(self, texts: pa.Array) -> pa.Array:
        """Return one bitmask per text, with bit i set if labeling function i fires."""
        term_masks = dict.fromkeys(self.terms, 0)
        for i, lexicon in enumerate(self.lexicons.values()):
            term_masks.update({term: term_masks[term] | 1 << i for term in lexicon})
        feature_masks = np.array(
            [
                *term_masks.values(),
                *(1 << i for i in range(len(self.lexicons), len(self.names))),
            ]
        )
        row_indices, feature_ids = find_feature_matches(
            texts, list(term_masks), list(self.patterns.values())
        )
        votes = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(votes, row_indices, feature_masks[feature_ids])
        return pa.array(votes)

    def unpacked(self, votes: np.ndarray) -> np.ndarray:
        """Unpack the bitmasks from :meth:`votes` into one boolean column per labeling function."""
        return votes[:, None] >> np.arange(len(self.names)) & 1 == 1


def terms_of(texts: pa.Array) -> pa.Array:
    """Return the distinct lowercase words and stems of each text."""
    offsets, tokens = _tokenize(texts)
    terms = _with_stems(tokens.dictionary).dictionary_encode()
    row_indices, term_ids = _deduplicate_pairs(
        _occurrences(offsets, tokens, terms.indices)
    )
    return list_array(
        terms.dictionary.take(term_ids),
        row_indices.searchsorted(np.arange(len(offsets))),
    )


def find_feature_matches(
    texts: pa.Array, terms: Sequence[str], patterns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct, sorted (row index, feature id) matches. Terms are numbered first, then patterns."""
    offsets, tokens = _tokenize(texts)
    pairs = _occurrences(
        offsets,
        tokens,
        pc.index_in(_with_stems(tokens.dictionary), pa.array(terms, pa.string())),
    )
    for feature_id, pattern in enumerate(patterns, len(terms)):
        pairs.append(
            np.flatnonzero(pc.match_substring_regex(texts, pattern)) << 32 | feature_id
        )
    return _deduplicate_pairs(pairs)


def _occurrences(
    offsets: np.ndarray, tokens: pa.DictionaryArray, term_ids: pa.Array
) -> list[np.ndarray]:
    """Return a bit-packed (row index, term id) pair per occurrence of a :func:`_with_stems` form that has an id."""
    pairs = []
    for form_term_ids in (
        term_ids.fill_null(-1).to_numpy().reshape(1 + len(STEM_LETTERS), -1)
    ):
        token_term_ids = form_term_ids[tokens.indices.to_numpy()]
        match_positions = np.flatnonzero(token_term_ids >= 0)
        pairs.append(
            (offsets.searchsorted(match_positions, "right") - 1) << 32
            | token_term_ids[match_positions]
        )
    return pairs


def _deduplicate_pairs(pairs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(np.concatenate(pairs))
    return np.divmod(packed[changes(packed)], 1 << 32)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the offset of each text's first token, and all tokens as a dictionary-encoded array."""
    data, offsets = flatten_to_bytes(
        pc.replace_substring_regex(texts, _WIDE_SEPARATORS, " ")
    )
    in_word = _IS_WORD_BYTE.take(data)
    starts, ends = find_true_runs(in_word, offsets)
    tokens = binary_array(data[in_word], lengths_to_offsets(ends - starts)).view(
        pa.string()
    )
    return starts.searchsorted(offsets), tokens.dictionary_encode()


def _with_stems(words: pa.Array) -> pa.Array:
    """Return the lowercased words followed by their stems of each length, with null where a word is too short."""
    words = pc.utf8_lower(words)
    lengths, forms = pc.utf8_length(words), [words]
    for stem_length in STEM_LETTERS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
        )
        forms.append(pc.if_else(pc.greater_equal(lengths, stem_length), stems, None))
    return pa.concat_arrays(forms)
