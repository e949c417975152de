"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text.

Normalization reverses common obfuscations: homoglyphs from other scripts, leetspeak digits and
symbols, and invisible characters. A single automaton then finds all terms and exception phrases
in one pass. The weights of the terms outside exception phrases are summed and scaled by text
length. See ``lexicon_learning`` for extending a lexicon from labelled documents.
"""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gazeframe.llm.batches import with_arrow_columns
from gazeframe.llm.columns import text_or_empty

# Common English insults and threats. Terms with fewer benign uses have higher weights.
SEED_WEIGHTS = {
    "asshole*": 8.0,
    "bastard*": 6.0,
    "clown": 4.0,
    "cretin*": 6.0,
    "disgusting": 4.0,
    "dumb": 4.0,
    "dumbass*": 8.0,
    "go die": 8.0,
    "idiot*": 6.0,
    "imbecile*": 6.0,
    "jerk": 4.0,
    "kill yourself": 12.0,
    "loser*": 4.0,
    "moron*": 6.0,
    "pathetic": 4.0,
    "scum*": 6.0,
    "shut up": 4.0,
    "stupid": 5.0,
    "trash": 4.0,
    "worthless": 4.0,
}

# Benign phrases that contain a lexicon term.
EXCEPTION_PHRASES = (
    "bastard sword*",
    "circus clown",
    "class clown",
    "clown fish",
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "winners and losers",
)

# Translation tables to Latin letters: upper- and lowercase Cyrillic and Greek homoglyphs, then leetspeak.
_HOMOGLYPHS = str.maketrans(
    "АВЕКМНОРСТУХЅІЈ" "авекмнорстухѕіјԁ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "αβεηικμνορτυχ",
    "ABEKMHOPCTYXSIJ" "abekmhopctyxsijd" "ABEZHIKMNOPTYX" "abenikuvoptux",
)
_LEET_TABLE = str.maketrans("0123456789@$!", "oizeasgtbgasi")

_GREEK_CYRILLIC_PATTERN = re.compile("[\u0370-\u052f]+")
_INVISIBLE_CHAR_PATTERN = re.compile("[\u00ad\u0300-\u036f\u200b-\u200f\u2060\ufeff]")
# A digit is leetspeak when adjacent to a letter. A symbol must precede a letter, or it is treated as punctuation.
_LEET_PATTERN = re.compile(
    r"[0-9@$!](?:(?<=[^\W\d_]\d)\d*|(?<![^\w@$]!)(?<!^!)(?=[0-9@$]{0,3}[^\W\d_]))"
)
_WORD_PATTERN = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases and scoring parameters.

    Each term or exception is a word or phrase; a trailing ``*`` makes its last word a prefix match. The score
    is ``sigmoid(bias + sum of weights * length_factor)``.
    """

    weights: Mapping[str, float] = field(default_factory=SEED_WEIGHTS.copy)
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    bias: float = -4.0
    pivot_words: int = 100
    length_power: float = 0.75

    def length_factor(self, n_words: np.ndarray) -> np.ndarray:
        """Return the length normalization: 1 at ``pivot_words``, less for longer texts, below 2 for the shortest."""
        return (
            2 * self.pivot_words / (n_words + self.pivot_words)
        ) ** self.length_power


def normalize_text(text: str) -> str:
    """Return the lowercased, deobfuscated words with a single space around each. Accents are preserved."""
    text = unicodedata.normalize("NFKC", text)
    if not text.isascii():
        text = _GREEK_CYRILLIC_PATTERN.sub(
            lambda match: match[0].translate(_HOMOGLYPHS), text
        )
        text = _INVISIBLE_CHAR_PATTERN.sub("", text.lower())
    text = _LEET_PATTERN.sub(
        lambda match: match[0].translate(_LEET_TABLE), text.lower()
    )
    return " ".join(["", *_WORD_PATTERN.findall(text), ""])


def _merge_confusables(normalized_text: str) -> str:
    """Map "l" to "i" so that they match each other, since "1" or a capital "I" can represent either letter."""
    return normalized_text.replace("l", "i")


class TermMatcher:
    """Finds terms in normalized text and reports their indices. If terms normalize identically, the first is used."""

    _EXCEPTION = -1

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for index, term in [
            *((self._EXCEPTION, phrase) for phrase in exceptions),
            *enumerate(terms),
        ]:
            words = _merge_confusables(normalize_text(term)).strip()
            pattern = f" {words}" if term.endswith("*") else f" {words} "
            if words and pattern not in self._automaton:
                self._automaton.add_word(pattern, (index, len(pattern), len(words)))
        self._automaton.make_automaton()

    def find(self, normalized_text: str) -> list[int]:
        """Return the term index of every match that is not fully covered by exception phrases."""
        matches = (
            self._automaton.iter(_merge_confusables(normalized_text))
            if len(self._automaton)
            else ()
        )
        hits = [
            (index, end - pattern_len + 2, length)
            for end, (index, pattern_len, length) in matches
        ]
        excluded = {
            position
            for index, start, length in hits
            if index == self._EXCEPTION
            for position in range(start, start + length)
        }
        return [
            index
            for index, start, length in hits
            if not excluded.issuperset(range(start, start + length))
        ]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that cannot overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), text_column: str = "text"
) -> DataFrame:
    """Add ``toxicity`` (0 to 1; 0.5 or higher is toxic), ``n_toxic_terms`` and the distinct ``toxic_terms``.

    The score depends only on the text, so duplicate rows get the same score. NULL and empty texts are scored
    like any text with no matches, and long texts are not truncated. Overlapping terms are all counted.
    Existing columns with these three names are overwritten, and all others pass through. Empty input
    produces an empty result.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    matcher = TermMatcher(terms, lexicon.exceptions)

    def score_batch(texts: pa.Array) -> list:
        normalized_texts = [normalize_text(text) for text in texts.to_pylist()]
        hits = [matcher.find(text) for text in normalized_texts]
        n_words = np.array([text.count(" ") - 1 for text in normalized_texts])
        totals = np.array(
            [sum(weights[index] for index in doc_hits) for doc_hits in hits], float
        )
        return [
            sigmoid(lexicon.bias + totals * lexicon.length_factor(n_words)),
            [len(doc_hits) for doc_hits in hits],
            [sorted({terms[index] for index in doc_hits}) for doc_hits in hits],
        ]

    schema = "toxicity double, n_toxic_terms long, toxic_terms array<string>"
    return with_arrow_columns(docs, [text_or_empty(text_column)], score_batch, schema)
