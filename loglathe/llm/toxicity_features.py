"""Dense features for toxicity scoring. Each distinct token is processed once per batch."""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loglathe.llm.batches import list_array, lengths_to_parent_indices
from loglathe.llm.toxic_lexicon import LEANING, STRONG, WEAK, Lexicon

PASSAGE_WORDS = 100
NEAR_WORDS = 5
# Forms of "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine deinen deiner euch euer eure
    tu toi te ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros vuestro
""".split()
# Leetspeak characters used in place of letters.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi", ".-_*")
_OUTER_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»‘’“”„…–—"
_OBFUSCATED_PATTERN = r"\pL[013457@$!*._]+\pL|^[01@$]\pL\pL|\pL-\pL-\pL"
_ELONGATED_PATTERN = "|".join(f"{letter}{{3,}}" for letter in string.ascii_lowercase)

FEATURE_NAMES = (
    "strong_density",
    "weak_density",
    "leaning_density",
    "n_strong",
    "n_distinct_listed",
    "most_listed_in_a_passage",
    "second_person_rate",
    "second_person_proximity",
    "capitalized_rate",
    "all_capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_listed_rate",
)


class Tokens:
    """The whitespace-delimited tokens of a batch of texts, with their normalized forms."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.utf8_split_whitespace(texts.cast(pa.string()))
        encoded = token_lists.flatten().dictionary_encode()
        self.distinct = encoded.dictionary
        token_ids = encoded.indices.to_numpy()
        is_token = pc.binary_length(self.distinct).to_numpy()[token_ids] > 0
        self.kinds = token_ids[is_token]
        self.rows = lengths_to_parent_indices(token_lists.value_lengths().to_numpy())[
            is_token
        ]
        self.n_tokens = np.bincount(self.rows, minlength=len(texts))

        self.trimmed = pc.utf8_trim(self.distinct, _OUTER_PUNCTUATION)
        lower = pc.utf8_lower(self.trimmed)
        self.is_obfuscated = pc.match_substring_regex(
            lower, f"{_OBFUSCATED_PATTERN}|{_ELONGATED_PATTERN}"
        )
        deobfuscated = pa.array(
            map(_deobfuscate, lower.filter(self.is_obfuscated).to_pylist()), pa.string()
        )
        self.plain = pc.replace_with_mask(lower, self.is_obfuscated, deobfuscated)

    def words(self) -> pa.ListArray:
        """Return the normalized words of each text."""
        return list_array(self.plain.take(self.kinds), self.n_tokens)

    def each(self, per_distinct_token: pa.Array) -> np.ndarray:
        """Expand one value per distinct token to one value per token occurrence."""
        return per_distinct_token.to_numpy(zero_copy_only=False)[self.kinds]

    def total(self, per_token: np.ndarray) -> np.ndarray:
        """Sum the per-token values for each text."""
        return np.bincount(self.rows, per_token, len(self.n_tokens))

    def rate(self, per_token: np.ndarray) -> np.ndarray:
        """Average the per-token values for each text, returning 0 for texts with no tokens."""
        return self.total(per_token) / np.maximum(self.n_tokens, 1)


def dense_features(tokens: Tokens, lexicon: Lexicon) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in FEATURE_NAMES order.

    A match ("listed" in the feature names) is a token with a lexicon tier of WEAK or higher.
    """
    n_texts = len(tokens.n_tokens)
    tiers = lexicon.tiers_of(tokens.plain)[tokens.kinds]
    is_match = tiers >= WEAK
    is_obfuscated = tokens.each(tokens.is_obfuscated)
    is_second_person = tokens.each(pc.is_in(tokens.plain, pa.array(SECOND_PERSON)))
    # Pad positions between texts so that distance-based features never cross a text boundary.
    positions = np.arange(len(tiers)) + tokens.rows.astype(np.int64) * PASSAGE_WORDS
    match_positions = positions[is_match]
    match_rows = tokens.rows[is_match]

    passage_counts = np.searchsorted(
        match_positions, match_positions + PASSAGE_WORDS
    ) - np.arange(len(match_positions))
    max_passage_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_passage_counts, match_rows, passage_counts)
    distinct_match_rows = np.unique([match_rows, tokens.kinds[is_match]], axis=1)[0]

    pronoun_positions = np.concatenate(
        [[-np.inf], positions[is_second_person & ~is_match], [np.inf]]
    )
    next_idx = np.searchsorted(pronoun_positions, match_positions)
    distances = np.minimum(
        pronoun_positions[next_idx] - match_positions,
        match_positions - pronoun_positions[next_idx - 1],
    )

    first_letters = pc.utf8_slice_codeunits(tokens.trimmed, 0, 1)
    lengths = pc.utf8_length(tokens.trimmed)
    is_all_caps = pc.and_(pc.utf8_is_upper(tokens.trimmed), pc.greater(lengths, 1))
    return np.column_stack(
        [
            tokens.rate(tiers >= STRONG),
            tokens.rate(is_match),
            tokens.rate(tiers >= LEANING),
            tokens.total(tiers >= STRONG),
            np.bincount(distinct_match_rows, minlength=n_texts),
            max_passage_counts,
            tokens.rate(is_second_person),
            np.bincount(match_rows, (distances <= NEAR_WORDS) / distances, n_texts),
            tokens.rate(tokens.each(pc.utf8_is_upper(first_letters))),
            tokens.rate(tokens.each(is_all_caps)),
            tokens.rate(
                tokens.each(pc.subtract(pc.utf8_length(tokens.distinct), lengths))
            ),
            tokens.rate(tokens.each(pc.count_substring(tokens.distinct, "!"))),
            tokens.rate(is_obfuscated),
            tokens.rate(is_obfuscated & is_match),
        ]
    )


def _deobfuscate(word: str) -> str:
    """Map leetspeak to letters and collapse runs of three or more identical characters to one."""
    return re.sub(r"(.)\1{2,}", r"\1", word.translate(LOOKALIKES))
