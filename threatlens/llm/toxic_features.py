"""Extract dense text features for the toxicity model, and the word counts used to learn its lexicon."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threatlens.llm.arrays import to_binary_array, lengths_to_offsets, sorted_unique
from threatlens.llm.words import to_byte_buffer

# Common English insults, which are counted regardless of the training labels.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "disgusting",
    "dumb",
    "fool",
    "fuck",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "shit",
    "stupid",
    "ugly",
    "worthless",
)
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "yourselves",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "ton",
    "vous",
    "votre",
    "tú",
    "tus",
    "usted",
    "ustedes",
    "vosotros",
)
# Leetspeak characters used to evade filters, and the letters they replace.
STAND_INS = b"013457@$!*"
STOOD_FOR = b"oieastasi*"
STEM_LENGTHS = (4, 5)
# A word gets full weight as evidence for a text's label if it occurs once per this many words.
# This normalizes for length, since long texts contain many words by chance.
EVIDENCE_SPAN_WORDS = 100
# An entry's strength is the toxic fraction of its evidence, smoothed by adding this much clean evidence.
CLEAN_PRIOR = 1.5
STRENGTH_THRESHOLDS = (0.5, 0.7, 0.85, 0.95)
NEARBY_WORDS = 5

FEATURES = (
    "n_words",
    "strongest_entry",
    *(
        f"{measure}_{lexicon}"
        for lexicon in (*STRENGTH_THRESHOLDS, "insults")
        for measure in ("hits", "density")
    ),
    "second_person_rate",
    "second_person_closeness",
    "hits_near_second_person",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "stand_in_rate",
    "stretched_letter_rate",
    "spaced_letter_rate",
    "disguised_hits",
)


def _marks(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


_LEET_TRANSLATION = np.frombuffer(bytes.maketrans(STAND_INS, STOOD_FOR), np.uint8)
_IS_LETTER = _marks(
    bytes(byte for byte in range(256) if byte >= 0x80 or chr(byte).isalpha())
)
_IS_LEET_CHAR = _marks(STAND_INS)


@dataclass(frozen=True)
class Lexicon:
    """Words and stems (written ``stem-``), each with its total evidence weight from ``clean`` and ``toxic`` texts.

    ``heaviest_clean`` is the maximum weight contributed by a single clean text.
    """

    entries: pa.Array
    clean: np.ndarray
    toxic: np.ndarray
    heaviest_clean: np.ndarray


class TokenizedTexts:
    """A batch of texts split into words: lowercased runs of letters, with leetspeak normalized."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = to_byte_buffer(texts)
        self.is_letter = _letter_mask(self.data)
        is_leet = _IS_LEET_CHAR.take(self.data)
        before_letter = np.roll(self.is_letter, -1)
        is_obfuscated = is_leet & (before_letter | np.roll(is_leet & before_letter, -1))
        in_word = self.is_letter | is_obfuscated
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        encoded = to_binary_array(
            _LEET_TRANSLATION.take(self.data[in_word]), lengths_to_offsets(self.lengths)
        ).dictionary_encode()
        self.vocabulary = pc.utf8_lower(encoded.dictionary.view(pa.string()))
        self.which = encoded.indices.to_numpy()
        self.counts = np.diff(np.searchsorted(starts, self.text_bounds))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.disguised = sorted_unique(
            np.searchsorted(starts, np.flatnonzero(is_obfuscated), side="right") - 1
        )

    def entries(self) -> list[pa.Array]:
        """Return the lexicon entries for each vocabulary word: the word itself and its stems."""
        stems = (
            pc.utf8_slice_codeunits(self.vocabulary, 0, length)
            for length in STEM_LENGTHS
        )
        return [
            self.vocabulary,
            *(pc.binary_join_element_wise(stem, "-", "") for stem in stems),
        ]

    def places_of(self, terms: tuple[str, ...]) -> np.ndarray:
        return np.flatnonzero(
            pc.is_in(self.vocabulary, pa.array(terms)).to_numpy(zero_copy_only=False)[
                self.which
            ]
        )

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners[positions], minlength=len(self.counts))

    def greatest_per_text(
        self, positions: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        max_values = np.zeros(len(self.counts))
        np.maximum.at(max_values, self.owners[positions], values)
        return max_values

    def bytes_per_text(self, mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, self.text_bounds[:-1], dtype=np.int32)


class Evidence:
    """The evidence ``weight`` that each text (``owner``) contributes to each lexicon ``entry`` it contains.

    The weight is the entry's occurrences per :data:`EVIDENCE_SPAN_WORDS` words, capped at the number of
    distinct matching words, so several words sharing a stem outweigh a single repeated word.
    """

    def __init__(self, words: TokenizedTexts):
        entries = pa.concat_arrays(words.entries()).dictionary_encode()
        n_texts = len(words.counts)
        entry_ids = (
            entries.indices.to_numpy()
            .astype(np.int64)
            .reshape(1 + len(STEM_LENGTHS), -1)
        )
        word_postings = np.unique_all(
            entry_ids[0, words.which] * n_texts + words.owners
        )
        entry_postings = np.unique_inverse(
            entry_ids[:, words.which[word_postings.indices]] * n_texts
            + words.owners[word_postings.indices]
        )
        self.entries, (self.entry, self.owner) = entries.dictionary, np.divmod(
            entry_postings.values, n_texts
        )
        # The stems of a short word are identical, so count them only once.
        is_distinct = np.diff(entry_postings.inverse_indices, axis=0, prepend=-1) != 0
        n_forms, term_freqs = (
            np.bincount(entry_postings.inverse_indices.ravel(), weights.ravel())
            for weights in (is_distinct, is_distinct * word_postings.counts)
        )
        # Round to multiples of 1/1024 so that floating-point sums are exact and order-independent.
        self.weight = (
            np.round(
                1024
                * np.minimum(
                    EVIDENCE_SPAN_WORDS * term_freqs / words.counts[self.owner], n_forms
                )
            )
            / 1024
        )
        self._held = entry_postings.inverse_indices
        self._said = word_postings.inverse_indices

    def weight_at(self, entry_type: int, positions: np.ndarray) -> np.ndarray:
        """Return the per-text weight of each word in ``positions``, for one type of :meth:`TokenizedTexts.entries`."""
        return self.weight[self._held[entry_type, self._said[positions]]]


def build_lexicon(texts: pa.Array, labels: np.ndarray) -> Lexicon:
    """Build a lexicon of every entry found in the labelled texts."""
    evidence = Evidence(TokenizedTexts(texts))
    toxic = evidence.weight * labels[evidence.owner]
    clean = evidence.weight - toxic
    max_clean = np.zeros(len(evidence.entries))
    np.maximum.at(max_clean, evidence.entry, clean)
    return Lexicon(
        evidence.entries,
        np.bincount(evidence.entry, clean),
        np.bincount(evidence.entry, toxic),
        max_clean,
    )


def extract_text_features(
    texts: pa.Array, lexicon: Lexicon, train_labels: np.ndarray | None = None
) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text.

    Pass ``train_labels`` for texts that the lexicon was built from. Each text's own contribution is then
    subtracted from the counts (leave-one-out), so that its features resemble those of an unseen text.
    """
    words = TokenizedTexts(texts)
    n_words = np.maximum(words.counts, 1)
    data = words.data
    strengths = _compute_word_strengths(words, lexicon, train_labels)
    hits = [
        *(np.flatnonzero(strengths >= threshold) for threshold in STRENGTH_THRESHOLDS),
        words.places_of(INSULTS),
    ]
    offensive = np.union1d(hits[1], hits[-1])
    second_person = words.places_of(SECOND_PERSON)
    distances = _nearest_target_distances(offensive, second_person, words.owners)
    is_elongated = (
        words.is_letter & (data == np.roll(data, 1)) & (data == np.roll(data, 2))
    )
    one_letter = np.flatnonzero(words.lengths == 1)
    spaced = one_letter[2:][
        (one_letter[2:] - one_letter[:-2] == 2)
        & (words.owners[one_letter[2:]] == words.owners[one_letter[:-2]])
    ]
    n_letters = np.maximum(words.bytes_per_text(words.is_letter), 1)
    columns = [
        words.counts,
        words.greatest_per_text(hits[0], strengths[hits[0]]),
        *(
            words.per_text(positions) / divisor
            for positions in hits
            for divisor in (1, n_words)
        ),
        words.per_text(second_person) / n_words,
        words.greatest_per_text(offensive, 1 / np.maximum(distances, 1)),
        words.per_text(offensive[distances <= NEARBY_WORDS]),
        words.bytes_per_text((data >= ord("A")) & (data <= ord("Z"))) / n_letters,
        words.bytes_per_text((data == ord("!")) | (data == ord("?"))) / n_words,
        words.bytes_per_text(
            ~words.is_letter
            & (data > ord(" "))
            & ((data < ord("0")) | (data > ord("9")))
        )
        / n_words,
        words.per_text(words.disguised) / n_words,
        words.bytes_per_text(is_elongated) / n_words,
        words.per_text(spaced) / n_words,
        words.per_text(np.intersect1d(offensive, words.disguised)),
    ]
    return np.column_stack(columns)


def _letter_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters and all non-ASCII bytes, excluding the symbols U+0080-00BF and U+2000-2FFF."""
    is_letter = _IS_LETTER.take(data)
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        is_letter[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    return is_letter


def _compute_word_strengths(
    words: TokenizedTexts, lexicon: Lexicon, train_labels: np.ndarray | None
) -> np.ndarray:
    """Return the maximum strength among each word's matching lexicon entries."""
    strengths = np.zeros(len(words.which))
    lexicon_indices = (
        pc.index_in(pa.concat_arrays(words.entries()), lexicon.entries)
        .fill_null(-1)
        .to_numpy()
    )
    train_evidence = None if train_labels is None else Evidence(words)
    for entry_type, vocab_to_entry in enumerate(
        lexicon_indices.reshape(1 + len(STEM_LENGTHS), -1)
    ):
        positions = np.flatnonzero((vocab_to_entry >= 0)[words.which])
        entry_ids = vocab_to_entry[words.which[positions]]
        total = lexicon.clean[entry_ids] + lexicon.toxic[entry_ids]
        toxic = lexicon.toxic[entry_ids]
        if train_evidence is not None:
            weights = train_evidence.weight_at(entry_type, positions)
            total = total - weights
            toxic = toxic - weights * train_labels[words.owners[positions]]
        strengths[positions] = np.maximum(
            strengths[positions], toxic / (total + CLEAN_PRIOR)
        )
    return strengths


def _nearest_target_distances(
    positions: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in the same text, or infinity if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    neighbors = targets.take(
        np.searchsorted(targets, positions) - np.array([[0], [1]]), mode="clip"
    )
    return np.where(
        text_ids[neighbors] == text_ids[positions], abs(neighbors - positions), np.inf
    ).min(axis=0)
