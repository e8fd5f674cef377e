"""Split texts into sentences of normalized lowercase words, undoing common obfuscations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillstar.llm.arrays import offsets_to_segment_ids, segment_offsets, segment_sums
from tillstar.llm.words import EncodedWords

# Unpunctuated text is split after this many words, so that a very long sentence cannot dilute a single word's signal.
MAX_SENTENCE_WORDS = 16

_MIN_SPELLED_OUT_LETTERS = 4

# Digits and symbols commonly substituted for letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
_LEETSPEAK_PATTERN = regex.compile(r"(?<![0-9@$])[013457@$]{1,2}(?=\p{L})")
_NON_LETTER_PATTERN = regex.compile(r"[^\p{L}\n]+")


@dataclass(frozen=True)
class Sentences:
    """Encoded ``words`` with one segment per sentence. Text ``i`` spans sentences ``offsets[i]`` to ``offsets[i + 1]``.

    Words are deduplicated within a sentence, so that repeating a harmless word cannot make it score as toxic.
    """

    words: EncodedWords
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split non-null texts into sentences. "S.t.u-pid", "$tup1d" and "s t u p i d" all normalize to "stupid"."""
        raw = EncodedWords.of(texts)
        last_chars = pc.utf8_slice_codeunits(raw.distinct, -1)
        is_start = np.append(
            True,
            pc.is_in(last_chars, pa.array(list(".!?"))).to_numpy(zero_copy_only=False)[
                raw.index
            ],
        )
        is_start[raw.offsets] = True
        starts = np.flatnonzero(is_start)
        is_start[:-1] = (
            np.arange(len(raw.index)) - starts[offsets_to_segment_ids(starts)]
        ) % MAX_SENTENCE_WORDS == 0
        starts = np.flatnonzero(is_start)
        normalized, index = _join_spelled_out(raw, _normalize_words(raw.distinct))
        normalized = normalized.dictionary_encode()
        packed_keys = np.sort(
            offsets_to_segment_ids(starts).astype(np.int64) << 32
            | normalized.indices.to_numpy()[index]
        )
        packed_keys = packed_keys[segment_offsets(packed_keys)[:-1]]
        words = EncodedWords(
            normalized.dictionary,
            packed_keys.astype(np.int32),
            segment_offsets(packed_keys >> 32),
        )
        return cls(words, np.searchsorted(starts, raw.offsets))

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one entry per distinct word, over each sentence."""
        return segment_sums(word_values[self.words.index], self.words.offsets)

    def as_lists(self) -> pa.ListArray:
        """Return each sentence as a list of words."""
        return pa.ListArray.from_arrays(
            self.words.offsets, self.words.distinct.take(self.words.index)
        )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, decode leetspeak and strip non-letters.

    Most words only need trailing punctuation trimmed. The rest are joined into one string so each regex runs once.
    """
    trimmed = pc.utf8_lower(pc.utf8_rtrim(words, ".,;:!?")).cast(pa.string())
    is_non_alpha = pc.invert(pc.utf8_is_alpha(trimmed))
    lines = "".join(
        f"{word}\n"
        for word in trimmed.filter(is_non_alpha).to_numpy(zero_copy_only=False)
    )
    lines = _NON_LETTER_PATTERN.sub(
        "",
        _LEETSPEAK_PATTERN.sub(
            lambda match: match[0].translate(_LEETSPEAK_TABLE), lines
        ),
    )
    return pc.replace_with_mask(
        trimmed, is_non_alpha, pa.array(lines.split("\n")[:-1], pa.string())
    )


def _join_spelled_out(
    raw: EncodedWords, normalized: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Replace the first letter of each sufficiently long run of single letters with the word the run spells."""
    is_letter = (pc.utf8_length(normalized).to_numpy() == 1)[raw.index]
    runs = segment_offsets(is_letter, offsets_to_segment_ids(raw.offsets))
    letter_runs = np.flatnonzero(
        is_letter[runs[:-1]] & (np.diff(runs) >= _MIN_SPELLED_OUT_LETTERS)
    )
    joined_words = [
        "".join(normalized.take(raw.index[runs[run] : runs[run + 1]]).to_pylist())
        for run in letter_runs
    ]
    index = raw.index.copy()
    index[runs[letter_runs]] = len(normalized) + np.arange(len(letter_runs))
    return pa.concat_arrays([normalized, pa.array(joined_words, pa.string())]), index
