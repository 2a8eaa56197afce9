"""Unicode script ranges, and segmentation of text batches into single-script words."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm import buffers

# Unicode blocks of the most common scripts. All other letters map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [(0x0000, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_SCRIPT, OTHER_SCRIPT = 0, 1
N_SCRIPTS = len(SCRIPT_RANGES) + 2
_CODE_POINT_LIMIT = 0x40000


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words for a batch of texts.

    Text ``i`` contains words ``bounds[i]:bounds[i + 1]``. For each word, ``starts`` and ``ends``
    (exclusive) are its code point offsets in the text, and ``indices`` is its dictionary index.
    Dictionary entry ``j`` has script ``scripts[j]`` and the lowercase code points
    ``letters[letter_bounds[j]:letter_bounds[j + 1]]``.
    """

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    indices: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray
    letter_bounds: np.ndarray


def find_words(texts: pa.Array) -> WordBatch:
    """Split non-null texts into single-script runs of letters and combining marks."""
    script_table, lowercase_table, is_letter = _code_point_tables()
    data, _ = buffers.flatten(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    text_bounds = buffers.sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    scripts = script_table[code_points]

    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[1:-1] = scripts[1:] != scripts[:-1]
    is_boundary[text_bounds] = True
    in_word = scripts != NO_SCRIPT
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1

    encoded = buffers.split(
        code_points[in_word], buffers.sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    data, letter_bounds = buffers.flatten(encoded.dictionary)
    letters = data.view(code_points.dtype)
    letter_bounds = letter_bounds // code_points.itemsize
    indices = encoded.indices.to_numpy()
    has_letter = np.logical_or.reduceat(is_letter[letters], letter_bounds[:-1])[indices]
    starts = starts[has_letter]
    ends = ends[has_letter]
    indices = indices[has_letter]

    bounds = np.searchsorted(starts, text_bounds)
    text_starts = np.repeat(text_bounds[:-1], np.diff(bounds))
    word_scripts = script_table[letters[letter_bounds[:-1]]]
    starts = starts - text_starts
    ends = ends - text_starts
    return WordBatch(
        bounds,
        starts,
        ends,
        indices,
        word_scripts,
        lowercase_table[letters],
        letter_bounds,
    )


@cache
def _code_point_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the script, lowercase and is-letter lookup tables, indexed by code point."""
    size = sys.maxunicode + 1
    categories = np.full(size, "C")
    categories[:_CODE_POINT_LIMIT] = [
        unicodedata.category(chr(code_point)) for code_point in range(_CODE_POINT_LIMIT)
    ]
    script_table = np.full(size, OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1):
        for first, last in ranges:
            script_table[first : last + 1] = script_id
    is_letter = categories == "L"
    script_table[~is_letter & (categories != "M")] = NO_SCRIPT
    lowercase_table = np.arange(size, dtype=np.uint32)
    lowercase_table[is_letter] = [
        ord(chr(code_point).lower()[0])
        for code_point in lowercase_table[is_letter].tolist()
    ]
    return script_table, lowercase_table, is_letter
