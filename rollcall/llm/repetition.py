"""Quality rules on repetition: how much of a text lies inside repeated runs of words and repeated lines.

Rolling 64-bit hashes of every run of n words are compared within the text for
several n. A text fails when repeats cover more of its characters than the
limit for that length allows; limits are stricter for longer runs, which
rarely repeat by chance. Every row is judged on its own, so rows with the same
id, without an id or with further columns need no care. A null text counts as
an empty one and fails for having too few words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollcall.llm.tables import slices, utf8
from rollcall.llm.words import ngram_hashes, word_hashes

# Largest share of a text's characters inside later copies of n-word runs, by n.
RUN_LIMITS = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
LINE_LIMIT = 0.25  # the same for characters in lines that repeat an earlier line
WINDOW = 8  # words in the windows behind n_repeat_words
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_CONTINUATION = bytes(range(0x80, 0xC0))  # dropping these leaves one byte per character
_BLANKS = b" \t\n\r\x0b\x0c"

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, repeated_line_chars long, repeated_run_chars array<long>"
)


def _repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows occur more than once, and which of them are not the first occurrence."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    every, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    every[order[1:]] = same
    later[order[1:]] = same
    every[order[:-1]] |= same
    return every, later


def _covered(starts: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in a window of n words that starts at a marked place."""
    edges = np.zeros(len(starts) + n, np.int64)
    edges[: len(starts)] += starts
    edges[n:] -= starts
    return np.cumsum(edges)[:-1] > 0


def measure(text: bytes | None) -> tuple:
    """The values of COLUMNS for one text."""
    text = text or b""
    words = text.split()
    n = len(words)
    characters = text.translate(None, _CONTINUATION)
    word_chars = len(characters.translate(None, _BLANKS))
    symbols = len(text) - len(text.translate(None, b"#*$%&|<>"))

    seen: set[bytes] = set()
    dup_lines = line_chars = 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            if line in seen:
                dup_lines += 1
                line_chars += len(line.translate(None, _CONTINUATION + _BLANKS))
            seen.add(line)

    repeat_words, run_chars = 0, [0] * len(RUN_LIMITS)
    if n > min(RUN_LIMITS):
        hashes = word_hashes(words)
        lengths = np.fromiter(map(len, characters.split()), np.int64, n)
        for i, length in enumerate(RUN_LIMITS):
            if n <= length:
                break
            every, later = _repeats(ngram_hashes(hashes, length))
            if not later.any():
                break  # longer runs cannot repeat either
            run_chars[i] = int(lengths[_covered(later, length)].sum())
            if length == WINDOW:
                repeat_words = int(_covered(every, length).sum())

    failed = n < MIN_WORDS or 100 * repeat_words > MAX_REPEAT_PERCENT * n
    kept = not failed and line_chars <= LINE_LIMIT * word_chars and all(
        chars <= limit * word_chars for chars, limit in zip(run_chars, RUN_LIMITS.values())
    )
    return n, word_chars, symbols, dup_lines, repeat_words, failed, kept, line_chars, run_chars


def repetition_rules(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the counts, and whether the rules keep it."""
    source = documents.select(documents[id_column].alias("doc_id"), documents[text_column].cast("string").alias("text"))
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            columns = list(zip(*map(measure, utf8(batch.column("text")))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", *names])

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {id_type}, {COLUMNS}")
