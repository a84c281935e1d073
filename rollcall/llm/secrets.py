"""Secrets in texts: fixed patterns, and strings of the same formats elsewhere.

Three patterns find credentials that give themselves away: assignments to a
telling name, access keys, and long hexadecimal numbers. The strings found
train one probabilistic automaton per kind. Every other string that could be
a credential is then scored, and counts as a secret when its format is as
likely as that of the known ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.automata import Automaton, infer
from rollcall.llm.tables import RunTables, bounded_sample, slices, utf8

# Kind, pattern, group whose length counts, and least length.
KINDS = (
    ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
FORMAT = "format"  # kind of the spans that only the automata find
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")  # as short as the shortest known credential
MAX_EXAMPLES = 3_000  # of each kind
MAX_LENGTH = 256  # of an example; comparing the states of longer ones takes minutes
MIN_EXAMPLES = 20  # fewer do not tell a format
PLACEHOLDER = "[secret]"

Span = tuple[int, int, int, str, str]  # start, place of the kind, end, kind, the credential itself


def known_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns by start, leftmost and non-overlapping for each kind; offsets are characters."""
    spans = [
        (m.start(), place, m.end(), kind, m.group(group))
        for place, (kind, pattern, group, least) in enumerate(KINDS)
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    return sorted(spans)


@dataclass
class Formats:
    """Automata of the known kinds, each with the least score that counts as its format."""

    automata: dict[str, tuple[Automaton, float]]

    def fits(self, text: str) -> bool:
        return any(a.score(text) >= least for a, least in self.automata.values())


def all_spans(text: str, formats: Formats) -> list[Span]:
    """Known spans, and candidates of a known format that reach beyond them; such a candidate can overlap known spans."""
    spans = known_spans(text)
    more = []
    for m in CANDIDATE.finditer(text):
        word = m.group()
        if word.isalpha() or not any(c.isdigit() for c in word) or not any(c.isalpha() for c in word):
            continue
        if not any(s[0] <= m.start() and m.end() <= s[2] for s in spans) and formats.fits(word):
            more.append((m.start(), len(KINDS), m.end(), FORMAT, word))
    return sorted(spans + more)


def learn_formats(documents: DataFrame, max_examples: int = MAX_EXAMPLES, max_length: int = MAX_LENGTH) -> Formats:
    """Automata of the credentials that the patterns find in ``documents``.

    Each kind learns from at most ``max_examples`` distinct credentials, always
    whole ones: those of over ``max_length`` characters are no examples. A kind
    with fewer than MIN_EXAMPLES gets no automaton: only the fixed patterns find it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = {(s[3], s[4]) for t in utf8(batch.column("text")) if t for s in known_spans(t.decode("utf-8", "replace")) if len(s[4]) <= max_length}
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.string()), pa.array([v for _, v in found], pa.string())], ["kind", "value"])

    texts = documents.select(F.col("text").cast("string").alias("text"))
    found = RunTables("secrets").write(texts.mapInArrow(run, "kind string, value string").distinct())
    automata = {}
    for kind in sorted(k[0] for k in KINDS):
        values = [r["value"] for r in bounded_sample(found.where(F.col("kind") == kind), max_examples, "value").collect()]
        if len(values) >= MIN_EXAMPLES:
            automaton = infer(values[::2])  # the other half sets the bar
            automata[kind] = automaton, float(np.quantile([automaton.score(v) for v in values[1::2]], 0.05))
    return Formats(automata)


def find_secrets(documents: DataFrame, formats: Formats) -> DataFrame:
    """doc_id and ``secrets``: kind, start and end of every secret, by start.

    Each row is searched on its own; a null text has none.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [
                [{"kind": s[3], "start": s[0], "end": s[2]} for s in all_spans((t or b"").decode("utf-8", "replace"), formats)]
                for t in utf8(batch.column("text"))
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.struct(fields)))], ["doc_id", "secrets"])

    source = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, f"doc_id {id_type}, secrets array<struct<kind: string, start: long, end: long>>")


def without_secrets(text: str, formats: Formats) -> str:
    out, at = [], 0
    for start, _, end, _, _ in all_spans(text, formats):
        if end > at:
            out += [text[at:start], PLACEHOLDER] if start >= at else []
            at = end
    return "".join(out) + text[at:]


def mask_secrets(documents: DataFrame, formats: Formats) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by a placeholder; null texts stay null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [None if t is None else without_secrets(t.decode("utf-8", "replace"), formats) for t in utf8(batch.column("text"))]
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "text", pa.array(texts, batch.column("text").type))

    return documents.mapInArrow(run, documents.schema)
