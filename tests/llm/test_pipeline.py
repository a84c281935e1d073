"""Planted documents followed through every stage. All texts, insults and credentials are made up for the tests."""

import base64
import random

import numpy as np
import pytest

import corpus_pipeline
from rollcall.llm import packing, queries

# Names that the operators also give to columns of their own.
EXTRA = ["lang", "size", "copy", "score", "predicted", "copies", "cut", "rest", "mean", "n_chars", "document"]


def prose(n, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghijklmnop", k=5)) for _ in range(n))


def split_at_ends(ids):
    """The runs of ids between the ends of documents, which are 0."""
    ends = [-1, *[i for i, x in enumerate(ids) if x == 0]]
    return [ids[a + 1 : b] for a, b in zip(ends, ends[1:])]


CLEAN, TOXIC, COPIES, SHORT, SECRET = range(0, 200), range(200, 240), range(300, 305), range(400, 404), 500
ORIGINAL = prose(300, 7000)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [(i, prose(60, i)) for i in CLEAN] + [(i, f"{prose(60, i)} vile nasty {prose(3, -i)}") for i in TOXIC]
    texts += [(i, f"{ORIGINAL} ending {i}") for i in COPIES] + list(zip(SHORT, ["", None, " \n", "word"]))
    texts += [(SECRET, f"{prose(50, 9000)} password = q1w2e3r4t5y6u7 {prose(5, 9001)}")]
    # One id on two texts, one of them a near copy of another document.
    texts += [(600, ORIGINAL), (600, prose(70, 9100)), (0, prose(60, 0))]
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 4}", *["kept"] * len(EXTRA)) for i, t in texts]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in EXTRA if c != "n_chars") + ", n_chars string"
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i in TOXIC)) for i in [*CLEAN, *TOXIC]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_follow_planted_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        rows = docs.collect()
        assert all(r[c] == "kept" for r in rows for c in EXTRA if c != "n_chars")
        docs, seen[name] = spark.createDataFrame(rows, docs.schema), rows
    ids = {name: [r.doc_id for r in rows] for name, rows in seen.items()}
    everyone = {*CLEAN, *COPIES, *SHORT, SECRET, 600}
    assert set(ids["toxicity"]) == everyone
    assert sorted(ids["near_duplicates"]) == sorted([*(everyone - set(COPIES[1:])), 600])
    assert sorted(ids["secrets"]) == sorted(ids["near_duplicates"])
    masked = {r.doc_id: r.text for r in seen["secrets"]}
    assert "q1w2e3r4t5y6u7" not in masked[SECRET] and "[secret]" in masked[SECRET]
    assert masked[5] == prose(60, 5)
    assert set(ids["mixing"]) < everyone and max(map(ids["mixing"].count, everyone - {600})) <= 3


def test_every_mixed_document_is_packed(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in found} <= {*CLEAN, *COPIES, *SHORT, SECRET, 600}
    places = sorted((r.sequence_id, r.offset, r.length) for r in found)
    for before, after in zip(places, places[1:]):
        assert after[1] == (before[1] + before[2] if before[0] == after[0] else 0)
    # The sequences themselves read as the texts that went in.
    with open(queries.tokenizer_file(), "rb") as f:
        tokens = {int(i): base64.b64decode(t) for t, i in map(bytes.split, f)}
    sequences = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        sequences[r.sequence_id] = sequences.get(r.sequence_id, b"") + r.ids
    assert all(len(s) <= 4 * packing.CAPACITY for s in sequences.values())
    texts = {b"".join(tokens[i] for i in ids).decode() for s in sequences.values() for ids in split_at_ends(np.frombuffer(s, "<u4").tolist())}
    plain = {prose(60, i) for i in CLEAN if any(r.doc_id == i for r in found)}
    assert plain and plain <= texts
