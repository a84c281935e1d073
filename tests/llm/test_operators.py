"""Corpus operators against brute force on small tables with odd rows. All texts and credentials are made up for the tests."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from rollcall.llm import automata, language_model, mixing, near_duplicates, neighbours, packing, queries, repeats, repetition, secrets, toxicity, warc
from rollcall.llm.words import shingle_set

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string, part string"


def words(n, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base, other = words(120, 1), words(80, 2)
    texts = [base, base, base + " added words", other, other.upper(), None, "", "  \n ", "one two", "ONE two", words(5000, 3), base[:300] + words(30, 4), "aaaa " * 90]
    out = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", None, "x", "y", None) for i, t in enumerate(texts)]
    return out + [out[3], (None, base, "en", "s1", 3, None, None, "z")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repetition_counts():
    line = "this line of eight words stands here twice\n"
    n, chars, symbols, lines, repeated, failed, kept, *_ = repetition.measure((line + line + words(60, 5) + " #$").encode())
    assert (n, symbols, lines, repeated) == (77, 2, 1, 16)
    assert chars == 2 * 35 + 240 + 2 and not failed and kept
    assert repetition.measure(None)[5] and repetition.measure(b"the same again " * 50)[5]


def test_repetition_counts_equal_brute_force(rows):
    blanks = " \t\n\v\f\r"
    for text in [r[1] or "" for r in rows] + ["a b\n\na b\n a b\n#é $|\n", "x " * 7, "x " * 8, "x " * 9, "one\u00a0word \x1c two"]:
        found = "".join(" " if c in blanks else c for c in text).split(" ")
        found = [w for w in found if w]
        windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(found) < 1000 else set()
        lines = [line for line in text.split("\n") if line.strip(blanks)]
        n, chars, symbols, copies, again, failed, *_ = repetition.measure(text.encode())
        assert (n, chars, again) == (len(found), sum(map(len, found)), len(repeated))
        assert (symbols, copies) == (sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert failed == (n < 20 or 100 * again > 30 * n)


def test_near_duplicates_equal_brute_force(documents, rows):
    sets = {r[0]: set(shingle_set((r[1] or "").encode()).tolist()) for r in rows if r[0] is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for block in (4096, 2):
        found = near_duplicates.near_duplicates(documents, block).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
        assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)


def test_repeated_text_equals_brute_force(documents, rows):
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = Counter()
    for row, text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        want[row[0], int(gone.sum()), bytes(np.frombuffer(text, np.uint8)[~gone])] += 1
    for crowded in (repeats.CROWDED, 1):  # compare the texts around an anchor in one task, or in many
        found = repeats.remove_repeats(documents, crowded=crowded).collect()
        assert Counter((r.doc_id, r.n_removed, bytes(r.kept)) for r in found) == want


def test_word_scores_are_exact(documents, rows):
    from pyspark.sql import functions as F

    flagged = documents.select("doc_id", "text", (F.coalesce("doc_id", F.lit(0)) % 2 == 0).alias("training"))
    tokens = lambda t: (t or "").lower().encode().split() + [b""]
    counts = Counter(w for r in rows if (r[0] or 0) % 2 == 0 for w in tokens(r[1]))
    total = sum(counts.values()) + len(counts) + 1
    model = language_model.fit(flagged.where("training"), filter_bytes=1 << 20)
    found = language_model.score_texts(flagged, model).collect()
    want = sorted(round(sum(math.log10((counts[w] + 1) / total) for w in tokens(r[1])), 6) for r in rows)
    assert sorted(round(r.base_score, 6) for r in found) == want
    assert all(r.score <= 0 and r.train_tokens == sum(counts.values()) for r in found)


def test_word_pairs_are_known_however_many_there_are(spark):
    text = words(20_000, 11)
    backwards = " ".join(reversed(text.split()))
    rows = [(0, text, True), (1, text, True), (2, text, False), (3, backwards, False)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    model = language_model.fit(documents.where("training"), filter_bytes=1 << 12)
    score = {r.doc_id: r.score for r in language_model.score_texts(documents, model).collect()}
    assert score[2] == score[0] > score[3] + 20_000


def test_every_training_text_decides_how_much_pairs_matter(spark):
    rows = [(i, words(3, i), True) for i in range(6000)] + [(6000, "left right " * 3000, True), (6001, "left right " * 50, False), (6002, "left left right right " * 25, False)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    found = language_model.score_texts(documents, language_model.fit(documents.where("training"), filter_bytes=1 << 20))
    score = {r.doc_id: r.score for r in found.where("not training").collect()}
    assert score[6001] > score[6002] + 10


def test_mix_reaches_targets(spark, empty):
    rows = [(i, words(20 + i % 50, i), None, ["a", "b", None][i % 3], None, None, None, None) for i in range(900)]
    found = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(spark.createDataFrame(rows[::-1], SCHEMA)).collect()))
    for source, weight in (("a", 1), ("b", 2), (None, 3)):
        own = [r for r in found if r.source == source]
        assert own[0].target == pytest.approx(sum(r.size for r in found) * weight / 6)
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, abs=70)
        assert all(0 <= r.copies <= 3 for r in own)


def test_small_sources_stop_at_three_copies_and_the_rest_is_shared_again(spark):
    sizes = {"a": 4000, "b": 30, "c": 50, "d": 9000, "e": 700, "f": 0, None: 100}
    want, weights = {}, {s: i % 3 + 1 for i, s in enumerate(sizes)}
    left, total = dict(weights), float(sum(sizes.values()))
    while left:
        share = total / sum(left.values())
        full = [s for s in left if share * left[s] > 3 * sizes[s]]
        for s in full or list(left):
            want[s] = 3.0 * sizes[s] if full else share * left[s]
            total -= want[s] if full else 0
            del left[s]
    rows = [(1000 * k + i, words(min(10, n - 10 * i), i), s, "x", "x", "x") for k, (s, n) in enumerate(sizes.items()) for i in range(max(1, -(-n // 10)))]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, rest string, mean string, cut string")).collect()
    assert len(found) == len(rows) and all(r.rest == r.mean == r.cut == "x" and 0 <= r.copies <= 3 for r in found)
    for source, target in want.items():
        own = [r for r in found if r.source == source]
        assert own[0].target == pytest.approx(target)
        assert sum(r.size * r.copies for r in own) == pytest.approx(target, abs=20)


def test_counts_of_many_runs_are_stored_and_read_in_little_memory():
    import tracemalloc

    keys, levels = np.arange(2_000_000, dtype="u4") * np.uint32(2654435761), np.ones(2_000_000, np.int64)
    tracemalloc.start()
    bits = language_model.stored_bits(keys, levels)
    found = language_model.stored_levels(bits, keys)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.min() >= 1 and peak < 100e6


def test_groups_of_documents_are_read_one_at_a_time(spark, monkeypatch):
    import pyarrow.parquet as pq

    monkeypatch.setattr(language_model, "GROUP_TOKENS", 50)
    documents = spark.createDataFrame([(i, words(100, i), True) for i in range(40)], "doc_id long, text string, training boolean").coalesce(1)
    scored = language_model.score_texts(documents, language_model.fit(documents))
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in scored.inputFiles()]
    assert sum(f.num_rows for f in files) == 40 and all(f.row_group(i).num_rows == 1 for f in files for i in range(f.num_row_groups))
    assert scored.count() == 40


def test_packing_follows_best_fit_decreasing():
    lengths = random.Random(8).choices(range(1, 65), k=700)
    left = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(left) if room >= n]
        best = min(fits, key=left.__getitem__) if fits else len(left)
        if not fits:
            left.append(64)
        left[best] -= n
    filled = Counter()
    for n, moves in packing.place_lengths(Counter(lengths), 64).items():
        ends = [m[0] for m in moves[1:]] + [Counter(lengths)[n]]
        for (start, first, offset), end in zip(moves, ends):
            for i in range(end - start):
                filled[int(first + i)] += n
    assert len(filled) == len(left) and max(filled.values()) <= 64


def test_packed_pieces_are_the_tokenizers_ids(documents, rows):
    import os
    import zlib

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.packed_documents(documents, queries.tokenizer_file()).collect()
    ids = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}
    for r in found:
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
    places = sorted((r.sequence_id, r.offset, r.length) for r in found)
    for before, after in zip(places, places[1:]):
        assert after[1] == (before[1] + before[2] if before[0] == after[0] else 0)


def test_token_ids_are_dealt_out_only_for_those_who_want_them(documents):
    packed = packing.packed_documents(documents, queries.tokenizer_file())
    for wanted, places in ((True, packed), (False, packed.drop("ids"))):
        plan = places._jdf.queryExecution().optimizedPlan().toString()
        dealt = next(line for line in plan.splitlines() if " AS _content#" in line)
        assert ("ids#" in dealt.partition("pmod(")[0]) == wanted


def test_a_million_blanks_are_packed(spark):
    import os

    from tokenizers import Tokenizer

    text = "some" + " " * 1_000_000 + "words\n" + "\t" * 3000
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    ids = b"".join(r.ids for r in packing.cut_documents(documents, queries.tokenizer_file()).orderBy("piece").collect())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_secrets_and_their_formats(spark):
    r = random.Random(9)
    key = lambda start: start + "".join(r.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))
    texts = [f"some words {key('AKIA')} and more" for _ in range(200)] + [None, "token = short", "é password='abcdefghijkl'"]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    formats = secrets.learn_formats(documents)
    other = key("ASIA3")
    assert [s[3] for s in secrets.all_spans(f"see {other} here", formats)] == ["format"]
    assert secrets.all_spans("plain2words1234andmoreletters", formats) == []
    found = {x.doc_id: x.secrets for x in secrets.find_secrets(documents, formats).collect()}
    assert found[200] == found[201] == [] and (found[202][0].start, found[202][0].end) == (2, 24)
    masked = {x.doc_id: x.text for x in secrets.mask_secrets(documents, formats).collect()}
    assert masked[0] == "some words [secret] and more" and masked[200] is None


def test_rare_kinds_of_secrets_are_learned_beside_common_and_repeated_ones(spark):
    r = random.Random(12)
    made_up = lambda start, chars, n: start + "".join(r.choices(chars, k=n))
    keys = " ".join(made_up("AKIA", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", 16) for _ in range(30))
    texts = [keys + "".join(f" password={made_up('', 'ghijkl', 14)}" for _ in range(100)) for _ in range(40)]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(40)
    assert set(secrets.learn_formats(documents, max_examples=60).automata) == {"access", "assign"}
    assert set(secrets.learn_formats(documents.selectExpr("doc_id", "substring(text, 1, 629) AS text"), max_examples=60).automata) == {"access"}


def test_short_secrets_and_those_around_known_patterns_are_masked_whole(spark):
    r = random.Random(13)
    short = lambda: "".join(r.choice("ghijkl") + r.choice("0123456789") for _ in range(6))
    long = lambda: "ZX" + "".join(r.choices("0123456789abcdef", k=16)) + "".join(r.choices("QRSTUV", k=6))
    for made_up in (short, long):
        documents = spark.createDataFrame([(i, f"password = {made_up()}") for i in range(300)], "doc_id long, text string")
        formats = secrets.learn_formats(documents)
        assert [secrets.without_secrets(f"see {made_up()} here", formats) for _ in range(20)].count("see [secret] here") >= 15


def test_fixed_patterns_equal_a_search_by_hand():
    r = random.Random(21)
    made_up = lambda: "".join(r.choices(["AKIA", "A", "Z9", "0123456789abcdef", "a1", "f", "g", " ", "-", "é", "token=", "SECRET: '", "api_key\" : "], k=60))
    stop = lambda text, at, chars: next((i for i in range(at, len(text)) if text[i] not in chars), len(text))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    value = upper + upper.lower() + "+/_.=-"
    for text in [made_up() for _ in range(300)]:
        want, at = {"assign": [], "access": [], "hex": []}, {"assign": 0, "access": 0, "hex": 0}
        for i in range(len(text)):
            if i >= at["hex"] and text[i] in "0123456789abcdef":
                at["hex"] = stop(text, i, "0123456789abcdef")
                want["hex"] += [(i, at["hex"])] * (at["hex"] - i >= 16)
            if i >= at["access"] and text.startswith("AKIA", i) and text[i + 4 : i + 5] in list(upper):
                at["access"] = stop(text, i + 4, upper)
                want["access"] += [(i, at["access"])] * (at["access"] - i >= 18)
            name = next((n for n in ("token", "secret", "api_key") if text[i:].lower().startswith(n)), None)
            if i >= at["assign"] and name:
                j = i + len(name)
                j = stop(text, j + (text[j : j + 1] in ("'", '"')), " ")
                if text[j : j + 1] in ("=", ":"):
                    j = stop(text, j + 1, " ")
                    j += text[j : j + 1] in ("'", '"')
                    end = stop(text, j, value)
                    if end > j:
                        at["assign"] = end
                        want["assign"] += [(i, end)] * (end - j >= 12)
        found = secrets.known_spans(text)
        assert {k: [(s[0], s[2]) for s in found if s[3] == k] for k in want} == want


def test_formats_are_learned_from_whole_credentials(spark):
    r = random.Random(22)
    made_up = lambda n: "".join(r.choices("ghijkl", k=n)) + "".join(r.choices("0123456789", k=n))
    documents = spark.createDataFrame([(i, f"password={made_up(30)} token={made_up(500)}") for i in range(60)], "doc_id long, text string")
    formats = secrets.learn_formats(documents)
    assert formats.fits(made_up(30)) and not formats.fits(made_up(30)[:30] + "g" * 29 + "1")
    assert "assign" not in secrets.learn_formats(documents, max_length=50).automata


def test_automaton_prefers_its_format():
    automaton = automata.infer([f"{i:04d}-ab" for i in range(300)])
    assert automaton.score("9876-ba") > automaton.score("ab-9876") + 1


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, words(40, i) + (" vile nasty" if i % 5 == 0 else "")) for i in range(600)] + [(None, None), (601, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = toxicity.toxicity_scores(documents, toxicity.fit(documents, labels)).collect()
    assert all(r.predicted == int(r.doc_id is not None and r.doc_id < 600 and r.doc_id % 5 == 0) for r in found)


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 30
    rows = [(3, "http://a/1", page), (1, "http://a/2", page), (1, "http://a/2", page), (2, None, None), (4, "http://b", "short"), (5, "http://c", "short"), (None, "u", page)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), archive_bytes=500)
    found = sorted(((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(index).collect()), key=str)
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    want = [(i or 0, len((t or "").encode()), digest(t), "revisit" if i == 3 else "response", 1 if i == 3 else None) for i, _, t in rows]
    assert found == sorted(want, key=str)


def test_selected_records_are_read_through_the_index(spark):
    rows = [(i, f"http://a/{i}", f"<p>{words(40, i % 150)}</p>") for i in range(200)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), archive_bytes=20_000)
    assert index.select("file").distinct().count() > 3
    found = {r.page_id: r for r in warc.read_archives(index.where("page_id IN (3, 77, 153)")).collect()}
    assert {i: r.payload_digest for i, r in found.items()} == {i: hashlib.sha256(rows[i][2].encode()).hexdigest() for i in (3, 77, 153)}
    assert (found[153].record_type, found[153].refers_to, found[153].payload_bytes) == ("revisit", 3, len(rows[3][2]))


def test_neighbours_recall_and_odd_vectors(spark):
    r = np.random.default_rng(4)
    x = r.standard_normal((1500, 16)).astype(np.float32)
    x[100:130] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "id long, v array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("id % 100 = 0")).collect()
    hits = 0
    for q in range(0, 1500, 100):
        dist = np.sqrt(((x.astype(float) - x[q]) ** 2).sum(1))
        near = [i for i in np.lexsort((np.arange(1500), dist)) if i != q][:10]
        hits += len(set(near) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 150 and {r.query_id for r in found} == set(range(0, 1500, 100))


def test_neighbours_of_doubles_far_from_zero(spark):
    r = np.random.default_rng(14)
    x = 1e6 + r.standard_normal((700, 12))
    vectors = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], "id long, v array<double>, near string").drop("near")
    found = neighbours.nearest_neighbours(vectors, vectors.where("id % 50 = 0")).collect()
    hits = 0
    for q in range(0, 700, 50):
        dist = np.sqrt(((x - x[q]) ** 2).sum(1))
        own = {f.vec_id: f.score for f in found if f.query_id == q}
        assert len(own) == 10 and all(dist[i] == pytest.approx(s) for i, s in own.items())
        hits += len({i for i in np.argsort(dist)[1:11]} & own.keys())
    assert hits >= 0.95 * 140


def test_neighbours_in_many_small_clusters(spark):
    r = np.random.default_rng(5)
    centres = np.repeat(r.standard_normal((600, 16)) * 10, 30, axis=0)  # more than a vector has links
    x = (centres + r.standard_normal(centres.shape)).astype(np.float32)
    stored = np.arange(len(x)) % 30 != 29  # the last of each cluster is only asked for
    table = lambda ids: spark.createDataFrame([(int(i), x[i].tolist()) for i in ids], "id long, v array<float>")
    asked = [*range(0, len(x), 180), *range(29, len(x), 180)]
    found = neighbours.nearest_neighbours(table(np.flatnonzero(stored)), table(asked)).collect()
    hits = Counter()
    for q in asked:
        dist = np.where(stored & (np.arange(len(x)) != q), ((x.astype(float) - x[q]) ** 2).sum(1), np.inf)
        hits[bool(stored[q])] += len(set(np.argsort(dist)[:10].tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert min(hits[True], hits[False]) >= 0.9 * 1000


def test_empty_tables(empty, spark):
    assert repetition.repetition_rules(empty).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert packing.packed_documents(empty, queries.tokenizer_file()).count() == 0
    assert secrets.find_secrets(empty, secrets.learn_formats(empty)).count() == 0
    assert toxicity.toxicity_scores(empty, toxicity.fit(empty, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0
    flagged = empty.selectExpr("doc_id", "text", "true AS training")
    assert language_model.score_texts(flagged, language_model.fit(flagged, 1 << 20)).count() == 0
    vectors = spark.createDataFrame([], "id long, v array<float>")
    assert neighbours.nearest_neighbours(vectors, vectors).count() == 0
    assert neighbours.nearest_neighbours(vectors, spark.createDataFrame([(1, [1.0, 2.0])], vectors.schema)).count() == 0
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0
