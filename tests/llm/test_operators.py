"""The corpus operators against brute force, on small documents made up for the tests.

The documents hold nulls, empty texts, repeated rows, ties, a very long text
and extra columns whose names clash with the operators' own.
"""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deskpulse.llm import (
    decontamination,
    language_model,
    licences,
    mixing,
    near_duplicates,
    passages,
    personal_data,
    suffixes,
    toxicity,
    vectors,
)
from deskpulse.llm.components import components

SCHEMA = ("doc_id long, text string, lang string, source string, size string, spans string, "
          "again string, component string")


def prose(seed: int, words: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(["ba", "to", "ri", "é", "n", "su"], k=3)) for _ in range(words)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base, passage = prose(1, 150), prose(2, 60)
    edited = [*base[:70], "outra", *base[71:]]
    found = [(1, " ".join(base)), (2, " ".join(edited)), (3, " ".join(base).upper()),
             (4, " ".join(prose(3, 40) + passage + prose(4, 30))),
             (5, "\n".join(passage + prose(5, 90))), (6, None), (7, ""), (8, "só três palavras"),
             (9, "só três  palavras"), (10, " ".join(prose(6, 9000) + passage)), (None, "sem número"),
             (11, " ".join(["la"] * 130)), (12, " \t\r\n")]
    return [*found, found[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "pt", None if i == 5 else f"s{(i or 0) % 3}",
                                   "x", "x", "x", "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_equal_all_pairs(docs, texts):
    def lower(text):
        return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    sets = []
    for _, text in texts:
        w = words(lower(text))
        sets.append({tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    group = {i: i for i, _ in texts}
    for _ in texts:
        for (i, _), a in zip(texts, sets, strict=True):
            for (j, _), b in zip(texts, sets, strict=True):
                if i and j and a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = near_duplicates.near_duplicate_groups(docs).collect()
    want = [(i, len(s), group[i]) for (i, _), s in zip(texts, sets, strict=True)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(20, 60)] + [(5, 5)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(101, 141), 100), **dict.fromkeys(range(20, 60), 7)}


def test_passages_of_smaller_ids_go(docs, texts):
    first: dict[tuple, int] = {}
    for i, text in texts:
        w = words(text)
        for k in range(len(w) - 49):
            if i:
                first[tuple(w[k:k + 50])] = min(i, first.get(tuple(w[k:k + 50]), i))
    want = []
    for i, text in texts:
        w = words(text)
        gone = {k + j for k in range(len(w) - 49) for j in range(50)
                if i and first[tuple(w[k:k + 50])] < i}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = [tuple(r) for r in passages.keep_first_passages(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_repeated_strings_go(docs, texts):
    raw = [(i, (t or "").encode()) for i, t in texts]
    seen = collections.Counter(t[k:k + 200] for _, t in raw for k in range(len(t) - 199))
    want = []
    for i, t in raw:
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(t, gone, strict=True) if not g)
        want.append((i, len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in suffixes.remove_repeats(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_loser_tree_merges_front_coded_runs():
    pick = np.random.default_rng(3)
    runs, everything = [], []
    for size in (40, 1, 0, 25, 60):
        rows = np.unique(pick.integers(0, 2, (size, 32), np.uint8), axis=0) if size else \
            np.empty((0, 32), np.uint8)
        rows = rows[:, ::-1].copy()
        rows = rows[np.lexsort(rows.T[::-1])]
        shared, rest = suffixes.front_code(rows)
        decoded = suffixes.front_decode(shared, rest)
        assert decoded == [r.tobytes() for r in rows]
        runs.append((decoded, shared.tolist()))
        everything += decoded
    places, merged = [0] * len(runs), []
    for run, known in suffixes.merge_runs(runs):
        merged.append(runs[run][0][places[run]])
        places[run] += 1
        if len(merged) > 1:
            assert merged[-1][:known] == merged[-2][:known]
    assert merged == sorted(everything)


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    taken, target = collections.Counter(), {}
    for r in rows:
        assert r["size"] == len(words(r.text)) and 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = (r.target, r.source_size)
    assert all(abs(taken[s] - t) <= 1 for s, (t, _) in target.items())
    assert all(t <= 3 * size + 1e-6 for t, size in target.values())
    assert abs(sum(t for t, _ in target.values()) - sum(s for _, s in target.values())) < 1e-6
    assert rows == mixing.mix_sources(docs.repartition(5)).collect()


def test_personal_data_spans(spark):
    # Addresses and numbers made up for the test; the card number is a public test number.
    text = ("é a@b.co_x@y.org 10.0.0.256 1.2.3.4.5 card 4111 1111-1111 1111, +49 (30) 1234567 "
            + "x " + "7" * 3000)
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans]
             for r in personal_data.find_personal_data(docs).collect()}
    exact = [s for s in found[1] if s[0] != "number"]
    assert exact == [("email", "a@b.co"), ("email", "_x@y.org"), ("ip", "1.2.3.4"),
                     ("card", "4111 1111-1111 1111"), ("phone", "+49 (30) 1234567")]
    assert found[2] == found[3] == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[1].startswith("é [EMAIL][EMAIL] 10.0.0.256 [IP].5 card [CARD], [PHONE] x ")
    assert masked[2] is None and masked[3] == ""


def test_edited_benchmark_items_are_found(spark):
    item = prose(8, 40)
    edited = [w if k % 9 else "novo" for k, w in enumerate(item)]
    rows = [(1, " ".join(prose(9, 300) + item)), (2, " ".join(edited + prose(10, 50))),
            (3, " ".join(prose(11, 400))), (4, None), (5, "")]
    items = [(7, " ".join(item).upper().replace("É", "é")), (8, None), (9, "duas palavras")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.similarity == 1 for r in found.collect()} == {
        (1, 7): True, (2, 7): False}


@pytest.mark.parametrize(("size", "dropped", "found"), [
    (40, range(2, 40, 5), True), (40, range(15, 25), True), (15, (3, 7, 11), True),
    (8, (2, 5), True), (6, (2,), True), (1, (), True), (2, (), True), (2, (1,), False), (4, (1,), True),
    (10, (2, 5), True), (10, (0, 1, 2, 3), False), (6, (0, 1, 2), False), (9, (0, 1, 2), False)])
def test_copies_with_dropped_words(size, dropped, found):
    item = [f"w{k}" for k in range(size)]
    copy = [w for k, w in enumerate(item) if k not in dropped]
    seeds = [decontamination.Seeds([(7, " ".join(item))], n) for n in (1, 2, 3)]
    got = list(decontamination.leaks_in(1, " ".join(prose(9, 80) + copy + prose(10, 80)), seeds))
    assert got == ([(1, 7, len(copy) / size, 80, 79 + len(copy))] if found else [])


def plain_alignment(item: list[int], words: list[int]) -> int:
    """The best score of any local alignment, cell by cell."""
    above, best = [0] * (len(words) + 1), 0
    for a in item:
        row = [0]
        for k, b in enumerate(words):
            row.append(max(0, above[k] + (decontamination.MATCH if a == b else -decontamination.EDIT),
                           above[k + 1] - decontamination.EDIT, row[k] - decontamination.EDIT))
        above, best = row, max(best, *row)
    return best


def test_alignment_equals_a_plain_one():
    pick = random.Random(12)
    for _ in range(300):
        item, text = (pick.choices(range(9), k=pick.randint(1, 14)) for _ in range(2))
        matched, first, last = decontamination.best_alignment(np.array(item), np.array(text))
        best = plain_alignment(item, text)
        assert (matched > 0) == (best > 0) and decontamination.MATCH * matched >= best
        if best:  # the stretch that it names holds the whole alignment
            assert plain_alignment(item, text[first:last + 1]) == best
            assert item.count(text[first]) and item.count(text[last])


def test_every_tolerated_edit_is_found():
    pick = random.Random(13)
    for size in [*range(1, 30), 60]:
        item = [f"w{k}" for k in range(size)]
        seeds = [decontamination.Seeds([(7, " ".join(item))], n) for n in (1, 2, 3)]
        for _ in range(20):
            copy = list(item)
            for place in sorted(pick.sample(range(size), size // 4), reverse=True):
                copy[place:place + 1] = pick.choice([[], ["x"], [copy[place], "x"]])
            text = " ".join(prose(9, 30) + copy + prose(10, 30))
            assert len(list(decontamination.leaks_in(1, text, seeds))) == 1, copy


def test_large_ids_beside_a_null(spark):
    large, text = 2 ** 53 + 1, " ".join(prose(60, 60))
    docs = spark.createDataFrame([(large, text), (None, text), (large + 2, text)],
                                 "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    for found in (near_duplicates.near_duplicate_groups(docs), passages.keep_first_passages(docs),
                  suffixes.remove_repeats(docs), decontamination.find_leaks(docs, items)):
        assert {r.doc_id for r in found.collect()} == {large, None, large + 2}


def test_items_that_fill_a_benchmark():
    item = [f"w{k}" for k in range(30)]
    near = [" ".join([*item[:k], "outra", *item[k + 1:]]) for k in range(0, 30, 3)]
    others = [" ".join(prose(k, 30)) for k in range(20, 40)]
    copy = " ".join(prose(9, 80) + item + prose(10, 80))
    for texts in ([" ".join(item)] * 3, [" ".join(item), *near], [" ".join(item), *near, *others]):
        seeds = decontamination.Seeds(enumerate(texts), 3)
        got = {leak[1]: leak[2] for leak in decontamination.leaks_in(1, copy, [seeds])}
        same = texts.count(texts[0])
        assert got == {k: 1 if k < same else 29 / 30
                       for k in range(same if same > 1 else 1 + len(near))}


def test_licences_in_other_spelling(spark):
    rows = [(1, "Texto.\n  licensed under the APACHE licence -- version 2.0\nfim"),
            (2, "Copyright (c) 2020 Someone\nReleased under the MIT License"), (3, None), (4, "mit")]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"),
                                 licences.known_licences(spark)).collect()
    assert sorted(map(tuple, got)) == [(1, "Apache-2.0", False, 1), (2, "MIT", True, 1)]


def test_whole_licences_and_headers(spark):
    names = sorted(path.stem for path in licences.TEXTS.glob("*.txt"))
    rows = [(k, (licences.TEXTS / f"{name}.txt").read_text()) for k, name in enumerate(names)]
    mit = rows[names.index("MIT")][1]
    rows += [(20, f"MIT License\n\nCopyright (c) 2020 Someone\n\n{mit}"),
             (21, "code\n" + " ".join(mit.split()) + "\nmore code"),
             (22, "# " + licences.HEADERS["Apache-2.0"][0].replace("\n", "\n# ") + "\ncode"),
             (23, "/* It is " + licences.HEADERS["GPL-3.0"][0] + " */"),
             (24, f"{mit[:300]} {mit} {rows[names.index('ISC')][1]} {mit}"), (25, mit[:-20])]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"),
                                 licences.known_licences(spark)).collect()
    assert sorted((r.doc_id, r.licence, r.whole) for r in got) == [
        *((k, name, True) for k, name in enumerate(names)), (20, "MIT", True),
        (21, "MIT", False), (22, "Apache-2.0", False), (23, "GPL-3.0", False),
        (24, "ISC", False), (24, "MIT", False)]
    assert {r.n_lines for r in got} == {1}


@pytest.mark.parametrize("block_bytes", [2_000, language_model.BLOCK_BYTES])
def test_scores_equal_counts(docs, texts, block_bytes, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    once = [(i, [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(t)])
            for i, t in dict.fromkeys(texts)]
    count = collections.Counter(w for _, t in once for w in t)
    pairs = collections.Counter(p for _, t in once for p in zip(t, t[1:], strict=False))
    shared = collections.Counter(p for _, t in once for p in set(zip(t, t[1:], strict=False)))
    total = sum(count.values())
    want = {i: [math.log(pairs[a, w] / count[a]) if shared[a, w] > 1
                else math.log(0.4 * count[w] / total) for a, w in zip([None, *t], t, strict=False)]
            for i, t in once}
    for r in language_model.score_fluency(docs).collect():
        assert r.n_words == len(want[r.doc_id])
        assert (r.score is None) if not r.n_words else math.isclose(
            r.score, sum(want[r.doc_id]) / r.n_words)


def test_largest_products_are_exact(spark):
    pick = np.random.default_rng(5)
    rows = [(k, (pick.normal(size=6) * (1 + k % 4)).tolist()) for k in range(200)]
    rows += [(k, rows[3][1]) for k in range(200, 230)]
    odd = [(300, None), (301, [1.0, None] * 3), (302, [math.nan] * 6), (303, [math.inf] * 6),
           (350, [0.0] * 6)]
    got = collections.defaultdict(list)
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    for r in vectors.top_products(table, 10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = {k: [math.floor(256 * x) for x in v] for k, v in [*rows, odd[-1]]}
    for query, vector in whole.items():
        if query % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), k)
                            for k, v in whole.items() if k != query)[:5]
            assert got.pop(query) == [(k, -s) for s, k in scores]
    assert not got


def test_equal_vectors_are_each_others_best(spark):
    table = spark.createDataFrame([(k, [1.0] * 3) for k in range(12)],
                                  "vec_id long, embedding array<double>")
    got = vectors.top_products(table, 10).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [
        (q, k, 3 * 256 ** 2) for q, others in ((0, range(1, 6)), (10, range(5))) for k in others]


def test_stages_reject_single_rows(spark, scratch):
    item, text, other = (" ".join(prose(k, 40)) for k in (50, 51, 52))
    table = spark.createDataFrame(
        [(None, text), (4, text), (4, text), (3, text), (None, other), (None, other), (None, item),
         (None, None), (5, item), (5, "curto")], "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    single = corpus_pipeline.drop_near_duplicates(spark, table, scratch)
    assert sorted(map(tuple, single.collect()), key=str) == sorted(
        [(3, text), (None, other), (5, item), (None, None), (5, "curto")], key=str)
    clean = corpus_pipeline.drop_leaks(spark, table, scratch)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(
        [tuple(r) for r in table.collect() if r.text != item], key=str)


def test_toxicity_on_held_out_documents(spark):
    # Insults made up for the test.
    pick, rows, labels = random.Random(4), [], []
    for k in range(900):
        text = prose(100 + k, 60)
        if k % 3 == 0:
            for _ in range(4):
                text.insert(pick.randrange(60), pick.choice(["zorgo", "blarf", "quimpo"]))
        rows.append((k, " ".join(text), "pt" if k % 2 else None))
        labels.append((k, int(k % 3 == 0)))
    rows.append((900, None, "pt"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = toxicity.train_on(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = toxicity.score_documents(docs, model).where(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0).collect()
    right = [(r.toxicity >= 0.5) == (r.doc_id % 3 == 0) for r in scored if r.doc_id < 900]
    assert len(right) > 100 and sum(right) / len(right) > 0.97


def test_toxicity_learns_from_every_labelled_document(spark):
    # Insults made up for the test; the second one is in few documents, late in hash order.
    late = F.xxhash64("doc_id") > int(0.7 * 2 ** 63)
    toxic = F.col("doc_id") % 5 != 0
    docs = spark.range(10_000).withColumnRenamed("id", "doc_id").withColumns({
        "text": F.concat(F.lit("a letter about "), F.when(~toxic, "gardens").when(late, "quimpo")
                         .otherwise("blarf")),
        "lang": F.lit("en")})
    model = toxicity.train_on(docs, docs.select("doc_id", toxic.cast("int").alias("toxic")))
    assert model.score("a letter about gardens") < 0.5
    assert model.score("a letter about blarf") > 0.5
    assert model.score("a letter about quimpo") > 0.5


def test_labelled_documents_are_the_same_by_either_join(spark, monkeypatch):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "concat('text ', id) AS text", "'en' AS lang")
    labels = spark.range(0, 6000, 2).selectExpr("id AS doc_id", "int(id % 3 = 0) AS toxic")
    known = labels.where("crc32(string(doc_id)) % 5 != 0").count()
    monkeypatch.setattr(toxicity, "LESSON", 300)
    found = []
    for bound in (100_000, 0):
        monkeypatch.setattr(toxicity, "MAX_BROADCAST_ROWS", bound)
        rows = toxicity.labelled_documents(docs, labels).collect()
        found.append(sorted(tuple(r) for r in rows))
        assert len({r.lesson for r in rows}) == -(-known // 300)
    assert found[0] == found[1]
    assert len(found[0]) == docs.where("doc_id % 2 = 0 AND crc32(string(doc_id)) % 5 != 0").count()


def test_empty_tables(spark, nothing):
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0
    assert passages.keep_first_passages(nothing).count() == 0
    assert suffixes.remove_repeats(nothing).count() == 0
    assert mixing.mix_sources(nothing).count() == 0
    assert personal_data.mask_personal_data(nothing).count() == 0
    assert language_model.score_fluency(nothing).count() == 0
    assert licences.find_licences(nothing, licences.known_licences(spark)).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_leaks(nothing, items).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.top_products(none, 50).count() == 0
    model = toxicity.train_on(nothing, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_documents(nothing, model).count() == 0

