"""Source targets and the mix against plain calculations, on documents made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deskpulse.llm import mixing
from tests.llm.test_operators import prose


def by_resharing(sizes: list[int], most: int = 3) -> list[float]:
    """Share by weight; cut what is above its limit and share that again, until nothing is."""
    weights = [(5.0, 2.0, 1.0)[k % 3] for k in range(len(sizes))]
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while free:
        whole = sum(weights[k] for k in free)
        over = {k for k in free if left * weights[k] / whole > most * sizes[k] + 1e-9}
        if not over:
            for k in free:
                targets[k] = left * weights[k] / whole
            break
        for k in over:
            targets[k] = float(most * sizes[k])
            left -= targets[k]
        free -= over
    return targets


CASES = [[500, 200, 100], [200] * 4, [100], [0, 0], [0, 70, 3], [1, 1000, 1], [3, 3, 3, 90, 1, 1, 7],
         [300, 200, 100, 300, 200, 100], [8, 1, 8000, 5, 9, 14, 3]]
CASES += [[random.Random(k).choice([0, 1, 5, 50, 500, 5000]) for _ in range(k % 9 + 2)]
          for k in range(12)]


def test_targets_equal_resharing(spark):
    for sizes in CASES:
        # Names in order, the last source null.
        names = [f"s{k:02}" for k in range(len(sizes) - 1)] + [None]
        rows = list(zip(names, sizes, strict=True))
        random.Random(1).shuffle(rows)
        got = {r.source: r.target for r in mixing.source_targets(
            spark.createDataFrame(rows, "source string, source_size long")).collect()}
        assert [got[name] for name in names] == pytest.approx(by_resharing(sizes)), sizes


def test_mix_takes_its_shares_whatever_the_columns_are_called(spark):
    draw = random.Random(9)
    rows = [(k, " ".join(["w"] * draw.randint(0, 40)), "abcd"[k % 4]) for k in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    names = ["range_start", "range", "key", "place", "queued", "doc", "_range", "target"]
    for name in names:
        docs = docs.withColumn(name, F.lit(name))
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == 1200 and all(r[name] == name for r in mixed for name in names[:-1])
    sizes = [sum(len(t.split()) for _, t, s in rows if s == source) for source in "abcd"]
    taken = [sum(r.taken for r in mixed if r.source == source) for source in "abcd"]
    assert taken == [round(x) for x in by_resharing(sizes)]
    assert all(0 <= r.taken <= 3 * r["size"] for r in mixed)


def test_the_whole_pipeline(spark, scratch):
    # Insults, an e-mail address and a benchmark item made up for the test.
    item = " ".join(prose(900, 40))
    rows, labels = [], []
    for k in range(400):
        words = prose(k, 60)
        if k % 4 == 0:
            words[10:50:10] = ["zorgo", "blarf", "quimpo", "zorgo"]
        rows.append((k, " ".join(words), "pt", f"s{k % 3}", 0))
        labels.append((k, 1, int(k % 4 == 0)))
    copied = rows[5][1]
    rows += [(400, copied, "pt", "s1", 0), (401, f"{copied} fim", "pt", "s1", 0),
             (402, f"{rows[6][1]} {item} {rows[7][1]}", "pt", "s2", 0),
             (403, " ".join(prose(901, 50)) + " ana.lima@example.org", "pt", "s0", 0), (404, None, None, None, None)]
    for name, data, schema in (
            ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", labels, "doc_id long, quality int, toxic int"),
            ("benchmark", [(1, item)], "item_id long, text string")):
        spark.createDataFrame(data, schema).coalesce(2).write.parquet(f"{scratch}/{name}.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert not kept.keys() & {400, 401, 402, 404}
    assert sum(k % 4 == 0 for k in kept) <= 4
    assert "example.org" not in " ".join(r.text for r in kept.values())
    words = sum(r["size"] for r in kept.values())
    assert len(kept) > 150 and words > 9000
    assert sum(r.taken for r in kept.values()) >= words
