"""A small convolutional text classifier for toxic documents."""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.tables import MAX_BROADCAST_ROWS, read_table, stored
from deskpulse.llm.text import bare_words, split_words

# Labelled documents, about, that one copy of the classifier learns from in a row.
LESSON = 4_096
ROUNDS = 4           # times that every lesson is taken; the copies are averaged each time
RATE = 0.2           # of learning, in the first round
FINE = 1 << 24       # parts of one in which changes are added up

ROWS = 1 << 18       # embedding rows; a word is the sum of two of them
SIZE = 8             # numbers in an embedding
WIDTHS = (1, 2, 3)   # words that a filter sees
FILTERS = 8          # filters of each width
PAD = ROWS           # an embedding row that stays zero

# Which of the words from its place on a filter sees; wider filters come later.
SEEN = np.repeat(np.array(WIDTHS)[:, None] > np.arange(max(WIDTHS)), FILTERS, axis=0)


def word_rows(text: str | None) -> np.ndarray:
    """Two embedding rows for every word of the whole text, padded at both ends."""
    hashes = bare_words.of(split_words(text))
    hashes = hashes[hashes != 0]
    pad = len(hashes) + 2 * (max(WIDTHS) - 1)
    rows = np.full((pad, 2), PAD, np.int32)
    inner = rows[max(WIDTHS) - 1:pad - max(WIDTHS) + 1]
    inner[:, 0] = hashes % np.uint64(ROWS)
    inner[:, 1] = (hashes >> np.uint64(32)) % np.uint64(ROWS)
    return rows


def unpacked(rows: bytes) -> np.ndarray:
    """What `word_rows` gave, from its bytes."""
    return np.frombuffer(rows, np.int32).reshape(-1, 2)


def products(filters: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The matrix product, in pieces so small that numpy starts no threads beside the task's own."""
    return np.concatenate([filters @ words[:, i:i + 256] for i in range(0, words.shape[1], 256)],
                          axis=1)


@dataclass
class Classifier:
    """Hashed word embeddings, filters of several widths, max pooling, a logistic layer."""

    embedding: np.ndarray
    filters: np.ndarray   # filter, word, number
    bias: np.ndarray
    weight: np.ndarray
    offset: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def numbers(self) -> np.ndarray:
        """All that is learnt, in rows of SIZE numbers; the embedding comes first."""
        parts = [self.embedding, self.filters, self.bias, self.weight, np.full(SIZE, self.offset)]
        return np.concatenate([part.reshape(-1, SIZE) for part in parts], dtype=np.float64)

    @classmethod
    def of_numbers(cls, numbers: np.ndarray) -> Classifier:
        """The classifier that has these `numbers()`."""
        ends = np.cumsum([ROWS + 1, SEEN.size, len(SEEN) // SIZE, len(SEEN) // SIZE])
        embedding, filters, bias, weight, offset = np.split(numbers.astype(np.float32), ends)
        return cls(embedding, filters.reshape(*SEEN.shape, SIZE), bias.ravel(), weight.ravel(),
                   float(offset[0, 0]))

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in a document, and where it is."""
        words = (self.embedding[rows[:, 0]] + self.embedding[rows[:, 1]]).T
        response = products(self.filters[:, 0], words)
        for i in range(1, max(WIDTHS)):
            wide = SEEN[:, i].argmax()
            response[wide:, :-i] += products(self.filters[wide:, i], words[:, i:])
        place = response.argmax(1)
        return response[np.arange(len(place)), place], place

    def logit(self, rows: np.ndarray) -> float:
        peak = self.pooled(rows)[0]
        return float(np.maximum(peak + self.bias, 0) @ self.weight + self.offset)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.logit(word_rows(text)), -30, 30))))


def _fresh(seen: np.ndarray, classes: np.ndarray) -> Classifier:
    """A classifier whose first embedding number starts as the word's log odds.

    `seen` counts the clean and the toxic documents of every embedding row,
    `classes` all clean and all toxic ones.
    """
    seed = np.random.default_rng(7)
    odds = np.log((seen[1] + 1) / (classes[1] + 2)) - np.log((seen[0] + 1) / (classes[0] + 2))
    odds[seen.sum(0) < 3] = 0
    embedding = seed.normal(0, 0.01, (ROWS + 1, SIZE)).astype(np.float32)
    embedding[seen.sum(0) == 0] = 0
    embedding[:, 0] = np.clip(odds, -4, 4) / 4
    embedding[PAD] = 0
    filters = seed.normal(0, 0.1, (*SEEN.shape, SIZE)).astype(np.float32)
    filters[:, :, 0] += 0.5
    filters[~SEEN] = 0
    return Classifier(embedding, filters, np.zeros(len(SEEN), np.float32),
                      seed.normal(0.1, 0.05, len(SEEN)).astype(np.float32), -1.0)


def learn(model: Classifier, docs: list[np.ndarray], labels: np.ndarray, share: np.ndarray,
          step: float, batch: int = 32) -> None:
    """Go once through documents given as `word_rows`, in their order, and adapt the model.

    The gradient runs through the pooled places; `share` has each class's part of
    all documents, so that both weigh the same.
    """
    for start in range(0, len(docs), batch):
        some, truth = docs[start:start + batch], labels[start:start + batch]
        peaks, spots = [], []
        for rows in some:
            peak, place = model.pooled(rows)
            peaks.append(peak)
            spots.append(rows[np.minimum(place[:, None] + np.arange(max(WIDTHS)), len(rows) - 1)])
        spots = np.stack(spots)   # document, filter, word, its two embedding rows
        hidden = np.maximum(np.stack(peaks) + model.bias, 0)
        guess = 1 / (1 + np.exp(-np.clip(hidden @ model.weight + model.offset, -30, 30)))
        error = (guess - truth) * 0.5 / share[truth]
        back = error[:, None] * model.weight * (hidden > 0)
        words = model.embedding[spots].sum(3)
        change = (-step / 4) * back[:, :, None, None] * model.filters
        scale = step / len(some)
        model.weight -= (scale * (error @ hidden)).astype(np.float32)
        model.bias -= (scale * back.sum(0)).astype(np.float32)
        model.offset -= scale * float(error.sum())
        model.filters -= (scale * np.einsum("df,dfwn->fwn", back, words)
                          * SEEN[:, :, None]).astype(np.float32)
        # One-dimensional places, which numpy adds to much faster than to rows.
        numbers = spots[..., None].astype(np.int64) * SIZE + np.arange(SIZE)
        for side in (0, 1):
            np.add.at(model.embedding.reshape(-1), numbers[:, :, :, side].ravel(),
                      change.astype(np.float32).ravel())
        model.embedding[PAD] = 0


def best_cut(logits: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> float:
    """The logit above which calling documents toxic makes the fewest errors.

    `counts` says how many documents have each logit and label.
    """
    logits, place = np.unique(logits, return_inverse=True)
    missed = np.bincount(place, np.where(toxic == 1, counts, 0))
    clean = np.bincount(place, np.where(toxic == 1, 0, counts))
    errors = np.concatenate([[0], np.cumsum(missed)]) + clean.sum() - np.concatenate(
        [[0], np.cumsum(clean)])
    edges = np.concatenate([[logits[0] - 2], (logits[1:] + logits[:-1]) / 2, [logits[-1] + 2]])
    best = np.flatnonzero(errors == errors.min())
    return float(edges[best[len(best) // 2]])


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every labelled document that may be learnt from, dealt into lessons of about LESSON.

    Documents whose CRC-32 of the id is divisible by five are held out.  Of the
    others, those marked `judges` set the thresholds and the rest teach.  Texts
    become the bytes of their `word_rows`, so that they are split into words once.
    """
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([word_rows(t).tobytes() for t in texts], dtype=object)

    def open_ones(table: DataFrame) -> DataFrame:
        return table.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)

    known = (open_ones(labels.where(F.col("toxic").isin(0, 1)))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    docs, count = open_ones(docs.select("doc_id", "text", "lang")), known.count()
    lessons = max(1, -(-count // LESSON))
    if count <= MAX_BROADCAST_ROWS:
        known = F.broadcast(known)
    else:
        docs = docs.repartition(lessons, "doc_id")
    mixed = F.xxhash64("doc_id")
    return stored(docs.join(known, "doc_id").repartition(lessons, "doc_id")
                  .sortWithinPartitions(mixed, "text")
                  .select(packed("text").alias("rows"), "lang", "toxic",
                          (F.pmod(mixed, F.lit(5)) == 0).alias("judges"),
                          F.spark_partition_id().alias("lesson")), "labelled-documents")


def word_counts(examples: DataFrame) -> np.ndarray:
    """In how many clean and how many toxic documents each embedding row occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, ROWS + 1), np.int64)
        for batch in batches:
            for rows, label in zip(batch["rows"], batch["toxic"], strict=True):
                seen[label][np.unique(unpacked(rows))] += 1
        place = np.flatnonzero(seen.any(0))
        yield pd.DataFrame({"place": place, "clean": seen[0][place], "toxic": seen[1][place]})

    sums = (examples.select("rows", "toxic")
            .mapInPandas(count, "place long, clean long, toxic long")
            .groupBy("place").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .toArrow())
    seen = np.zeros((2, ROWS + 1))
    for label, name in enumerate(("clean", "toxic")):
        seen[label][sums["place"].to_numpy()] = sums[name].to_numpy()
    return seen


def practise(examples: DataFrame, model: Classifier, share: np.ndarray, step: float) -> Classifier:
    """The model after every lesson has changed a copy of it: the mean of their changes.

    A number that only some lessons change moves by the mean of those.  Changes are
    added up as whole numbers, so their order makes no difference.
    """
    shared = examples.sparkSession.sparkContext.broadcast(model)
    columns = [f"n{i}" for i in range(SIZE)]

    def changes(copy: Classifier) -> pd.DataFrame:
        moved = np.rint((copy.numbers() - shared.value.numbers()) * FINE).astype(np.int64)
        place = np.flatnonzero(moved.any(1))
        return pd.DataFrame(moved[place], columns=columns).assign(place=place)

    def study(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        copy, current = None, None
        for batch in batches:
            for lesson, part in batch.groupby("lesson", sort=False):
                if lesson != current:
                    if copy is not None:
                        yield changes(copy)
                    copy, current = deepcopy(shared.value), lesson
                learn(copy, [unpacked(x) for x in part["rows"]], part["toxic"].to_numpy(), share,
                      step)
        if copy is not None:
            yield changes(copy)

    moved = (examples.select("rows", "toxic", "lesson")
             .mapInPandas(study, ", ".join(f"{c} long" for c in [*columns, "place"]))
             .groupBy("place").agg(*[F.avg(c).alias(c) for c in columns]).toArrow())
    shared.unpersist()
    numbers = model.numbers()
    numbers[moved["place"].to_numpy()] += np.stack(
        [moved[c].to_numpy() for c in columns], axis=1) / FINE
    return Classifier.of_numbers(numbers)


def set_thresholds(examples: DataFrame, model: Classifier) -> None:
    """Move the model's 0.5 and set languages' own thresholds where they make the fewest errors."""
    shared = examples.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("long")
    def level(rows: pd.Series) -> pd.Series:
        return pd.Series([round(64 * shared.value.logit(unpacked(x))) for x in rows],
                         dtype="int64")

    levels = (examples.select("lang", "toxic", level("rows").alias("level"))
              .groupBy("lang", "toxic", "level").count().toPandas())
    shared.unpersist()
    cut = best_cut(levels["level"] / 64, levels["toxic"], levels["count"])
    model.offset -= cut
    for lang, own in levels.groupby("lang"):
        sizes = own.groupby("toxic")["count"].sum()
        if len(sizes) == 2 and sizes.min() >= 20:
            own_cut = best_cut(own["level"] / 64 - cut, own["toxic"], own["count"])
            model.thresholds[lang] = float(1 / (1 + np.exp(-own_cut)))


def score_documents(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add `toxicity` (0 to 1) and `toxic`, the decision at the language's threshold.

    The score depends on the text alone.  A language without a threshold of its
    own, or none, uses 0.5.  Null and empty texts are scored like a text
    without known words; repeated rows score alike; columns of these two names
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    cuts = F.lit(0.5)
    for lang, cut in sorted(model.thresholds.items()):
        cuts = F.when(F.col("lang") == lang, F.lit(cut)).otherwise(cuts)
    return (docs.withColumn("toxicity", toxicity("text"))
            .withColumn("toxic", F.col("toxicity") >= cuts))


def train_on(docs: DataFrame, labels: DataFrame) -> Classifier:
    """The classifier for these documents and labels.

    Four fifths of the labelled documents teach it, the others set its thresholds;
    where those are all of one class, every document does both.
    """
    examples = labelled_documents(docs, labels)
    counts = np.zeros((2, 2))
    for r in examples.groupBy("judges", "toxic").count().collect():
        counts[int(r.judges), r.toxic] = r["count"]
    if not counts.sum(0).all():
        model = _fresh(np.zeros((2, ROWS + 1)), counts.sum(0))
        model.weight[:] = 0
        model.offset = 3.0 if counts[:, 1].any() else -3.0
        return model
    teachers = judges = examples
    classes = counts.sum(0)
    if counts.all():
        teachers, judges = examples.where(~F.col("judges")), examples.where("judges")
        classes = counts[0]
    model = _fresh(word_counts(teachers), classes)
    for n in range(ROUNDS):
        model = practise(teachers, model, classes / classes.sum(), RATE / (1 + 0.3 * n))
    set_thresholds(judges, model)
    return model


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; held-out ones took no part in training."""
    docs = read_table(spark, folder, "documents")
    scored = score_documents(docs, train_on(docs, read_table(spark, folder, "labels")))
    return scored.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic")
