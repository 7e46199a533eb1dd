"""Finding personal data: exact patterns, and a span classifier learnt by weak supervision."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.tables import read_table

# Kinds in the order in which spans that start together are listed. `number` is
# the loose kind: a phone or account number that none of the exact patterns has.
KINDS = ("email", "ip", "card", "phone", "number")

# A run that an earlier match did not end in can only start at its beginning;
# saying so, and never giving characters back, keeps the search linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9])[0-9]++(?:[\x20().-]{1,2}[0-9]++)*+",
}
# Without this character class a text has no match, and the search is left out.
NEEDS = {"email": "@", "phone": r"\+[0-9]", "ip": "[0-9]", "card": "[0-9]", "number": "[0-9]"}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Gazetteer: usual top-level domains, and dialling codes of the corpus' languages.
DOMAINS = ("com", "org", "net", "edu", "gov", "io", "info", "eu", "uk", "de", "fr", "es", "us")
DIALLING = ("1", "33", "34", "41", "43", "44", "49", "52")
# Context: words that announce personal data.
CUES = ("mail", "contact", "tel", "phone", "call", "fax", "mobile", "card", "visa", "account",
        "iban", "address", "server", "host", "kontakt", "anruf", "appel", "carte", "llam", "tarjeta")
CUE_REACH = 24

LABELERS = ("by_pattern", "by_gazetteer", "by_context")
FEATURES = (*LABELERS, "digits", "marks")
EM_STEPS = 30


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits' Luhn sum is divisible by ten."""
    def add(state: Column, digit: Column) -> Column:
        value = digit.cast("int") * F.when(state["odd"], 1).otherwise(2)
        return F.struct((~state["odd"]).alias("odd"),
                        (state["sum"] + value - F.when(value > 9, 9).otherwise(0)).alias("sum"))

    each = F.filter(F.split(F.reverse(digits), ""), lambda d: d != "")
    return F.aggregate(each, F.struct(F.lit(True).alias("odd"), F.lit(0).alias("sum")), add,
                       lambda state: state["sum"] % 10 == 0)


def _holds(kind: str, match: Column) -> Column:
    """Whether a match of a kind's pattern is one: ranges, lengths and check digits."""
    count = F.length(_digits(match))
    if kind == "ip":
        return match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(count.between(12, 19), _luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return count.between(9, 15)
    if kind == "number":
        return count.between(7, 19)
    return F.lit(True)


def matches(text: Column, kind: str) -> Column:
    """The kind's leftmost, non-overlapping matches that hold, as structs.

    `start` and `end` count code points from 0, end exclusive.
    """
    empty = F.array().cast("array<struct<start:int,end:int,rank:int,kind:string,text:string>>")
    pattern = F.lit(PATTERNS[kind])
    pairs = F.zip_with(F.split(text, PATTERNS[kind], -1),
                       F.regexp_extract_all(text, pattern, F.lit(0)),
                       lambda gap, match: F.struct(F.length(gap).alias("gap"),
                                                   match.alias("match")))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"),
                        F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                        pair["match"].alias("text"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("found")), add,
                        lambda state: state["found"])
    return F.when(text.rlike(NEEDS[kind]), F.filter(
        found, lambda s: s["text"].isNotNull() & _holds(kind, s["text"]))).otherwise(empty)


def _votes(text: Column, span: Column) -> Column:
    """A candidate span with the labelers' votes and the features of its form."""
    before = F.lower(F.substring(text, F.greatest(span["start"] - CUE_REACH + 1, F.lit(1)),
                                 F.least(span["start"], F.lit(CUE_REACH))))
    known = (F.when(span["kind"] == "email",
                    F.lower(F.substring_index(span["text"], ".", -1)).isin(*DOMAINS))
             .when(span["kind"] == "ip", ~span["text"].rlike(r"^(?:0|22[4-9]|2[3-5][0-9])\."))
             .when(span["kind"] == "card", span["text"].rlike("^[3-6]"))
             .otherwise(_digits(span["text"]).rlike(f"^(?:00)?(?:{'|'.join(DIALLING)})")))
    return F.struct(
        span["start"].alias("start"), span["end"].alias("end"), span["rank"].alias("rank"),
        span["kind"].alias("kind"), (span["kind"] != "number").cast("int").alias("by_pattern"),
        known.cast("int").alias("by_gazetteer"),
        before.rlike("|".join(CUES)).cast("int").alias("by_context"),
        F.least(F.length(_digits(span["text"])), F.lit(20)).alias("digits"),
        F.least(F.length(F.regexp_replace(span["text"], "[^().+-]", "")), F.lit(4)).alias("marks"))


def with_candidates(docs: DataFrame) -> DataFrame:
    """Add `_base`, the exact spans, and `_loose`, number spans clear of them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.concat(*(matches(text, kind) for kind in KINDS[:-1]))
    loose = F.filter(F.col("_number"), lambda n: ~F.exists(
        F.col("_exact"), lambda b: (b["start"] < n["end"]) & (n["start"] < b["end"])))
    return (docs.withColumn("_exact", base).withColumn("_number", matches(text, "number"))
            .withColumn("_base", F.transform("_exact", lambda s: _votes(text, s)))
            .withColumn("_loose", F.transform(loose, lambda s: _votes(text, s)))
            .drop("_exact", "_number"))


def learn_spans(counts: list[Row]) -> dict[str, dict[int, float]]:
    """The span classifier's weights from counted vote and feature patterns.

    Expectation-maximisation finds how often each labeler votes for real and
    for chance spans; the resulting probabilities are the soft labels of a
    naive Bayes classifier over votes and form.
    """
    real = {v: 0.8 for v in LABELERS}
    chance = {v: 0.2 for v in LABELERS}
    share, belief = 0.5, []
    total = sum(r["n"] for r in counts)
    for _ in range(EM_STEPS if counts else 0):
        belief = []
        for r in counts:
            yes, no = share, 1 - share
            for v in LABELERS:
                yes *= real[v] if r[v] else 1 - real[v]
                no *= chance[v] if r[v] else 1 - chance[v]
            belief.append(yes / (yes + no))
        weight = sum(r["n"] * b for r, b in zip(counts, belief, strict=True))
        share = (weight + 1) / (total + 2)
        for v in LABELERS:
            voted = sum(r["n"] * b for r, b in zip(counts, belief, strict=True) if r[v])
            others = sum(r["n"] for r in counts if r[v]) - voted
            real[v] = (voted + 1) / (weight + 2)
            chance[v] = (others + 1) / (total - weight + 2)
    weights: dict[str, dict[int, float]] = {"": {0: math.log(share / (1 - share))}}
    for feature in FEATURES:
        seen = defaultdict(lambda: [1.0, 1.0])
        for r, b in zip(counts, belief, strict=True):
            seen[r[feature]][0] += r["n"] * b
            seen[r[feature]][1] += r["n"] * (1 - b)
        sums = [sum(s[i] for s in seen.values()) for i in (0, 1)]
        weights[feature] = {value: math.log(s[0] / sums[0]) - math.log(s[1] / sums[1])
                            for value, s in seen.items()}
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add `spans` to the documents: all personal data found in the whole text.

    Spans are structs (start, rank, end, kind) in order of start, then kind.
    Matches of the exact patterns always stay.  Looser number spans are added
    where a classifier finds them likelier real than chance; it learns from
    pattern, gazetteer and context labelers over all documents.  Only the
    counts of vote and feature patterns, at most a few thousand whatever the
    corpus, are gathered.  Null and empty texts have no spans; repeated rows
    are treated alike; a column named `spans` is replaced.
    """
    found = with_candidates(docs)
    counts = (found.select(F.explode(F.concat("_base", "_loose")).alias("s"))
              .groupBy(*(F.col(f"s.{f}").alias(f) for f in FEATURES))
              .agg(F.count("*").alias("n")).collect())
    weights = learn_spans(counts)

    def likely(span: Column) -> Column:
        logit = F.lit(weights[""][0])
        for feature in FEATURES:
            for value, weight in sorted(weights[feature].items()):
                logit = logit + F.when(span[feature] == value, F.lit(weight)).otherwise(F.lit(0.0))
        return logit > 0

    spans = F.concat("_base", F.filter("_loose", likely))
    return (found.withColumn("spans", F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"),
        s["kind"].alias("kind"))))).drop("_base", "_loose"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each piece of personal data replaced by its kind in brackets."""
    def add(state: Column, span: Column) -> Column:
        clear = span["start"] >= state["at"]
        piece = F.concat(F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"]),
                         F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.concat(state["done"], F.when(clear, piece).otherwise("")).alias("done"))

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("done")), add,
                         lambda s: F.concat(s["done"], F.substring(F.col("text"), s["at"] + 1,
                                                                   F.length("text"))))
    return (find_personal_data(docs)
            .withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    exact = F.filter("spans", lambda s: s["kind"] != "number")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:-1]),
        F.sha2(_listed(exact), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
