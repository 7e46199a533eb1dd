"""Finding licence texts by the digest of their canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.tables import read_table, shipped_if_small, stored

# Whole licence texts, in files named by SPDX identifier.
TEXTS = Path(__file__).parent / "licence_texts"
# Titles that may stand above a text and are not part of it.
TITLES = {"MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
          "ISC": ("ISC License", "The ISC License"),
          "BSD-2-Clause": ("BSD 2-Clause License",), "BSD-3-Clause": ("BSD 3-Clause License",)}
# Standard file headers of several lines.
_GPL = ("free software{} you can redistribute it and/or modify\nit under the terms of the GNU General "
        "Public License as published by\nthe Free Software Foundation{} either version {} of the "
        "License, or\n(at your option) any later version.")
HEADERS = {
    "Apache-2.0": ('Licensed under the Apache License, Version 2.0 (the "License");\n'
                   "you may not use this file except in compliance with the License.",),
    "GPL-2.0": (_GPL.format(";", ";", 2),),
    "GPL-3.0": (_GPL.format(":", ",", 3),),
}
# Standard notices of one line by SPDX identifier.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "SPDX-License-Identifier: Apache-2.0"),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",
            "SPDX-License-Identifier: MIT"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "SPDX-License-Identifier: GPL-3.0-only"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"),
}

# Spellings that licence texts use for the same word: British and American.
SPELLINGS = (("licence", "license"), ("licenced", "licensed"), ("organisation", "organization"),
             ("authoris", "authoriz"), ("favour", "favor"), ("honour", "honor"))

# Words by which the place is found where a text of several lines may start.
START_WORDS = 6

# What follows "copyright" at the start of a line inside a licence's own sentences.
RUNNING_TEXT = (r"\s+(?:notices?|licen[cs]es?|holders?|owners?|laws?|interest|disclaimer|statement|"
                r"permission|treaty|and|or|on|in|to)\b")


def canonical(text: Column) -> Column:
    """The text without case, punctuation, copyright lines and spelling variants.

    Line breaks stay, other white space becomes single spaces.
    """
    text = F.regexp_replace(F.lower(text), r"(?m)^[\s\p{Punct}]*(copyright(?!" + RUNNING_TEXT
                            + r")|\(c\)(?! you must)|©)[^\n]*$", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for variant, usual in SPELLINGS:
        text = F.replace(text, F.lit(variant), F.lit(usual))
    return text


def _lines(form: Column) -> Column:
    """The lines of a canonical text that have words."""
    lines = F.transform(F.split(form, "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: line != "")


def _digest(words: Column) -> Column:
    return F.sha2(words, 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """Whole texts, file headers and one-line notices as a table: licence, text."""
    rows = [(k, t) for table in (NOTICES, HEADERS) for k, texts in table.items() for t in texts]
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        rows += [(path.stem, t) for t in
                 (text, *(f"{title}\n\n{text}" for title in TITLES.get(path.stem, ())))]
    return spark.createDataFrame(rows, "licence string, text string")


def _spaced(words: Column) -> Column:
    return F.concat(F.lit(" "), words, F.lit(" "))


def _start(run: Column) -> Column:
    """The first START_WORDS words of a run, which begins with a space."""
    return F.substring_index(run, " ", START_WORDS + 1)


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Documents that are, or contain, a known licence text.

    `known` has the columns licence and text.  Returns doc_id, licence, `whole`
    (the entire document is the licence text) and `n_lines` (lines that are).  A
    text of one line matches whole lines; one of several lines (and at least
    START_WORDS words) matches wherever its words stand in a row, however they are
    wrapped, and counts as one line.  Null and empty texts match nothing;
    repeated rows of a document count once each; documents without an id are
    reported together.

    Everything is found by digest, in one pass over the documents.  Lines and
    whole documents are looked up as they are.  For texts of several lines, a
    document is cut where one of them may start, by its first words; as many
    characters as such a text has are then digested from there.
    """
    forms = stored(known.select("licence", _lines(canonical(F.col("text"))).alias("lines"))
                   .where(F.size("lines") > 0)
                   .select("licence", F.array_join("lines", " ").alias("words"),
                           (F.size("lines") > 1).alias("several"))
                   .select("licence", "several", _digest(F.col("words")).alias("digest"),
                           _spaced(F.col("words")).alias("run")).distinct(), "licence-forms")
    runs = (forms.where(F.col("several") & (F.size(F.split("run", " ")) >= START_WORDS + 2))
            .withColumn("start", _start(F.col("run"))))
    # The known texts alone decide where to cut, and how many pieces the longest covers.
    starts = sorted(r.start for r in runs.select("start").distinct().collect())
    cuts = f"(?=(?:{'|'.join(starts)}) )" if starts else "$"
    pieces = (runs.agg(F.max(F.size(F.split("run", cuts)))).first()[0] or 0) + 1
    longest = runs.agg(F.max(F.length("run"))).first()[0] or 0

    keys = shipped_if_small(stored(
        forms.select(F.col("digest").alias("key"), F.lit(None).cast("int").alias("length"))
        .unionByName(runs.select(F.col("start").alias("key"), F.length("run").alias("length")))
        .distinct(), "licence-keys"))
    digests = shipped_if_small(stored(
        forms.select("licence", "digest", "several")
        .unionByName(runs.select("licence", _digest(F.col("run")).alias("digest"), "several"))
        .groupBy("licence", "digest").agg(F.min("several").alias("several")), "licence-digests"))

    def part(whole: bool, key: Column, run: Column) -> Column:
        return F.struct(F.lit(whole).alias("whole"), key.alias("key"), run.alias("run"))

    no_run = F.lit(None).cast("string")
    cut = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       _lines(canonical(F.col("text"))).alias("lines"))
           .select("row", "doc_id", "lines", F.array_join("lines", " ").alias("words"))
           .select("row", "doc_id", "lines", "words", F.transform(
               F.split(_spaced(F.col("words")), cuts),
               lambda piece: F.substring(piece, 1, longest)).alias("pieces")))
    begun = F.transform("pieces", lambda piece, k: F.substring(
        F.array_join(F.slice("pieces", k + 1, F.lit(pieces)), ""), 1, longest))
    found = cut.select("row", "doc_id", F.explode(F.concat(
        F.array(part(True, _digest(F.col("words")), no_run)),
        F.transform("lines", lambda line: part(False, _digest(line), no_run)),
        F.transform(begun, lambda run: part(False, _start(run), run)))).alias("part"))
    digest = F.when(F.col("length").isNull(), F.col("key")).otherwise(
        _digest(F.expr("substring(run, 1, length)")))
    return (found.select("row", "doc_id", "part.*").join(keys, "key")
            .withColumn("digest", digest).join(digests, "digest")
            .groupBy("row", "doc_id", "licence")
            .agg(F.max("whole").alias("whole"),
                 (F.count_if(~F.col("whole") & ~F.col("several"))
                  + F.max((~F.col("whole") & F.col("several")).cast("int"))).alias("n_lines"))
            .groupBy("doc_id", "licence")
            .agg(F.max("whole").alias("whole"), F.sum("n_lines").alias("n_lines")))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in all documents."""
    return find_licences(read_table(spark, folder, "documents"), known_licences(spark))
