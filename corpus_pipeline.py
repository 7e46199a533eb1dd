"""From raw documents to a training mix: five stages, each written before the next one reads it.

Toxic documents go, one document of each near-duplicate group stays, documents
that copy benchmark items go, personal data is masked, and the sources are
mixed to their target weights.  A stage takes the session, the documents that
the stage before kept, and the folder with the other tables (`labels`,
`benchmark`).  Rows that a stage has nothing against pass unchanged, those
without an id or text included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.decontamination import find_leaks
from deskpulse.llm.mixing import mix_sources
from deskpulse.llm.near_duplicates import near_duplicate_groups
from deskpulse.llm.personal_data import mask_personal_data
from deskpulse.llm.tables import read_table, shipped_if_small, stored
from deskpulse.llm.toxicity import score_documents, train_on

# Near duplicates share this percentage of their five-word sequences.
SHINGLE_WORDS = 5
PERCENT = 80


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of its own for every row, repeated rows and null ids included.

    Stages read stored tables, whose rows come in the same order each time, so the
    numbers stay the same and no second copy of the texts is needed.
    """
    return docs.withColumn("_row", F.monotonically_increasing_id())


def _by_row(numbered: DataFrame) -> DataFrame:
    return numbered.select(F.col("_row").alias("doc_id"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject at their language's threshold."""
    scored = score_documents(docs, train_on(docs, read_table(spark, folder, "labels")))
    return scored.where(~F.col("toxic")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, null last."""
    numbered = _numbered(docs)
    groups = near_duplicate_groups(_by_row(numbered), SHINGLE_WORDS, PERCENT).select(
        F.col("doc_id").alias("_row"), F.col("component_id").alias("_group"))
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = (numbered.select("_row", "doc_id").join(groups, "_row")
            .groupBy("_group").agg(F.min(first).alias("first")).select("first._row"))
    return numbered.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    numbered = _numbered(docs)
    leaks = find_leaks(_by_row(numbered), read_table(spark, folder, "benchmark"))
    rejected = stored(leaks.select(F.col("doc_id").alias("_row")).distinct(), "rejected")
    return numbered.join(shipped_if_small(rejected), "_row", "left_anti").select(*docs.columns)


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and `n_chars` brought up to date."""
    masked = mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(
            F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return masked.select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the mix's order, with the words taken from each; those that give none go."""
    return mix_sources(docs).where(F.col("taken") > 0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("personal data", mask_people),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix made of the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
