"""From raw documents to token ids: the stages that turn a crawl into training data.

Each stage takes (spark, docs, folder) and returns a DataFrame; its rows are
written and read again as the next stage's ``docs``.  ``folder`` holds the tables
that stages learn from.  All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm import bpe, language, mixture, simhash, toxicity
from fleetlog.llm.tables import read, stored


def _packed(docs: DataFrame) -> DataFrame:
    """``text`` beside the whole row, so that no column of a document clashes with those a stage adds."""
    return docs.select("text", F.struct(*docs.columns).alias("row"))


def name_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the language of each text in ``lang`` and drop documents without any: null and empty texts and those without a letter.

    Repeated rows are judged alike.
    """
    model = language.learn(read(spark, folder, "documents"))
    found = language.identify(_packed(docs), model).filter(F.col("lang_pred") != language.UNKNOWN)
    return found.select(F.col("row").withField("lang", F.col("lang_pred")).alias("row")).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are called toxic.

    Null and empty texts get the score of a text without sentences, and repeated
    rows are judged alike.
    """
    model = toxicity.learn(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return toxicity.score(_packed(docs), model, column="toxicity").filter(F.col("toxicity") < toxicity.TOXIC).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Null texts and those without words are copies of each other, and repeated rows
    are copies like any other.
    """
    return simhash.one_of_each(docs, shingle_words=4, bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat whole documents so that each source comes near its target number of words.

    Null texts and those without words are left out; repeated rows are taken or
    left together.
    """
    return mixture.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document in place of its text; null and empty texts have none, and every row stays."""
    coded = bpe.encode(docs, column="ids").drop("text", "n_chars")
    return coded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", name_languages),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of the folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
