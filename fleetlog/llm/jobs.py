"""The corpus operators applied to whole tables of a folder: ``job(spark, folder)`` returns a DataFrame.

The folder holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as
Parquet.  Jobs that learn hold back a fixed share of the rows by a checksum of
their id and mark it, so the result measures itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm import bpe, filter_audit, language, line_copies, mixture, pages, sharding, simhash, source_divergence, token_counts, toxicity, vector_copies, vector_search
from fleetlog.llm.tables import id_remainder, read


def longest_match_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and longest-match tokens of every document, to size a corpus before it is encoded."""
    return token_counts.count_tokens(read(spark, folder, "documents").select("doc_id", "text")).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    A quarter of the ids is held out; the others' labels are learned from.
    """
    docs, held_out = read(spark, folder, "documents"), id_remainder("doc_id", 4) == 2
    model = toxicity.learn(docs, read(spark, folder, "labels"), ~held_out)
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.98 or more, and the number of links of each."""
    return vector_copies.near_copies(read(spark, folder, "embeddings"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes, with sources weighted 3, 1, 2 in turn."""
    return mixture.mix(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests."""
    return bpe.round_trip(read(spark, folder, "documents"))


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in up to four bits."""
    return simhash.near_copies(read(spark, folder, "documents"), shingle_words=4, bits=4)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of 24 for every document by its id alone, its slot there, and its shard if one more is added."""
    out = sharding.shard(read(spark, folder, "documents"), (1.0,) * 24)
    return out.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, without what surrounds the article."""
    return pages.extract(read(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``.

    A third of the ids is held out; the others' languages are learned from.
    """
    docs, held_out = read(spark, folder, "documents"), id_remainder("doc_id", 3) == 1
    model = language.learn(docs, usable=~held_out)
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return vector_search.top_products(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them other documents repeat, and a digest of what is left without those."""
    out = line_copies.drop_repeated(read(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source in every order, and how much of it was good or toxic."""
    return filter_audit.audit(read(spark, folder, "documents"), read(spark, folder, "labels"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from those of the other sources of its language, and which words stand out."""
    return source_divergence.divergence(read(spark, folder, "documents"))
