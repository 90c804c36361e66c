"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.chats import final_messages, formatted_chats, learned_text, turns_of
from cinelake.llm.decontamination import contaminated
from cinelake.llm.languages import fit_language_model, language_of
from cinelake.llm.lexical_search import search_documents
from cinelake.llm.main_text import extract_main_text
from cinelake.llm.near_duplicates import near_duplicates
from cinelake.llm.neighbours import nearest
from cinelake.llm.packing import pack_documents
from cinelake.llm.repeated_passages import cut_repeated_passages
from cinelake.llm.secrets import BASE_RULES, listed, with_secrets
from cinelake.llm.similar_sets import similar_documents
from cinelake.llm.tables import corpus_table
from cinelake.llm.token_alignment import align_tokenizers, group_digests, link_counts, link_sums
from cinelake.llm.url_filters import UrlRule, judge_urls

#: File of the 50,000-token byte-level vocabulary in the folder of tokenizers.
VOCABULARY = "byte_bpe_50k.tiktoken"

#: File of the 32,000-piece vocabulary in the folder of tokenizers.
PIECES = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def document_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model fitted on labelled documents outside the held-out quarter.

    A document is held out if the CRC-32 of its id, written as text, leaves 2 when divided by 4.
    """
    docs = corpus_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def near_duplicate_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document; the one with the smallest id of each class is kept."""
    return near_duplicates(corpus_table(spark, root, "documents"))


def document_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: how many of each basic kind, and where."""
    found = with_secrets(corpus_table(spark, root, "documents").select("doc_id", "text"))
    kinds = [rule.kind for rule in BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    counts = [F.size(F.array_remove(F.transform("secrets", lambda s: s["kind"] == kind), False)).cast("bigint").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def page_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL."""
    return judge_urls(corpus_table(spark, root, "pages"), URL_RULES)


def chat_digests(events: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation in a log of chat events, read back from its training text."""
    chats = formatted_chats(final_messages(events)).withColumns({"turns": turns_of(F.col("formatted")), "learned": learned_text(F.col("formatted"), F.col("loss"))})
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of an array of token ids, each as four bytes, the lowest first."""

    @F.arrow_udf("bigint")
    def checksum(column: pa.Array) -> pa.Array:
        data, at = column.values.to_numpy(zero_copy_only=False).astype("<i4"), column.offsets.to_pylist()
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip(at, at[1:])], pa.int64())

    return checksum(ids)


def packed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens, with a checksum of its tokens."""
    packed = pack_documents(corpus_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return packed.select("doc_id", "piece", "start", "length", ids_crc32(F.col("ids")).alias("ids_crc32"), "sequence_id", "offset", "fewest")


def contaminated_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark text."""
    return contaminated(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def nearest_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(corpus_table(spark, root, "embeddings"), lambda id: id % 100 == 0)


def page_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(corpus_table(spark, root, "pages"))


def cut_digests(cut: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of documents without their repeated passages."""
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Sizes and digest of what is left of every document without the passages that occur elsewhere too."""
    return cut_digests(cut_repeated_passages(corpus_table(spark, root, "documents")))


def aligned_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """How two vocabularies cut every document: sizes, how common its token links are, and a digest of its groups."""
    folder = os.environ["TOKENIZER_DIR"]
    rows = align_tokenizers(corpus_table(spark, root, "documents"), os.path.join(folder, VOCABULARY), os.path.join(folder, PIECES), summarize=group_digests)
    sums = link_sums(rows, link_counts(rows))
    found = rows.select("row", "doc_id", "n_a", "n_b", "n_groups", F.col("summary").alias("groups_sha256")).join(sums, "row", "left")
    return found.select("doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_links", "n_best", "count_sum")], "groups_sha256")


def benchmark_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The documents that share most rare vocabulary with each benchmark text."""
    return search_documents(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Class of every document among those that share nine tenths of their three-word shingles."""
    return similar_documents(corpus_table(spark, root, "documents"))
