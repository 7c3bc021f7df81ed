"""The text operators applied to a folder of tables, one job each.

A folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id,
url) and ``conversations`` (conv_id, turn, role, text) as Parquet. Every job
reads its whole table and returns a row per document or page, with digests in
place of long texts, so that two runs are easily compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    alignment,
    bpe,
    chat,
    decontamination,
    language,
    line_quality,
    near_duplicates,
    quality_classifier,
    ranked_search,
    token_counts,
    toxicity,
    url_filter,
    warc,
)
from orderlake.llm.training import held_out
from orderlake.sources.tables import Lake

#: Documents of more tokens don't fit the context they are meant for.
TOKEN_LIMIT = 4096

URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digest(values: Column) -> Column:
    """SHA-256 of an array's values, written in decimal and joined by commas."""
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token count, digests of ids and text."""
    definition = bpe.read_definition(tokenizer_file("byte_bpe_50k.json"))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, definition).drop("text")
    return bpe.decode_ids(encoded, definition).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark: words hit and items found."""
    found = decontamination.find_contamination(
        table(spark, folder, "documents").select("doc_id", "text"),
        table(spark, folder, "benchmark"),
    )
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), "item_ids").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.array_sort(F.col("item_ids").cast("array<string>"))).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def line_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_quality.clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", F.sha2("clean_text", 256).alias("clean_sha256"),
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each participant, with the spans to learn."""
    return chat.render_perspectives(table(spark, folder, "conversations"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, with its number of offending sentences."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.size("toxic_sentences").alias("n_toxic_sentences"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality_classifier.fit_quality(docs, table(spark, folder, "labels"))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= quality_classifier.THRESHOLD).cast("int").alias("predicted"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is accepted, and the rule that decided, if any."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "difference"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, its share, and all languages found."""
    docs = table(spark, folder, "documents")
    model = language.fit_languages(docs)
    return language.detect_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        "lang_set",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = token_counts.read_model(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(docs, model).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it is in."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_components(docs)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to compressed web archives, and what reading them back gives."""
    archives = Lake.fresh(spark).folder("archives")
    warc.write_archives(table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives, payloads=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("long").alias("refers_to"),
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of every document line up, and how common their pairs are."""
    lake = Lake.fresh(spark)
    aligned = alignment.align_texts(
        table(spark, folder, "documents").select("doc_id", "text"),
        bpe.read_definition(tokenizer_file("byte_bpe_50k.json")),
        token_counts.read_model(tokenizer_file("piece_bpe_32k.model")),
        lake,
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    digests = aligned.withColumn("groups_sha256", digest).drop("groups")
    return alignment.weigh_links(digests, lake).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"), Lake.fresh(spark)
    )
