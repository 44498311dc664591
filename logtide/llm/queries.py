"""The operators applied to the corpus tables of a folder, each returning one compact row per document or page."""

from __future__ import annotations

import os
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import (
    byte_bpe,
    decontaminate,
    html_text,
    language_id,
    language_model,
    line_dedup,
    phrases,
    pseudonyms,
    quality,
    simhash,
    token_counts,
    token_files,
    vocabulary_alignment,
)
from logtide.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(column: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id written as text, which splits documents into training and held-out ones."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count per document, with digests of its token ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(read_table(spark, folder, "documents"), ranks, decoded_col="decoded")
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def count_document_tokens(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """UTF-8 bytes and tokens per document, and whether it exceeds a context of ``limit`` tokens."""
    tokenizer = token_counts.read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per document, whether it fails the fixed rules, and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    forest = quality.train_judge(docs, read_table(spark, folder, "labels"))
    measured = docs.select("doc_id", quality.statistics(F.col("text")).alias("s")).select("doc_id", "s.*")
    failed = quality.fails_rules(F.col("n_words"), F.col("n_repeat_words"))
    scored = measured.withColumn("base_failed", failed).withColumn("score", quality.judge(spark, F.col("features"), forest))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= 0.5)).drop("features")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document; a quarter of the documents is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = language_id.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(spark, F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def find_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in passages of the benchmark, and which test items they come from."""
    found = decontaminate.find_passages(read_table(spark, folder, "benchmark"), F.col("text"))
    searched = read_table(spark, folder, "documents").select("doc_id", found.alias("f"))
    n_hit, items = F.size("f.hits").cast("long"), F.col("f.items")
    return searched.select(
        "doc_id",
        "f.n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint per document over 3-word shingles, and the smallest document id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a language model that a tenth of the documents is held out of."""
    scored = language_model.score_documents(read_table(spark, folder, "documents"), lambda doc_id: crc32(str(doc_id).encode()) % 10 != 0)
    return scored.select("doc_id", (id_remainder("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def extract_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, without menus, adverts, comments and other surroundings."""
    pages = read_table(spark, folder, "pages")
    text = html_text.extract(spark, F.col("html"), html_text.train_extractor(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def pseudonymize_documents(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced by pseudonyms, and how many values that were.

    ``key`` decides the pseudonyms; keep it secret where they must not be undone.
    """
    changed = pseudonyms.pseudonymize(F.col("text"), key)
    return read_table(spark, folder, "documents").select("doc_id", changed.alias("p")).select("doc_id", "p.text", "p.n_found")


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text per document without the lines that repeat an earlier one of the corpus, and how many those were."""
    found = line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"), removed_col="n_removed")
    return found.select("doc_id", "text", "n_removed")


def store_token_ids(spark: SparkSession, folder: str, end_id: int = 2) -> DataFrame:
    """Write the corpus as token files and read them back: place, token count and checksum of the ids per document."""
    path = f"{run_folder(spark, 'token-files')}/corpus"
    tokenizer = token_counts.read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    token_files.write_tokens(read_table(spark, folder, "documents"), tokenizer, end_id, path)
    return token_files.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def align_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, with a digest of the groups."""
    tokenizer = token_counts.read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        aligned = vocabulary_alignment.align_texts(read_table(spark, folder, "documents"), tokenizer, file.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, with the counts behind their scores."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))
