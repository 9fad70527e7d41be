"""The corpus operators applied to the whole tables of a folder, one function per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import alignment, cotraining, decontamination, languages, packing, repeats, shards, simhash, syncmers, token_files, toxicity, warc
from barsmith.session import new_run_folder

TOXIC_FROM = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold by the checksum of its key; a NULL key doesn't."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to compressed web archives and list the records read back from them."""
    pages = table(spark, folder, "pages")
    paths = warc.write_archives(pages, new_run_folder(spark, "archives"))
    return warc.read_archives(spark, paths, "page_id", pages.schema["page_id"].dataType, payloads=False)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled ones is held out of training."""
    docs, held_out = table(spark, folder, "documents"), in_fold("doc_id", 3, 1)
    model = toxicity.fit_toxicity(docs.where(~held_out), table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def contaminated(passages: Column) -> Column:
    """Whether benchmark windows cover a twentieth of a document's words or more."""
    hit = words_hit(passages)
    return (hit > 0) & (20 * hit >= passages["n_words"])


def words_hit(passages: Column) -> Column:
    """Sum of the spans' lengths: ends, at odd places, minus starts."""
    signed = F.transform(passages["spans"], lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda a, b: a + b)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside 13-word windows of benchmark items, and the items found."""
    docs, found = decontamination.benchmark_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    p = F.col("passages")
    return docs.select("doc_id", found.alias("passages")).select(
        "doc_id",
        p["n_words"].alias("n_words"),
        words_hit(p).alias("n_hit"),
        F.size(p["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(p["items"], ","), 256).alias("items_sha256"),
        contaminated(p).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document; three bits or fewer link two documents."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing strings of 400 bytes that occur more than once leaves of every document."""
    return repeats.removals(table(spark, folder, "documents"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to binary shards and list the documents read back from them."""
    docs = table(spark, folder, "documents")
    shards = token_files.write_token_files(docs, new_run_folder(spark, "tokens"))
    return token_files.read_token_files(spark, shards, "doc_id", docs.schema["doc_id"].dataType, ids=False)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document; a quarter of the documents is held out of training."""
    docs, held_out = table(spark, folder, "documents"), in_fold("doc_id", 4, 2)
    model = languages.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"))


def edited_document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last third is replaced."""
    return syncmers.edited_fingerprints(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labelled ones is held out of training."""
    docs, held_out = table(spark, folder, "documents"), in_fold("doc_id", 5, 3)
    model = cotraining.fit_quality(docs.where(~held_out), table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), cotraining.quality(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, split by language, source and length."""
    docs = table(spark, folder, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    plan = docs.select("doc_id", "lang", "source", "n_chars", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = shards.shard_documents(plan, F.col("size"), ["lang", "source", "n_chars"], shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in each document."""
    return alignment.align_tokenizers(table(spark, folder, "documents"))
