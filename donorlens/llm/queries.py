"""Jobs over whole tables: each applies one operator and reports per row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import (
    byte_bpe,
    collocations,
    digests,
    importance_sampling,
    jaccard_join,
    language_id,
    neural_lm,
    packing,
    repeated_text,
    source_mix,
    token_alignment,
    topk_search,
    warc,
)
from donorlens.sources.storage import run_folder


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _bucket(key: Column, buckets: int) -> Column:
    """A stable bucket number for splitting rows into training and held-out sets."""
    return F.crc32(key.cast("string")) % buckets


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    documents = _table(spark, base_dir, "documents")
    held_out = _bucket(F.col("doc_id"), 4) == 2
    model = language_id.train(documents.where(~held_out))
    return language_id.identify(
        documents.select("doc_id", held_out.alias("held_out"), "text"), model
    ).drop("text")


def document_tokens(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    table = byte_bpe.load_vocabulary(spark, path)
    encoded = byte_bpe.encode(_table(spark, base_dir, "documents").select("doc_id", "text"), table)
    return byte_bpe.decode(encoded.drop("text"), table).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return source_mix.mix(_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats"
    )


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, then read all records back through the index."""
    folder = run_folder(spark, "page_archives")
    index = warc.write_archives(warc.plan_records(_table(spark, base_dir, "pages")), folder)
    return warc.read_records(index, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes",
        F.when(F.col("payload").isNull(), F.col("payload_digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", "refers_to", "url",
    )


def document_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: each document's group by its smallest id."""
    return jaccard_join.link_documents(_table(spark, base_dir, "documents"))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    cleaned = repeated_text.remove_repeats(_table(spark, base_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select(
        "doc_id", (F.length("kept").cast("long") + length).alias("n_bytes"), length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance weight of every document and whether the sample takes it.

    Labelled good documents are the target, but for a quarter that is held
    out.  The sample is as large a share of all documents as good ones are of
    the labelled.
    """
    labels = _table(spark, base_dir, "labels").select("doc_id", F.col("quality") == 1)
    labels = labels.toDF("doc_id", "good")
    held_out = _bucket(F.col("doc_id"), 4) == 2
    documents = _table(spark, base_dir, "documents").select("doc_id", "text")
    ratios = importance_sampling.fit(documents, labels.where(F.col("good") & ~held_out))
    share = labels.agg(F.avg(F.col("good").cast("int"))).first()[0] or 0.0
    return importance_sampling.resample(documents, ratios, share).withColumn("held_out", held_out)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    documents = _table(spark, base_dir, "documents")
    return digests.compare_with_edits(documents, digests.fit_rarity(documents))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, by inner product of scaled components."""
    embeddings = _table(spark, base_dir, "embeddings").where(topk_search.usable(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return topk_search.search(
        embeddings.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 50 == 0, 5
    )


def document_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document by the language model and by word counts."""
    held_out = _bucket(F.col("doc_id"), 10) == 0
    documents = _table(spark, base_dir, "documents").select("doc_id", "text", (~held_out).alias("training"))
    scored = neural_lm.score(documents, "training")
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best phrases of two or three words in each language."""
    return collocations.mine(_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document goes in training sequences of 1024 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(_table(spark, base_dir, "documents").select("doc_id", "text"), path, end=2)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_alignments(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how common their links are."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_texts(
        _table(spark, base_dir, "documents").select("doc_id", "text"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    path = f"{run_folder(spark, 'document_alignments')}/aligned"
    rows = aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest, "links")
    rows.write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    return stored.drop("links").join(token_alignment.score_links(stored, "row"), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
