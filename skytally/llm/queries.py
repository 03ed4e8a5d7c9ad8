"""Queries that run each operator on its full table with production settings and report counts and checksums."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.chats import format_chats
from skytally.llm.decontamination import scan_contamination
from skytally.llm.language import fit_language_model, predict_language
from skytally.llm.licenses import scan_licenses
from skytally.llm.near_duplicates import near_duplicate_groups
from skytally.llm.packing import split_into_pieces, pack_pieces
from skytally.llm.repeats import find_repeated_spans, remaining_bytes
from skytally.llm.search import build_block_index, quantize, search_top_k
from skytally.llm.sharding import assign_shards, uniform_shard_weights, rendezvous_shard
from skytally.llm.spans import total_length
from skytally.llm.tables import (
    read_corpus_table,
    checkpoint_and_clean_shuffles,
    text_or_empty,
)
from skytally.llm.token_shards import (
    open_token_shards,
    read_documents,
    write_token_shards,
)
from skytally.llm.tokens import broadcast_tokenizer
from skytally.sources.folders import resolve_output_folder

SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
STORAGE_TOKENIZER = "byte_bpe_50k.json"
STORAGE_END_ID = 2
RECORD_OVERHEAD_BYTES = 16


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and the checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer = broadcast_tokenizer(spark, PACKING_TOKENIZER, tokenizer_dir)
    pieces = split_into_pieces(docs, tokenizer, PACKING_END_ID, SEQUENCE_TOKENS)
    return pack_pieces(
        checkpoint_and_clean_shuffles(
            pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
        ),
        SEQUENCE_TOKENS,
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML with loss spans, excluding earlier snapshots of longer conversations."""
    chats = format_chats(read_corpus_table(spark, data_dir, "conversations"))
    spans = F.transform(
        "loss_spans", lambda span: F.concat_ws("-", span["start"], span["stop"])
    )
    return chats.withColumn("loss_spans", F.array_join(spans, ","))


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard after scaling to ``n_shards + 1``."""
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard(
        F.col("doc_id"), uniform_shard_weights(n_shards + 1)
    )
    sharded = assign_shards(
        checkpoint_and_clean_shuffles(records),
        uniform_shard_weights(n_shards),
        tie_breakers=["text_crc32"],
    )
    return sharded.withColumn("grown_shard", shard_after_resize)


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top ``k`` other vectors by inner product for each vector whose id is divisible by ``query_every``."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return search_top_k(
        build_block_index(vectors),
        vectors.filter(F.col("vec_id") % query_every == 0),
        k,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and checksum the remaining bytes."""
    return find_repeated_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "row.doc_id",
        F.zeroifnull(F.octet_length("row.text")).cast("bigint").alias("n_bytes"),
        total_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2(remaining_bytes(), 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark word overlap, count and checksum of matched items, and contamination flag."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return scan_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            _join_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out about 20% of documents and all with a null id as a test set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    predicted = predict_language(
        spark, fit_language_model(docs.filter(~held_out)), F.col("text")
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), predicted.alias("predicted")
    ).select(
        "doc_id",
        "held_out",
        F.col("predicted.lang").alias("lang_pred"),
        "predicted.score",
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to ``token_shards``, then read them back and report each one's location and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = resolve_output_folder(spark, output_dir, "token_shards")
    write_token_shards(
        docs,
        path,
        broadcast_tokenizer(spark, STORAGE_TOKENIZER, tokenizer_dir),
        STORAGE_END_ID,
    )
    return (
        read_documents(open_token_shards(spark, path))
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license phrase positions and labels, plus all labels including template matches."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        _join_sorted_distinct(F.col("places.label")).alias("base_labels"),
        _join_sorted_distinct(F.col("labels")).alias("labels"),
        "score",
    )


def _join_sorted_distinct(texts: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(texts)), ",")
