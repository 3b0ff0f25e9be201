"""Jobs that run each corpus operator on a full table with the `recipe` settings, reporting large values as hashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
)

from creditlake.llm import recipe
from creditlake.llm.encoders import LibraryEncoder
from creditlake.llm.learned_partitions import build_partition_index
from creditlake.llm.pivot_search import build_pivot_index, quantize
from creditlake.llm.pseudonyms import pseudonymise
from creditlake.llm.quality import score_quality
from creditlake.llm.repeated_spans import remove_repeated_spans
from creditlake.llm.rows import text_bytes
from creditlake.llm.sharding import assign_shards
from creditlake.llm.simhash import near_duplicate_groups
from creditlake.llm.token_files import read_token_files, write_token_files
from creditlake.llm.tokenization import BytePairCodec
from creditlake.sources.tables import read_table
from creditlake.storage import new_shared_path


def repeated_span_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the number of repeated bytes and spans removed per document, and the SHA-256 of the remaining text."""
    cleaned_df = remove_repeated_spans(
        read_table(spark, tables_dir, "documents"), recipe.REPEAT_WINDOW_BYTES
    )
    removed_bytes = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return cleaned_df.select(
        "doc_id",
        length(text_bytes("text")).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_table(spark, tables_dir, "documents")
    groups = near_duplicate_groups(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def approximate_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find approximate cosine nearest neighbours for every fiftieth embedding, using learned partitions."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    neighbours = build_partition_index(embeddings).search(
        _select_queries(embeddings), recipe.NUM_NEIGHBOURS, recipe.TARGET_RECALL
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantize all embeddings to integers and find the exact top inner products for every fiftieth one."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    quantized_df = embeddings.withColumn(
        "embedding", quantize("embedding", recipe.QUANTIZATION_SCALE)
    )
    return (
        build_pivot_index(quantized_df)
        .search(_select_queries(quantized_df), recipe.NUM_NEIGHBOURS)
        .withColumnRenamed("id", "vec_id")
    )


def _select_queries(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(col("vec_id") % recipe.QUERY_INTERVAL == 0)


def shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's shard, slot, size (text bytes plus a separator) and checksum.

    Shards are balanced by row count, as recorded in `law`. Adding a shard redistributes the rows, so
    `grown_shard` is always null.
    """
    return assign_shards(
        read_table(spark, tables_dir, "documents"), recipe.NUM_SHARDS
    ).select(
        "doc_id",
        (length(text_bytes("text")).cast("long") + 1).alias("size"),
        crc32(text_bytes("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def tokenization_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting its token count and the SHA-256 of its ids and decoded text."""
    codec = BytePairCodec(spark, recipe.get_tokenizer_path(tokenizer_dir))
    return codec.round_trip(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's probability of being high quality, and whether its label was held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    return score_quality(docs, recipe.build_quality_model(docs, tables_dir)).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        (col("score") >= recipe.QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, and the number of replacements."""
    docs = read_table(spark, tables_dir, "documents")
    return pseudonymise(docs, recipe.get_pseudonym_secret(spark)).select(
        "doc_id", "text", "n_pseudonyms"
    )


def token_file_round_trip(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Huffman-coded token files, then read back each document's start, length and checksum."""
    path = output_dir or new_shared_path(spark)
    encoder = LibraryEncoder(recipe.get_tokenizer_path(tokenizer_dir))
    write_token_files(
        read_table(spark, tables_dir, "documents"), path, encoder, recipe.EOD_TOKEN_ID
    )
    return read_token_files(spark, path, as_bytes=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def mixture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report one row per document and epoch in the training mixture, with its hierarchy path and leaf budget."""
    mixture = recipe.build_training_mixture(read_table(spark, tables_dir, "documents"))
    return mixture.select(
        "doc_id",
        "epoch",
        recipe.domain().alias("domain"),
        "lang",
        "source",
        "n_tokens",
        "leaf_budget",
    )
