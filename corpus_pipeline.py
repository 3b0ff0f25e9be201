"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of Parquet tables, and processes the
full output of the previous stage. Every stage except the last preserves its input columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from creditlake.functions.columns import column
from creditlake.llm import recipe
from creditlake.llm.pseudonyms import pseudonymise
from creditlake.llm.quality import filter_by_quality
from creditlake.llm.rows import pack_row, unpacked
from creditlake.llm.simhash import drop_near_duplicates
from creditlake.llm.tokenization import BytePairCodec
from creditlake.session import build_session
from creditlake.sources.lake import Lake
from creditlake.sources.tables import read_table
from creditlake.storage import Storage, new_shared_path, materialise_as_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality model on the labelled documents and drop documents that score below the threshold."""
    return filter_by_quality(
        docs, recipe.build_quality_model(docs, sf_dir), recipe.QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping one row with the lowest id per cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymise PII and recompute `n_chars` for the affected rows. Other rows are unchanged."""
    pseudonymised = pseudonymise(
        pack_row(docs, text=column("text")), recipe.get_pseudonym_secret(spark)
    )
    n_chars = when(col("n_pseudonyms") > 0, length("text")).otherwise(
        col("row.n_chars")
    )
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return unpacked(pseudonymised.withColumn("row", updated_row))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture. A document appears once for each epoch that samples it, if any."""
    packed_docs = pack_row(
        docs, **{name: column(name) for name in ("doc_id", "text", "lang", "source")}
    )
    return unpacked(recipe.build_training_mixture(packed_docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode back to its text. Null text yields no tokens."""
    return (
        BytePairCodec(spark, recipe.get_tokenizer_path())
        .round_trip(docs)
        .select(
            "doc_id",
            "lang",
            "source",
            "token_ids",
            size("token_ids").cast("long").alias("n_tokens"),
            (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
        )
    )


STAGES = [
    ("quality_filter", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("pii", hide_personal_data),
    ("mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written under `spark.checkpoint.dir` and read again.

    A result is removed as soon as the next is written, so the run never holds more than two of them.
    """
    checkpoint_dir = new_shared_path(spark)
    storage = Storage(spark, checkpoint_dir)
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(STAGES):
        docs = materialise_as_parquet(
            stage(spark, docs, sf_dir), f"{checkpoint_dir}/{index}"
        )
        if index:
            storage.remove(f"{checkpoint_dir}/{index - 1}")
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like `run`, but save each stage's output in `output_dir` under the stage name and return all outputs.

    An output is published only once complete. Rerunning with the same directory resumes from the first stage
    without an output; use a new directory if the documents or settings change.
    """
    lake = Lake(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    results, is_complete = {}, True
    for name, stage in STAGES:
        is_complete = is_complete and lake.exists(name)
        docs = results[name] = (
            lake.read(name)
            if is_complete
            else lake.write(name, stage(spark, docs, sf_dir))
        )
    return results


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mixture."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the stages' results; give it again to resume",
    )
    args = parser.parse_args(argv)
    for name, result in run_with_checkpoints(
        build_session(), args.tables, args.output
    ).items():
        print(f"{name}: {result.count()} rows")


if __name__ == "__main__":
    main()
