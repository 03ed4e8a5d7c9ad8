"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All but the last
preserve the document schema. Every stage returns an empty result for empty input and passes extra columns through.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.decontamination import drop_contaminated, scan_contamination
from skytally.llm.language import fit_language_model, filter_by_language_score
from skytally.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from skytally.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from skytally.llm.queries import PACKING_END_ID, PACKING_TOKENIZER, SEQUENCE_TOKENS
from skytally.llm.repeats import find_repeated_spans, remove_repeated_spans
from skytally.llm.tables import read_corpus_table, checkpoint_and_clean_shuffles
from skytally.llm.tokens import broadcast_tokenizer
from skytally.sources.tables import IterationCheckpoint


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the document labels and drop texts that clearly match none of its languages.

    Texts with no letters, including null and empty ones, are dropped. A null label only excludes a row from training.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, and deduplicate identical rows.

    Texts with no words and rows with a null ID are not assigned to a group.
    """
    return drop_near_duplicates(docs, near_duplicate_groups(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of any repeated 200-byte span, and drop documents with no text left.

    ``n_chars`` is updated to match the new text. Null, empty and short texts are unchanged.
    """
    return remove_repeated_spans(find_repeated_spans(docs))


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table.

    All other rows are unchanged, including null texts and duplicates.
    """
    return drop_contaminated(
        scan_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each piece with its token IDs, their checksum and its sequence position.

    Every row is packed, including duplicates. A null or empty text yields only the end token ID.
    """
    pieces = split_into_pieces(
        docs,
        broadcast_tokenizer(spark, PACKING_TOKENIZER),
        PACKING_END_ID,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        checkpoint_and_clean_shuffles(pieces), SEQUENCE_TOKENS
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_language),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_overlap),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each intermediate result is checkpointed to shared storage as Parquet and deleted once the next is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with IterationCheckpoint() as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint.store(stage(spark, docs, sf_dir))
        return checkpoint_and_clean_shuffles(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write the assembled sequences. Cluster settings come from ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the Parquet table of sequences")
    args = parser.parse_args()
    with SparkSession.builder.appName("corpus pipeline").getOrCreate() as spark:
        assemble_sequences(run(spark, args.input)).write.parquet(args.output)


if __name__ == "__main__":
    main()
