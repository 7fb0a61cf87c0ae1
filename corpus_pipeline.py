"""Convert raw documents to token IDs: filter by language, deduplicate, decontaminate and tokenize.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage handles nulls,
duplicate rows and empty tables as documented by its operator. All stages except the last only
filter rows and preserve the schema.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from annuary.llm.byte_bpe import encode_and_decode, load_ranks
from annuary.llm.corpus import read_table, sanitized_text
from annuary.llm.decontamination import drop_contaminated
from annuary.llm.exact_dedup import drop_exact_duplicates
from annuary.llm.language_id import fit_language_model, filter_by_language_score
from annuary.llm.simhash import drop_near_duplicates
from annuary.llm.tokenizing import get_tokenizer_path
from annuary.session import session_builder
from annuary.storage.scratch import ScratchSpace, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled rows and drop documents in no known language."""
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical after collapsing whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and whether they decode to its text."""
    tokenizer = load_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    return encode_and_decode(docs, tokenizer).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded_text") == sanitized_text()).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    session = session_builder("corpus-pipeline").getOrCreate()
    run(session, arguments.tables).write.parquet(arguments.output)
