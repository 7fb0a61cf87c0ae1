"""Ingest responses saved as files by an external tool, one document per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, regexp_extract, sha2

from annuary.functions.documents import is_valid, parse_document
from annuary.model import LONG, STRING, build_schema
from annuary.session import settings
from annuary.storage.table import KeyedTable

DOCUMENTS_SCHEMA = build_schema(payload_id=LONG, body=STRING)


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per file named ``<payload_id>.json``, preserving its content byte for byte.

    Error pages and truncated documents are kept. Files with other names are skipped.
    """
    payload_id = regexp_extract("path", r"/(-?\d+)\.json\z", 1).try_cast("long")
    return (
        spark.read.load(input_dir, format="binaryFile")
        .select(
            payload_id.alias("payload_id"), col("content").cast("string").alias("body")
        )
        .dropna(subset=["payload_id"])
    )


def ingest_documents(input_dir: str, table: KeyedTable) -> None:
    """Upsert the directory's documents into a ``DOCUMENTS_SCHEMA`` table by ``payload_id``."""
    spark = table.folder.spark
    # The default open cost of 4 MB per file would produce one Parquet file per 32 documents.
    with settings(spark, {"spark.sql.files.openCostInBytes": "64k"}):
        table.upsert(read_documents(spark, input_dir))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return each document's size in bytes, SHA-256 and whether the entire body is valid JSON."""
    return documents.select(
        "payload_id",
        octet_length("body").cast("long").alias("n_bytes"),
        sha2("body", 256).alias("body_sha256"),
        is_valid(parse_document(col("body"))).alias("is_json"),
    )
