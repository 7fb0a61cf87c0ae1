"""Queries that run each operator on a folder's ``documents`` table, returning a row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from annuary.llm.byte_bpe import encode_and_decode, load_ranks
from annuary.llm.context_tree import score_by_context_tree
from annuary.llm.corpus import document_key, in_fold, read_table, sanitized_text
from annuary.llm.decontamination import find_contamination
from annuary.llm.exact_dedup import find_exact_duplicates
from annuary.llm.language_id import fit_language_model, identify_languages
from annuary.llm.licenses import scan_licenses
from annuary.llm.secret_scan import RANDOM_KIND, RULES, scan_secrets
from annuary.llm.sharding import assign_shards
from annuary.llm.simhash import find_near_duplicates
from annuary.llm.token_records import (
    read_record_index,
    read_token_records,
    write_token_records,
)
from annuary.llm.tokenizing import get_tokenizer_path
from annuary.llm.unigram import score_by_unigram_model
from annuary.session import run_concurrently
from annuary.storage.scratch import materialize_lookup, create_scratch_folder


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text with a context tree (``score``) and a unigram model (``base_score``).

    Both models train on the same lowercased words, with a fifth of the documents held out.
    """
    docs = _read_documents(spark, folder)
    held_out = in_fold(1, 5)
    models = {
        "words": lambda: score_by_unigram_model(docs, ~held_out),
        "tree": lambda: score_by_context_tree(docs, ~held_out, as_words=True),
    }
    scores = run_concurrently(spark, lambda name: models[name](), models)
    return (
        scores["tree"]
        .join(scores["words"].dropDuplicates(["doc_key"]), "doc_key")
        .select(
            "doc_id",
            held_out.alias("held_out"),
            *(
                "n_tokens",
                "n_known",
                "train_tokens",
                "base_score",
                "score",
                "n_bytes",
                "bits_per_byte",
            ),
        )
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Identify which document to keep among exact duplicates, after normalizing whitespace."""
    return find_exact_duplicates(_read_documents(spark, folder))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return secret counts by kind, and their spans formatted as ``kind:start:end``.

    Spans cover the full match, so an assignment's span starts at its keyword. ``base_sha256`` is a
    digest of the spans from the regex rules only, excluding those from the randomness tests.
    """
    kinds = lit([*(rule.kind for rule in RULES), RANDOM_KIND])

    def count_secrets(kind: str) -> Column:
        findings = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return size(findings).cast("long").alias(f"n_{kind}")

    def to_match_span(secret: Column) -> Column:
        return struct(
            secret["match_start"].alias("start"),
            array_position(kinds, secret["kind"]).alias("order"),
            secret["kind"].alias("kind"),
            secret["end"].alias("end"),
        )

    matches = sort_array(transform("secrets", to_match_span))
    rule_matches = F.filter(matches, lambda match: match["kind"] != RANDOM_KIND)
    return scan_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in RULES),
        sha2(_format_spans(rule_matches, "kind"), 256).alias("base_sha256"),
        _format_spans(matches, "kind").alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each text's language with a network trained with a quarter of the data held out."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(2, 4)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each text, and their spans formatted as ``label:start:end``.

    The ``base`` columns and word positions cover exact matches only. ``score`` is the similarity
    of the best match, or 0 if there is none.
    """

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    notices = col("notices")
    exact_matches = F.filter(notices, lambda notice: notice["exact"])
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        size(exact_matches).cast("long").alias("n_base"),
        array_min(exact_matches["word"]).alias("first_word"),
        array_max(exact_matches["word"]).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(notices["similarity"]), lit(0.0)).alias("score"),
        _format_spans(notices, "label").alias("spans"),
    )


def token_record_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids as binary records, then read them back and summarize each document."""
    output_path = create_scratch_folder(spark, "tokens").path
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    write_token_records(
        _read_documents(spark, folder), tokenizer_path, output_path, end_id=1
    )
    records = read_token_records(
        read_record_index(spark, output_path), output_path, packed=True
    )
    return records.select(
        "doc_id",
        "start",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's SimHash over 3-word shingles and its cluster at Hamming radius 2."""
    return find_near_duplicates(
        _read_documents(spark, folder), shingle_words=3, radius=2
    ).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        "component_size",
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards whose row counts differ by at most one.

    ``law`` identifies that balance guarantee. ``grown_shard`` is null because overflow depends on
    the other rows, so the assignment after adding a 41st shard cannot be guaranteed. ``size`` is
    the text's byte length plus 16 bytes of record framing.
    """
    text = sanitized_text().cast("binary")
    doc_stats = _read_documents(spark, folder).select(
        "doc_id",
        (octet_length(text).cast("long") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(doc_stats, shards=40).select(
        *doc_stats.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag texts that overlap the ``benchmark`` table, with the item count and closest match."""
    docs = _read_documents(spark, folder)
    matches = find_contamination(docs, read_table(spark, folder, "benchmark"))
    closest = F.min(struct("edits", "item_id", "start", "end"))
    summary = matches.groupBy("doc_key").agg(
        count("*").alias("items"), closest.alias("closest")
    )
    keys = docs.select("doc_id", document_key().alias("doc_key"))
    return keys.join(materialize_lookup(summary), "doc_key", "left").select(
        "doc_id",
        col("items").isNotNull().alias("contaminated"),
        coalesce("items", lit(0)).alias("n_items"),
        "closest.*",
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each text, returning digests of the token ids and the decoded bytes."""
    tokenizer = load_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    return encode_and_decode(_read_documents(spark, folder), tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _format_spans(spans: Column, label_field: str) -> Column:
    def format_span(span: Column) -> Column:
        return concat_ws(":", span[label_field], span["start"], span["end"])

    return array_join(array_distinct(transform(spans, format_span)), ",")
