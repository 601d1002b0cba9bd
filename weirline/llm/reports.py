"""Per-row summary reports that run each operator with its production settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from weirline.llm.bpe import encode_texts
from weirline.llm.corpus import in_fold
from weirline.llm.fitting import clean_labels
from weirline.llm.infilling import fill_in_middle, restore
from weirline.llm.jaccard import similarity_groups
from weirline.llm.language_model import train_language_model
from weirline.llm.minhash import MinHash
from weirline.llm.minhash_groups import minhash_groups
from weirline.llm.packing import split_documents, place_pieces
from weirline.llm.quality_classifier import fit_positive_unlabelled
from weirline.llm.quality_rules import QualityRules, fit_quality_model
from weirline.llm.token_store import read_token_store, write_token_store
from weirline.llm.tokenizing import resolve_vocabulary_path
from weirline.llm.toxicity import fit_severity_model
from weirline.llm.warc import read_archive, write_archive
from weirline.sources.catalog import load_table
from weirline.sources.scratch import materialise, allocate_scratch_folder

STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Folds held out from training the quality classifier and the language model.
CLASSIFIER_TEST_FOLD, LANGUAGE_TEST_FOLD = 0, 1


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 5-word shingles and a Jaccard threshold of 0.8."""
    return similarity_groups(load_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    docs = load_table(spark, data_dir, "documents")
    rules = QualityRules(fit_quality_model(docs, load_table(spark, data_dir, "labels")))
    return docs.select("doc_id", rules.verdict(col("text")).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def stored_token_checksums(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Write all documents to a token store, and read back each one's offset, length and checksum."""
    store_dir = allocate_scratch_folder(spark, "tokens")
    tokenizer_path = resolve_vocabulary_path(STORE_TOKENIZER, tokenizers)
    write_token_store(
        load_table(spark, data_dir, "documents"),
        store_dir,
        tokenizer_path,
        STORE_END_ID,
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def split_with_checksums(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Split documents into chunks for sequence packing, and add a checksum of each chunk's token ids."""
    chunks = split_documents(
        docs, resolve_vocabulary_path(PACKING_TOKENIZER, tokenizers), PACKING_END_ID
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed 2048-token training sequences."""
    return place_pieces(
        split_with_checksums(load_table(spark, data_dir, "documents"), tokenizers).drop(
            "ids"
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 80% of the documents."""
    docs = load_table(spark, data_dir, "documents")
    held_out = in_fold(LANGUAGE_TEST_FOLD)
    model = train_language_model(docs.where(~held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, and read back each one's record type, payload size and digest."""
    archive_dir = allocate_scratch_folder(spark, "warc")
    write_archive(load_table(spark, data_dir, "pages"), archive_dir)
    records = materialise(read_archive(spark, archive_dir).drop("payload", "url"))
    responses = records.where("record_type = 'response'").selectExpr(
        "record_id AS refers_to", "page_id AS original"
    )
    revisits = records.where("record_type = 'revisit'").join(
        responses, "refers_to", "left"
    )
    pages = records.where("record_type = 'response'").unionByName(
        revisits, allowMissingColumns=True
    )
    return pages.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original AS refers_to",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's quality score from 0 to 1, learned from the positive labels of an 80% training split."""
    docs = load_table(spark, data_dir, "documents")
    held_out = in_fold(CLASSIFIER_TEST_FOLD)
    trusted = clean_labels(
        load_table(spark, data_dir, "labels").where(~held_out), "quality"
    ).where("label = 1")
    model = fit_positive_unlabelled(docs.where(~held_out), trusted)
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        model.probability(col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, and digests of its token ids and decoded text."""
    docs = load_table(spark, data_dir, "documents")
    return encode_texts(
        docs, resolve_vocabulary_path(BPE_RANKS_FILE, tokenizers), decode_again=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, from 0 (clean) to 3, and whether it is classified as toxic."""
    docs = load_table(spark, data_dir, "documents")
    model = fit_severity_model(docs, load_table(spark, data_dir, "labels"))
    return docs.select("doc_id", model.severity(col("text")).alias("severity")).select(
        "doc_id", "severity.*"
    )


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and split points, with digests of the output and restored text."""
    fim_docs = fill_in_middle(load_table(spark, data_dir, "documents"))
    restored = restore(col("text"), col("form"))
    digests = {
        "output_sha256": sha2("text", 256),
        "restored_sha256": sha2(restored, 256),
    }
    return fim_docs.withColumns(digests).drop("text")


def minhash_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group by b-bit MinHash on 4-word shingles, verified at 0.8 similarity."""
    return minhash_groups(load_table(spark, data_dir, "documents"), MinHash(width=4))
