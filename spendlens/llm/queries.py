"""Operators configured with production settings, exposed as functions of ``(spark, data_dir)``.

Every query processes its full table. ``data_dir`` contains these tables as ``NAME.parquet``:

- ``documents``: ``doc_id``, ``text``, ``lang`` and ``source``;
- ``labels``: ``doc_id``, with ``quality`` and ``toxic`` as 0 or 1, for a subset of documents;
- ``embeddings``: ``vec_id`` and ``embedding``;
- ``pages``: ``page_id``, ``url`` and ``html``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from spendlens.llm.bpe import encode_documents
from spendlens.llm.captures import list_pages
from spendlens.llm.grid_join import find_near_duplicate_vectors
from spendlens.llm.language import fit_languages, read_pieces
from spendlens.llm.licenses import scan_licenses
from spendlens.llm.minhash import near_duplicates
from spendlens.llm.packing import chunk_documents, pack_pieces
from spendlens.llm.quality_rules import apply_quality_rules
from spendlens.llm.resampling import ImportanceModel, fit_importance, good_examples
from spendlens.llm.tokens import vocabulary_path
from spendlens.llm.toxicity import ToxicityModel, fit_toxicity
from spendlens.llm.warc_files import read_archives, write_archives
from spendlens.sources.inputs import input_path
from spendlens.storage.scratch import BYTES_PER_TASK, estimate_size_bytes, scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
PIECES_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning small inputs across all cores as per-row work is expensive."""
    df = spark.read.parquet(input_path(data_dir, table_name))
    num_cores = spark.sparkContext.defaultParallelism
    if estimate_size_bytes(df) < BYTES_PER_TASK and len(df.inputFiles()) < num_cores:
        return df.repartition(num_cores)
    return df


def is_held_out() -> Column:
    """Flag a deterministic third of the documents as the holdout set for classifier evaluation."""
    return expr("crc32(string(doc_id)) % 3 <=> 1").alias("held_out")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels = spark.read.parquet(input_path(data_dir, "labels")).filter(~is_held_out())
    return fit_toxicity(spark.read.parquet(input_path(data_dir, "documents")), labels)


def train_quality_model(
    spark: SparkSession, data_dir: str, raw_df: DataFrame
) -> ImportanceModel:
    """Fit an importance model for ``raw_df``, targeting documents labelled as high quality."""
    docs, labels = (
        spark.read.parquet(input_path(data_dir, n)) for n in ("documents", "labels")
    )
    return fit_importance(good_examples(docs, labels), raw_df)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign chunks to 2,048-token sequences, replacing their token ids with a checksum."""
    chunks = chunk_documents(docs, vocabulary_path(TOKENIZER_FILE))
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document chunk with its training sequence and its offset in that sequence."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its prediction at a threshold of 0.7."""
    scores = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scores.select("doc_id", is_held_out(), *scores.columns[1:])


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95 and its group's first vector."""
    return find_near_duplicate_vectors(
        spark.read.parquet(input_path(data_dir, "embeddings")), 0.95
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in a new scratch directory and list the pages read back."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return list_pages(read_archives(spark, archive_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether they are typical for its language and source."""
    results = apply_quality_rules(read_table(spark, data_dir, "documents"))
    detail_cols = ["failed_rules", "n_capitals", "n_lines"]
    return results.select(*results.drop(*detail_cols).columns, *detail_cols)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    train_df = spark.read.parquet(input_path(data_dir, "documents")).filter(
        ~is_held_out()
    )
    model = fit_languages(train_df, read_pieces(vocabulary_path(PIECES_FILE)))
    predictions = model.predict(read_table(spark, data_dir, "documents"))
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(
        docs, vocabulary_path(TOKENIZER_FILE), decode=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
        "reused_bytes",
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight under the quality model and its selection flag."""
    docs = read_table(spark, data_dir, "documents")
    return train_quality_model(spark, data_dir, docs).resample(docs)


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 0.85 similarity on five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), 0.85)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document declares, with the matching passage."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
