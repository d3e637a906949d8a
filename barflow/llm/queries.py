"""Queries that run the corpus operators with production settings over full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from barflow.llm import exact_dedup, packing
from barflow.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from barflow.llm.quality import QualityModel, fit_quality_model, score_quality
from barflow.llm.simhash import SimHash, find_near_duplicate_groups
from barflow.llm.token_counts import count_tokens
from barflow.llm.toxicity import fit_toxicity_model, score_toxicity
from barflow.llm.training import Fold
from barflow.llm.url_filters import ALLOW, BLOCK, Rule, apply_url_rules
from barflow.sources.datasets import dataset_path

QUALITY_TEST_FOLD = Fold(remainder=2, folds=4)
GOOD_FROM = 0.7
TOXICITY_TEST_FOLD = Fold(remainder=0, folds=5)
TOXIC_FROM = 0.5
SIMHASH = SimHash(shingle_words=3, radius=2, seed=42)
MIX = MixConfig(share=1.0, max_copies=3)
SOURCE_WEIGHTS = (1, 2, 3)
CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 4096
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality classifier on the documents in ``data_dir``, excluding test-fold labels."""
    labels = read_table(spark, data_dir, "labels").filter(~QUALITY_TEST_FOLD.holds())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out from training."""
    scored = score_quality(
        read_table(spark, sf_dir, "documents"), train_quality_model(spark, sf_dir)
    )
    return _select_predictions(scored, QUALITY_TEST_FOLD, GOOD_FROM)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~TOXICITY_TEST_FOLD.holds())
    )
    return _select_predictions(
        score_toxicity(docs, model), TOXICITY_TEST_FOLD, TOXIC_FROM
    )


def _select_predictions(
    scored: DataFrame, test_fold: Fold, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        test_fold.holds().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, along with its source's size and target."""
    docs = read_table(spark, sf_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"), SIMHASH)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the model's context window."""
    counts = count_tokens(read_table(spark, sf_dir, "documents"))
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path and matching allow or block rule. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(read_table(spark, sf_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, domain, prefix) AS (
    VALUES {", ".join(f"('{rule.verdict}', '{rule.host}', '{rule.path}')" for rule in URL_RULES)}
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, '{ALLOW}') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1"""


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return one row per piece, with a checksum in place of its token ids."""
    pieces = packing.tokenize_and_split(docs, SEQUENCE_TOKENS)
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` as in ``build_packing_manifest`` and return one row of token ids per sequence."""
    return packing.assemble_sequences(
        packing.pack_sequences(
            packing.tokenize_and_split(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS
        )
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    groups = exact_dedup.find_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""
