"""Topic model of diagnosis codes that discovers phenotypes and infers each admission's phenotype mixture.

There is no crosswalk between ICD versions, and each admission is coded in only one. However, patients
and their conditions span the version change. Topics are therefore fitted on full patient histories,
with each topic having its own codes in each version, and then applied to individual admissions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.clinical import normalize_icd_code
from wardlight.functions.nulls import all_not_null
from wardlight.operators.topics import (
    Corpus,
    fit_topics,
    infer_topic_mixtures,
    vocabulary_id,
)
from wardlight.sources.parquet import read_tables

ICD_VERSIONS = (9, 10)


def find_phenotypes(
    diagnoses: DataFrame, titles: DataFrame, patterns: int = 24, tolerance: float = 0.01
) -> DataFrame:
    """Return the dominant `phenotype`, its description and all `share_<n>` for each admission with diagnoses.

    Codes are first normalized for dots, padding and case, and are used even if missing from the ICD
    dictionary. Fitting stops when an iteration improves the log-likelihood per code by at most `tolerance`.
    An admission with only null codes has no dominant phenotype.
    """
    diagnosis_terms, titles = map(_with_vocabulary_term, (diagnoses, titles))

    def build_documents(key: Column) -> DataFrame:
        grouped = diagnosis_terms.filter(key.isNotNull()).groupBy(key.alias("key"))
        return grouped.agg(F.sort_array(F.collect_set("word")).alias("words"))

    # Rows without a patient ID fall back to one history per admission.
    history_key = F.coalesce("subject_id", F.bitwise_not("hadm_id"))
    model = fit_topics(Corpus(build_documents(history_key)), patterns, tolerance)
    admissions = build_documents(F.col("hadm_id"))
    mixtures = admissions.select("key").join(
        infer_topic_mixtures(Corpus(admissions), model), "key", "left"
    )

    max_share = F.array_max("mix")
    dominant_topic = F.when(
        max_share > F.array_min("mix"), F.array_position("mix", max_share) - 1
    ).cast("int")
    return mixtures.select(
        F.col("key").alias("hadm_id"),
        dominant_topic.alias("phenotype"),
        F.get(
            F.lit(_describe_phenotypes(model, patterns, diagnosis_terms, titles)),
            dominant_topic,
        ).alias("leading_diagnoses"),
        *(
            F.coalesce(F.col("mix")[topic], F.lit(1 / patterns)).alias(f"share_{topic}")
            for topic in range(patterns)
        ),
    )


def diagnosis_phenotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover phenotypes across ICD-9 and ICD-10 codes and return each admission's phenotype mixture."""
    tables = read_tables(spark, data_dir)
    return find_phenotypes(tables["diagnoses_icd"], tables["d_icd_diagnoses"])


def _with_vocabulary_term(rows: DataFrame) -> DataFrame:
    """Normalize codes and add a `word` term ID, with one vocabulary per ICD version (0 for null or unknown versions)."""
    vocabulary = F.zeroifnull(
        F.array_position(F.lit(list(ICD_VERSIONS)), F.col("icd_version"))
    )
    term_id = F.when(
        all_not_null("icd_code"),
        F.shiftleft(F.xxhash64("icd_code", "icd_version"), 2) + vocabulary,
    )
    return rows.withColumn("icd_code", normalize_icd_code()).withColumn("word", term_id)


def _describe_phenotypes(
    model: DataFrame, patterns: int, diagnosis_terms: DataFrame, titles: DataFrame
) -> list[str]:
    """Label each phenotype with its top diagnosis per ICD version, favouring codes likely in it and rare in others."""
    top_term_exprs = (
        F.expr(f"max_by(word, (pow(weights[{topic}], 2) / overall, word))")
        for topic in range(patterns)
    )
    top_terms = sorted(
        model.withColumn(
            "overall",
            F.expr("aggregate(weights, 0D, (total, weight) -> total + weight)"),
        )
        .filter(vocabulary_id("word") > 0)
        .groupBy(vocabulary_id("word"))
        .agg(F.array(*top_term_exprs))
        .collect()
    )
    is_top_term = F.col("word").isin([term for _, terms in top_terms for term in terms])
    codes = (
        diagnosis_terms.filter(is_top_term)
        .select("word", "icd_version", "icd_code")
        .distinct()
    )
    titled_codes = codes.join(
        titles.filter(is_top_term)
        .groupBy("word")
        .agg(F.min("long_title").alias("title")),
        "word",
        "left",
    )
    labels = dict(
        titled_codes.selectExpr(
            "word", "concat_ws(' ', concat(icd_version, ':', icd_code), title)"
        ).collect()
    )
    return [
        " | ".join(labels[terms[topic]] for _, terms in top_terms)
        for topic in range(patterns)
    ]
