"""Diagnosis co-occurrence within admissions. Diagnoses are deduplicated per admission; no admission is truncated."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.clinical import diagnosis_label
from wardlight.functions.rounding import percent
from wardlight.operators.baskets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    encode_baskets,
)
from wardlight.operators.centrality import page_rank
from wardlight.operators.joins import skew_safe_join
from wardlight.plans.entities import filter_coded_diagnoses
from wardlight.sources.parquet import read_table


def find_diagnosis_pairs(diagnoses: DataFrame, min_admissions: int = 5) -> DataFrame:
    """Find diagnosis pairs that co-occur in at least `min_admissions` admissions and compute their lift."""
    baskets, vocabulary = encode_baskets(_to_basket_items(diagnoses), min_admissions)
    item_counts = (
        baskets.select(F.explode("items").alias("number")).groupBy("number").count()
    )
    item_lookup = vocabulary.join(item_counts, "number").select(
        "number", F.struct("item", "count")
    )
    pairs = find_frequent_pairs(baskets, min_admissions)
    for side in ("first", "second"):
        pairs = skew_safe_join(
            pairs, item_lookup.toDF(side, f"{side}_diagnosis"), [side]
        )
    a, b = (
        selector("first_diagnosis", "second_diagnosis")
        for selector in (F.least, F.greatest)
    )
    return pairs.select(
        a["item"].alias("diagnosis_a"),
        b["item"].alias("diagnosis_b"),
        F.col("baskets").alias("shared_admissions"),
        a["count"].alias("admissions_a"),
        b["count"].alias("admissions_b"),
        (
            F.col("baskets")
            * float(baskets.count())
            / (a["count"].cast("double") * b["count"])
        ).alias("lift"),
    )


def find_frequent_sets(
    diagnoses: DataFrame,
    max_size: int = 4,
    min_admissions: int = 5,
    support_denominator: int = 1000,
) -> DataFrame:
    """Find frequent itemsets of up to `max_size` diagnoses.

    An itemset must occur in at least `min_admissions` admissions and have support of at least 1 / `support_denominator`.
    """
    basket_items = _to_basket_items(diagnoses)
    admission_count = basket_items.select("basket").distinct().count()
    min_support_count = max(
        min_admissions, math.ceil(admission_count / support_denominator)
    )
    baskets, vocabulary = encode_baskets(basket_items, min_support_count)
    itemsets = find_frequent_itemsets(baskets, min_support_count, max_size)
    return (
        skew_safe_join(
            itemsets.withColumn("number", F.explode("items")), vocabulary, ["number"]
        )
        .groupBy("items", "baskets")
        .agg(F.array_join(F.sort_array(F.collect_list("item")), "|").alias("diagnoses"))
        .select(
            "diagnoses",
            F.size("items").alias("set_size"),
            F.col("baskets").alias("admissions"),
            percent("baskets", F.lit(admission_count)).alias("support_pct"),
        )
    )


def rank_by_centrality(diagnoses: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank on the diagnosis co-occurrence graph, with edges weighted by shared admission count."""
    baskets, vocabulary = encode_baskets(_to_basket_items(diagnoses))
    return (
        vocabulary.toDF("diagnosis", "node")
        .join(page_rank(baskets, damping), "node")
        .drop("node")
    )


def diagnosis_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnosis pairs that co-occur in admissions, with their lift."""
    return find_diagnosis_pairs(read_table(spark, data_dir, "diagnoses_icd"))


def frequent_diagnosis_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four diagnoses across admissions."""
    return find_frequent_sets(read_table(spark, data_dir, "diagnoses_icd"))


def diagnosis_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank diagnoses by their centrality in the co-occurrence graph."""
    return rank_by_centrality(read_table(spark, data_dir, "diagnoses_icd"))


def _to_basket_items(diagnoses: DataFrame) -> DataFrame:
    return filter_coded_diagnoses(diagnoses).select(
        F.col("hadm_id").alias("basket"), diagnosis_label().alias("item")
    )
