import random
from collections import Counter

import numpy as np

from tests.compare import assert_same_rows
from tests.llm.corpora import collect_checked, with_conflicting_columns, extract_words
from wardlight.llm import mixing
from wardlight.llm.queries import source_mixture, build_standard_curriculum
from wardlight.sources.literals import create_small_dataframe

PLAN = "source string, source_size long, target double, schedule array<double>"


def make_single_word_documents(spark, count: int, source_expr: str):
    return spark.range(count).selectExpr(
        f"{source_expr} AS source", "1L AS size", "xxhash64(id) AS draw"
    )


def reference_targets(sizes: dict) -> dict:
    """Compute the standard targets by capping sources and redistributing the excess until none exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                source
                for source in weights
                if weights[source] * budget_per_weight > 2 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2.0 * sizes[source]
            del weights[source]


def test_targets_for_many_sources_match_reference(spark, sliced):
    rng = random.Random(0)
    sizes = {
        source: int(rng.paretovariate(1)) - 1
        for source in [None, "\uffff", "😀", *map(str, range(200))]
    }
    plan_df = build_standard_curriculum(
        create_small_dataframe(spark, sizes.items(), "source string, size long")
    )
    assert_same_rows(
        plan_df.select("source", "target"), reference_targets(sizes).items()
    )


def test_sampled_source_sizes_are_within_half_a_document_of_targets(documents, rows):
    measured_df = mixing.measure_documents(
        with_conflicting_columns(documents, "size", "target", "positions", "draw")
    )
    positions_df = mixing.assign_positions(
        measured_df, build_standard_curriculum(measured_df)
    )
    actual = collect_checked(
        positions_df, "doc_id", "source", "size", "source_size", "target", "positions"
    )
    sizes = Counter()
    for row in rows:
        sizes[row[3]] += len(extract_words(row[1]))
    targets = reference_targets(sizes)
    expected = [
        (row[0], row[3], len(extract_words(row[1])), sizes[row[3]], targets[row[3]])
        for row in rows
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    for source, target in targets.items():
        source_docs = [
            (size, len(positions))
            for _, name, size, _, _, positions in actual
            if name == source and size
        ]
        assert (
            abs(sum(size * copies for size, copies in source_docs) - target)
            <= max(source_docs)[0] / 2
        )
        assert {copies for _, copies in source_docs} <= {
            int(target // sizes[source]),
            min(2, int(target // sizes[source]) + 1),
        }


def test_mixture_is_independent_of_partition_count_and_uses_no_python_udfs(
    spark, configure, odd_folder
):
    expected = source_mixture(spark, odd_folder).collect()
    configure("spark.sql.shuffle.partitions", 70)
    rerun_df = source_mixture(spark, odd_folder)
    assert rerun_df.collect() == expected
    assert not any(
        keyword in rerun_df._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_training_order_follows_schedules(spark):
    measured_df = make_single_word_documents(
        spark, 4000, "if(id % 2 = 0, 'early', 'late')"
    )
    plan_df = create_small_dataframe(
        spark,
        [("early", 2000, 3000.0, [4, 2, 0]), ("late", 2000, 3000.0, [0, 1, 2])],
        PLAN,
    )
    ordered_pdf = mixing.training_order(
        mixing.assign_positions(measured_df, plan_df)
    ).toPandas()
    progress = np.arange(1, 6001) / 6000
    assert np.abs(ordered_pdf.position - 6000 * progress).max() < 2
    assert (
        np.abs((ordered_pdf.source == "late").cumsum() - 3000 * progress**2).max() < 2
    )


def test_skips_sources_while_weight_is_zero_and_excludes_unplanned_sources(spark):
    measured_df = make_single_word_documents(spark, 300, "string(id % 3)")
    plan_df = create_small_dataframe(
        spark, [("0", 100, 90.0, [1, 0, 0, 1]), ("1", 100, 90.0, [1, 1, 1, 1])], PLAN
    )
    sources = "".join(
        row.source
        for row in mixing.training_order(
            mixing.assign_positions(measured_df, plan_df)
        ).collect()
    )
    assert Counter(sources) == {"0": 90, "1": 90} and sources[75:105] == "1" * 30


def test_excess_budget_sets_weighted_sources_to_their_caps(spark):
    rows = [("a", 10, 1.0), ("b", 30, 5.0), ("c", 9, None)]
    sources_df = create_small_dataframe(
        spark, rows, "source string, source_size long, weight double"
    )
    targets_df = mixing.set_targets(sources_df, budget=9, max_epochs=2).select(
        "source", "target"
    )
    assert_same_rows(targets_df, [("a", 20.0), ("b", 60.0), ("c", 0.0)])
