"""Lab event ingestion: each result is written exactly once, to either the accepted or the quarantine table."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.concurrency import run_concurrently
from wardlight.functions.nulls import all_not_null
from wardlight.operators.ids import (
    flag_bloom_matches,
    find_duplicate_ids,
    build_bloom_filter,
)
from wardlight.operators.joins import skew_safe_join, orphans, union_by_name
from wardlight.operators.lineage import cached
from wardlight.plans.entities import identified
from wardlight.session import temporary_settings
from wardlight.sources.batch_table import BatchTable, Part
from wardlight.sources.parquet import read_tables, stream_table
from wardlight.sources.schemas import LABS
from wardlight.streaming.job import StreamJob

ACCEPTED = "accepted"

# Let AQE coalesce cached plans. Otherwise even a tiny cached result needs one task per shuffle partition.
_COALESCE_CACHES = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def with_known_item_flag(labevents: DataFrame, items: DataFrame) -> DataFrame:
    """Add a `listed` column that is true if the row's `itemid` exists in `items` and null otherwise."""
    return skew_safe_join(
        labevents,
        items.select("itemid", F.lit(True).alias("listed")).distinct(),
        ["itemid"],
    )


def with_validation_outcome(labevents: DataFrame) -> DataFrame:
    """Set `outcome` to each row's first failed check, or 'accepted'. A null admission ID or value is valid.

    Expects rows from `with_known_item_flag`, with `unknown` set to true where `hadm_id` has no matching admission.
    """
    outcome = (
        F.when(~all_not_null("subject_id"), "missing_subject_id")
        .when(~all_not_null("charttime"), "missing_charttime")
        .when(~all_not_null("listed"), "orphan_lab_itemid")
        .when(all_not_null("hadm_id") & F.col("unknown"), "orphan_lab_hadm_id")
        .otherwise(ACCEPTED)
    )
    return labevents.select(*LABS.columns, outcome.alias("outcome"))


class LabIngest(StreamJob):
    """Deduplicates against the output tables, dropping arbitrarily late duplicates without streaming state.

    Table parts are named by their ID range, so a new batch is compared only with the parts that overlap
    its own range. The same check makes full or partial batch replays idempotent.
    """

    output_mode = "append"

    def __init__(
        self, admissions: DataFrame, items: DataFrame, folder: str | None = None
    ):
        super().__init__(admissions.sparkSession, folder)
        self._admissions, self._items = admissions, items
        self.accepted = self.table("accepted_results", LABS.ddl)
        self.quarantine = self.table(
            "quarantined_results", f"{LABS.ddl}, outcome string"
        )

    def changes(self, labevents: DataFrame) -> DataFrame:
        return identified(labevents)

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        with cached(with_known_item_flag(batch_df, self._items)) as labevents:
            min_id, max_id = labevents.agg(
                F.min("labevent_id"), F.max("labevent_id")
            ).first()
            if min_id is None:
                return
            with self._judge(labevents, self._stored_ids(min_id, max_id)) as validated:
                is_accepted = F.col("outcome") == ACCEPTED
                rows_by_table = {
                    self.accepted: validated.filter(is_accepted).drop("outcome"),
                    self.quarantine: validated.filter(~is_accepted),
                }
                run_concurrently(
                    self.spark,
                    lambda table: _append_and_compact(
                        table, rows_by_table[table], min_id, max_id
                    ),
                    rows_by_table,
                )

    @contextmanager
    def _judge(
        self, labevents: DataFrame, stored_ids: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield the new lab events, deduplicated and labeled with their validation outcome.

        Rows are wide, so IDs are compared first, and only rows that may be duplicates or may reference an
        unknown admission are shuffled. The comparison results and those rows stay cached until the context
        exits, so reading the output twice does not repeat any shuffle.
        """
        hadm_ids = (
            labevents.filter(all_not_null("hadm_id")).select("hadm_id").distinct()
        )
        duplicate_ids = find_duplicate_ids(
            labevents.select("labevent_id").union(stored_ids), "labevent_id"
        )
        with ExitStack() as stack:
            with temporary_settings(labevents.sparkSession, _COALESCE_CACHES):
                orphan_hadm_ids = stack.enter_context(
                    cached(orphans(hadm_ids, self._admissions, ["hadm_id"]))
                )
                orphan_bloom = stack.enter_context(
                    cached(build_bloom_filter(orphan_hadm_ids, "hadm_id"))
                )
                duplicate_bloom = stack.enter_context(
                    cached(build_bloom_filter(duplicate_ids, "labevent_id"))
                )
            flagged = flag_bloom_matches(
                labevents, "labevent_id", duplicate_bloom, "resent"
            )
            flagged = flag_bloom_matches(flagged, "hadm_id", orphan_bloom, "unlinked")
            is_candidate = F.col("resent") | F.col("unlinked")
            new_candidates = orphans(
                flagged.filter(is_candidate).distinct(), stored_ids, ["labevent_id"]
            )
            # Outpatient rows have a null hadm_id, so use labevent_id as their join key to avoid skew.
            keyed = new_candidates.withColumn(
                "key", F.coalesce("hadm_id", "labevent_id")
            )
            checked = skew_safe_join(
                keyed,
                orphan_hadm_ids.selectExpr("hadm_id AS key", "true AS unknown"),
                ["key"],
            )
            stack.enter_context(cached(checked)).count()
            yield with_validation_outcome(
                union_by_name([flagged.filter(~is_candidate), checked])
            )

    def _stored_ids(self, min_id: int, max_id: int) -> DataFrame:
        def overlaps_range(part: Part) -> bool:
            part_min_id, part_max_id = _parse_id_range(part)
            return part_min_id <= max_id and min_id <= part_max_id

        overlapping = union_by_name(
            table.read(list(filter(overlaps_range, table.parts)))
            for table in (self.accepted, self.quarantine)
        )
        return overlapping.select("labevent_id").filter(
            F.col("labevent_id").between(min_id, max_id)
        )

    def stored(self) -> DataFrame:
        """Return all accepted and quarantined rows with their outcome."""
        return (
            self.accepted.read()
            .withColumn("outcome", F.lit(ACCEPTED))
            .unionByName(self.quarantine.read())
        )

    def result(self) -> DataFrame:
        return (
            self.stored()
            .groupBy("outcome", "itemid")
            .agg(
                F.count("*").alias("results"),
                F.min("labevent_id").alias("min_labevent_id"),
                F.max("labevent_id").alias("max_labevent_id"),
            )
        )


def stream_lab_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the lab event stream and return stored row counts by outcome and lab item."""
    tables = read_tables(spark, data_dir)
    job = LabIngest(tables["admissions"], tables["d_labitems"], output_dir)
    return job.catch_up(stream_table(spark, data_dir, "labevents"))


def _parse_id_range(part: Part) -> list[int]:
    return [int(bound) for bound in part.batch.split("_")]


def _append_and_compact(
    table: BatchTable, df: DataFrame, min_id: int, max_id: int
) -> None:
    parts_to_compact = table.parts_to_fold()
    bounds = [
        min_id,
        max_id,
        *(bound for part in parts_to_compact for bound in _parse_id_range(part)),
    ]
    table.replace(
        f"{min(bounds)}_{max(bounds)}",
        df.unionByName(table.read(parts_to_compact)),
        len(table.parts) - len(parts_to_compact),
    )
