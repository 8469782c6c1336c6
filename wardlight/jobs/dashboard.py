"""Refresh the dashboard datasets from the published outputs."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.concurrency import run_concurrently
from wardlight.jobs.reporting import ROW_LEVEL_OUTPUTS, publish_data_folder
from wardlight.operators.joins import union_by_name
from wardlight.operators.summaries import explode_records
from wardlight.plans.dashboard import cards, charts
from wardlight.sources.csv_files import read_output, write_output
from wardlight.sources.folders import create_output_folder

# The schema of each published output. Importing fails if a file's header does not match.
OUTPUT_SCHEMAS = {
    "hospital_kpis": "metric string, value double, definition string",
    "admission_outcomes_summary": """
        admission_type string, admissions bigint, hospital_death_admissions bigint, long_los_admissions bigint,
        icu_admissions bigint, median_los_days double, average_los_days double, diagnosis_rows bigint,
        lab_events bigint, mortality_rate_pct double, long_los_rate_pct double, icu_admission_rate_pct double""",
    "diagnosis_profile": """
        icd_code string, icd_version int, long_title string, diagnosis_rows bigint, distinct_admissions bigint,
        distinct_patients bigint""",
    "lab_summary": """
        itemid bigint, label string, fluid string, category string, lab_event_count bigint, distinct_admissions bigint,
        distinct_patients bigint, abnormal_count bigint, missing_numeric_value_count bigint,
        first_charttime timestamp_ntz, last_charttime timestamp_ntz, abnormal_rate_pct double,
        missing_numeric_value_rate_pct double""",
    "icu_utilization_summary": """
        admission_type string, icu_stays bigint, distinct_admissions bigint, median_icu_los_days double,
        average_icu_los_days double, hospital_death_admissions bigint, icu_mortality_rate_pct double""",
    "data_quality_checks": "check_name string, table_name string, status string, issue_count bigint, details string",
    "admissions_summary": """
        subject_id bigint, hadm_id bigint, gender string, anchor_age int, admittime timestamp_ntz,
        dischtime timestamp_ntz, los_days double, long_los_flag int, mortality_flag int, icu_flag int,
        icu_stay_count bigint, total_icu_los_days double, diagnosis_count bigint, lab_event_count bigint,
        abnormal_lab_count bigint, missing_lab_value_count bigint, admission_type string, admission_location string,
        discharge_location string, insurance string, language string, marital_status string, race string,
        anchor_year int, anchor_year_group string, first_icu_intime timestamp_ntz, last_icu_outtime timestamp_ntz""",
    "icu_utilization": """
        subject_id bigint, hadm_id bigint, stay_id bigint, intime timestamp_ntz, outtime timestamp_ntz,
        icu_los_days double, admission_type string, hospital_expire_flag int""",
}

PAGE_CARDS = {
    "overview": "dash_overview_cards",
    "outcomes": "dash_outcome_cards",
    "icu": "dash_icu_cards",
    "labs": "dash_lab_cards",
    "quality": "dash_quality_cards",
}


def import_outputs(
    spark: SparkSession, public_dir: str, private_dir: str
) -> dict[str, DataFrame]:
    """Read the eight published outputs with their schemas, keyed by name."""
    return {
        name: read_output(
            spark,
            f"{private_dir if name in ROW_LEVEL_OUTPUTS else public_dir}/{name}",
            schema,
        )
        for name, schema in OUTPUT_SCHEMAS.items()
    }


def refresh_dashboard(
    spark: SparkSession, public_dir: str, private_dir: str, dashboard_dir: str
) -> DataFrame:
    """Overwrite the eleven dashboard datasets, and return every card as (page, card, value).

    The public reports serve as the pages' tables. The private tables supply only the three
    aggregates that no report contains: admissions by race and insurance, the LOS histogram and ICU days.
    """
    outputs = import_outputs(spark, public_dir, private_dir)
    kpis, diagnoses, labs = (
        outputs[name] for name in ("hospital_kpis", "diagnosis_profile", "lab_summary")
    )
    counts_by_type = outputs["admission_outcomes_summary"].selectExpr(
        "'admission_type' AS dimension", "admission_type AS value", "admissions"
    )
    counts_by_demographic = charts.count_admissions_by_dimension(
        outputs["admissions_summary"], ["race", "insurance"]
    )
    datasets = {
        "dash_overview_cards": cards.build_kpi_cards(kpis, cards.OVERVIEW_METRICS),
        "dash_admissions_by_dimension": counts_by_type.unionByName(
            counts_by_demographic
        ),
        "dash_outcome_cards": cards.build_kpi_cards(kpis, cards.OUTCOME_METRICS),
        "dash_los_histogram": charts.build_los_histogram(outputs["admissions_summary"]),
        "dash_icu_cards": cards.build_icu_cards(kpis, outputs["icu_utilization"]),
        "dash_top_diagnoses": charts.get_top_diagnoses(diagnoses),
        "dash_diagnosis_search": charts.search_diagnoses(diagnoses),
        "dash_lab_cards": cards.build_lab_cards(labs),
        "dash_top_labs_by_volume": charts.get_top_labs_by_volume(labs),
        "dash_top_labs_by_abnormal": charts.get_top_labs_by_abnormal_count(labs),
        "dash_quality_cards": cards.build_quality_cards(outputs["data_quality_checks"]),
    }
    run_concurrently(
        spark,
        lambda name: write_output(datasets[name], f"{dashboard_dir}/{name}"),
        datasets,
    )

    def read_page_cards(page: str, name: str) -> DataFrame:
        cards_df = read_output(spark, f"{dashboard_dir}/{name}", datasets[name].schema)
        card_records = (
            {"page": page, "card": card, "value": cards_df[card].cast("double")}
            for card in cards_df.columns
        )
        return cards_df.select(explode_records(card_records))

    return union_by_name(
        read_page_cards(page, name) for page, name in PAGE_CARDS.items()
    )


def refresh_dashboard_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the outputs of a folder of Parquet tables under `output_dir`, then refresh the dashboard from them."""
    output_dir = output_dir or create_output_folder(spark, "dashboard")
    publish_data_folder(spark, data_dir, output_dir)
    return refresh_dashboard(
        spark,
        f"{output_dir}/public",
        f"{output_dir}/private",
        f"{output_dir}/dashboard",
    )
