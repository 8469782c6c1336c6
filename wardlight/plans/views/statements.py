"""Spark SQL templates for the nine analytics views. Placeholders in braces name a base table or upstream view.

Unlike the batch reports, the views follow SQL conventions: null keys never match, ties round
away from zero, and a long stay requires seven full days. `reconcile_summary_with_view` lists the
admissions on which the two differ.

Child tables are pre-aggregated by key before joining to admissions, and duplicate admissions multiply those
totals. Joins use null-safe equality (`<=>`) with null keys filtered from one side. This is equivalent to `=`
and lets Spark split a skewed key (see `wardlight.operators.joins.skew_safe_join`).
"""

from wardlight.functions.clinical import LONG_STAY_DAYS
from wardlight.functions.rounding import round_decimal_sql
from wardlight.functions.times import SECONDS_PER_DAY

_ABNORMAL_COUNT_SQL = "count_if(lower(flag) = 'abnormal')"
_MISSING_VALUE_COUNT_SQL = "count_if(nanvl(valuenum, NULL) IS NULL)"
_LOS_SECONDS_SQL = "CAST(dischtime - admittime AS DECIMAL(20, 6))"
_LOS_DAYS_SQL = (
    f"CAST(round({_LOS_SECONDS_SQL} / {SECONDS_PER_DAY}, 2) AS DOUBLE) AS los_days"
)
_LONG_LOS_FLAG_SQL = f"if({_LOS_SECONDS_SQL} >= {LONG_STAY_DAYS * SECONDS_PER_DAY}, 1, 0) AS long_los_flag"
_MORTALITY_FLAG_SQL = "coalesce(hospital_expire_flag, 0) AS mortality_flag"

_ICU_TIME_AGGREGATES = {
    "first_icu_intime": "min(intime)",
    "last_icu_outtime": "max(outtime)",
}
_CHUNK_SIZE = 256

# Aggregate expressions for each child table, computed per admission ID.
_CHILD_AGGREGATES = {
    "icustays": {"stays": "count(DISTINCT stay_id)", "days": "sum(nanvl(los, NULL))"},
    "diagnoses_icd": {"coded": "count(icd_code)"},
    "labevents": {
        "identified": "count(itemid)",
        "abnormal": _ABNORMAL_COUNT_SQL,
        "no_value": _MISSING_VALUE_COUNT_SQL,
    },
}


def _select_list_sql(columns: dict[str, str]) -> str:
    return ", ".join(f"{expr} AS {name}" for name, expr in columns.items())


def _per_admission_sql(measures: dict[str, str], child: str, **time_aggs: str) -> str:
    """Build SQL for `time_aggs` and `measures` (over `copies` and child totals) per patient and admission ID."""
    return f"""
        SELECT subject_id, hadm_id, {_select_list_sql(measures | {name: name for name in time_aggs})}
        FROM (SELECT subject_id, hadm_id, count(*) AS copies FROM {{admissions}} GROUP BY subject_id, hadm_id)
        LEFT JOIN (
            SELECT hadm_id AS child_hadm_id, {_select_list_sql(_CHILD_AGGREGATES[child] | time_aggs)}
            FROM {{{child}}} WHERE hadm_id IS NOT NULL GROUP BY hadm_id
        ) ON hadm_id <=> child_hadm_id
    """


def _icu_measures(multiplier: str) -> dict[str, str]:
    return {
        "icu_flag": "if(stays > 0, 1, 0)",
        "icu_stay_count": "coalesce(stays, 0)",
        "total_icu_los_days": f"if(days IS NULL, 0D, {round_decimal_sql(f'{multiplier} * days')})",
    }


def _diagnosis_measures(multiplier: str) -> dict[str, str]:
    return {"diagnosis_count": f"{multiplier} * coalesce(coded, 0)"}


def _lab_measures(multiplier: str, missing_without_labs: int) -> dict[str, str]:
    return {
        "lab_event_count": f"{multiplier} * coalesce(identified, 0)",
        "abnormal_lab_count": f"{multiplier} * coalesce(abnormal, 0)",
        "missing_numeric_lab_value_count": f"{multiplier} * coalesce(no_value, {missing_without_labs})",
    }


def _lab_summary_sql(missing_without_labs: int) -> str:
    time_aggs = {
        "first_lab_charttime": "min(charttime)",
        "last_lab_charttime": "max(charttime)",
    }
    return _per_admission_sql(
        _lab_measures("copies", missing_without_labs), "labevents", **time_aggs
    )


def _admissions_summary_sql(missing_without_labs: int) -> str:
    """Build SQL equivalent to left joining admissions to `patients` and the five admission-level views.

    Joining the views directly would fan out n rows with the same ID to n * n * n rows in a single task. Instead,
    one pass counts each ID's rows by length of stay, mortality flag and patient, which determines the views'
    contents. These groups are combined with their counts and expanded to rows last, in chunks spread across tasks.
    """
    agg_names = [name for aggs in _CHILD_AGGREGATES.values() for name in aggs]
    child_union_sql = " UNION ALL ".join(
        f"SELECT hadm_id, NULL, NULL, {_select_list_sql(dict.fromkeys(agg_names, 'NULL') | aggs)} "
        f"FROM {{{child}}} WHERE hadm_id IS NOT NULL GROUP BY hadm_id"
        for child, aggs in _CHILD_AGGREGATES.items()
    )
    measures = (
        _icu_measures("icu.n")
        | _diagnosis_measures("coding.n")
        | _lab_measures("labs.n", missing_without_labs)
    )
    return f"""
        WITH tallies AS (
            SELECT hadm_id, grouping(los_days) + grouping(subject_id) * 2 AS kind,
                   los_days, long_los_flag, mortality_flag, count(*) AS n
            FROM (SELECT *, {_LOS_DAYS_SQL}, {_LONG_LOS_FLAG_SQL}, {_MORTALITY_FLAG_SQL} FROM {{admissions}} WHERE hadm_id IS NOT NULL)
            GROUP BY hadm_id, GROUPING SETS ((subject_id), (los_days, long_los_flag), (mortality_flag))
        ),
        measured AS (
            SELECT hadm_id AS measured_id, {_select_list_sql({name: f"max({name})" for name in agg_names})},
                   collect_list(if(kind = 1, choice, NULL)) AS entries,
                   collect_list(if(kind = 2, choice, NULL)) AS lengths,
                   collect_list(if(kind = 3, choice, NULL)) AS deaths
            FROM (
                SELECT hadm_id, kind,
                       struct(los_days, long_los_flag, mortality_flag, n, count(*) AS patients) AS choice,
                       {_select_list_sql(dict.fromkeys(agg_names, "NULL"))}
                FROM tallies GROUP BY hadm_id, kind, los_days, long_los_flag, mortality_flag, n
                UNION ALL {child_union_sql}
            )
            GROUP BY hadm_id
        ),
        people AS (
            SELECT subject_id AS person_id, gender, anchor_age, count(*) AS alike
            FROM {{patients}} WHERE subject_id IS NOT NULL GROUP BY ALL
        ),
        counted AS (
            SELECT subject_id, hadm_id, gender, anchor_age, admittime, dischtime,
                   stay.los_days, stay.long_los_flag, death.mortality_flag,
                   {_select_list_sql({name: f"if(hadm_id IS NULL, NULL, {expr})" for name, expr in measures.items()})},
                   admission_type, admission_location, discharge_location, insurance, language, marital_status, race,
                   nvl(alike, 1) * nvl(stay.n * death.n * icu.patients * coding.patients * labs.patients, 1) AS copies
            FROM {{admissions}}
            LEFT JOIN people ON subject_id <=> person_id
            LEFT JOIN measured ON hadm_id <=> measured_id
            LATERAL VIEW OUTER explode(lengths) AS stay
            LATERAL VIEW OUTER explode(deaths) AS death
            LATERAL VIEW OUTER explode(entries) AS icu
            LATERAL VIEW OUTER explode(entries) AS coding
            LATERAL VIEW OUTER explode(entries) AS labs
        ),
        chunks AS (
            SELECT /*+ REBALANCE(hadm_id, admittime, los_days, chunk) */ * EXCEPT (block)
            FROM counted
            LATERAL VIEW explode(sequence(1, copies, {_CHUNK_SIZE**3})) AS block
            LATERAL VIEW explode(sequence(block, least(block + {_CHUNK_SIZE**3 - 1}, copies), {_CHUNK_SIZE})) AS chunk
        )
        SELECT * EXCEPT (copies, chunk, copy)
        FROM chunks LATERAL VIEW explode(sequence(chunk, least(chunk + {_CHUNK_SIZE - 1}, copies))) AS copy
    """


def _totals_with_distinct_counts_sql(table: str, keys: str, **totals: str) -> str:
    """Build SQL for `totals` and two distinct counts per key. Three narrow aggregations cost less than one wide one."""
    branches = [
        totals,
        {"distinct_admissions": "count(DISTINCT hadm_id)"},
        {"distinct_patients": "count(DISTINCT subject_id)"},
    ]
    agg_names = [name for branch in branches for name in branch]

    def build_group_by_sql(measures: dict[str, str], source: str) -> str:
        columns = ", ".join(f"{measures.get(name, 0)} AS {name}" for name in agg_names)
        return f"SELECT {keys}, {columns} FROM {source} GROUP BY {keys}"

    union_sql = " UNION ALL ".join(
        build_group_by_sql(branch, f"{{{table}}}") for branch in branches
    )
    return build_group_by_sql(
        {name: f"sum({name})" for name in agg_names}, f"({union_sql})"
    )


def _duplicate_key_count_sql(table: str, key: str) -> str:
    return f"SELECT count_if(copies > 1) AS issues FROM (SELECT count(*) AS copies FROM {{{table}}} GROUP BY {key})"


def _orphan_count_sql(child: str, parent: str, key: str, tested: str = "true") -> str:
    """Build orphan-count SQL with a left join: Spark would push an anti join below the count and shuffle every row."""
    return f"""
        SELECT coalesce(sum(child_rows) FILTER (WHERE found IS NULL), 0) AS issues
        FROM (SELECT {key}, count(*) AS child_rows FROM {{{child}}} WHERE {tested} GROUP BY {key})
        LEFT JOIN (SELECT DISTINCT {key}, true AS found FROM {{{parent}}}) USING ({key})
    """


# Checks in the data quality view: (check name, table name, published details, issue count query).
VIEW_CHECKS = (
    (
        "duplicate_subject_id",
        "patients",
        "Duplicate patient IDs",
        _duplicate_key_count_sql("patients", "subject_id"),
    ),
    (
        "duplicate_hadm_id",
        "admissions",
        "Duplicate admission IDs",
        _duplicate_key_count_sql("admissions", "hadm_id"),
    ),
    (
        "invalid_or_missing_admission_dates",
        "admissions",
        "Missing timestamps or discharge before admission",
        "SELECT count_if((admittime <= dischtime) IS NOT TRUE) AS issues FROM {admissions}",
    ),
    (
        "orphan_admission_subject_id",
        "admissions",
        "Admissions with subject_id not found in patients",
        _orphan_count_sql("admissions", "patients", "subject_id"),
    ),
    (
        "orphan_diagnosis_hadm_id",
        "diagnoses_icd",
        "Diagnosis rows with hadm_id not found in admissions",
        _orphan_count_sql("diagnoses_icd", "admissions", "hadm_id"),
    ),
    (
        "orphan_lab_hadm_id",
        "labevents",
        "Lab rows with non-null hadm_id not found in admissions",
        _orphan_count_sql(
            "labevents", "admissions", "hadm_id", tested="hadm_id IS NOT NULL"
        ),
    ),
    (
        "orphan_icu_hadm_id",
        "icustays",
        "ICU stays with hadm_id not found in admissions",
        _orphan_count_sql("icustays", "admissions", "hadm_id"),
    ),
)

VIEWS = {
    "admission_length_of_stay": f"""
        SELECT subject_id, hadm_id, admittime, dischtime,
               {_LOS_DAYS_SQL}, if({_LOS_SECONDS_SQL} < 0, 1, 0) AS negative_los_flag, {_LONG_LOS_FLAG_SQL}
        FROM {{admissions}}
    """,
    "admission_mortality_flags": f"SELECT subject_id, hadm_id, {_MORTALITY_FLAG_SQL} FROM {{admissions}}",
    "admission_icu_flags": f"""
        SELECT subject_id, hadm_id, icu_flag, icu_stay_count, first_icu_intime, last_icu_outtime, total_icu_los_days
        FROM ({_per_admission_sql(_icu_measures("copies"), "icustays", **_ICU_TIME_AGGREGATES)})
    """,
    "admission_diagnosis_counts": _per_admission_sql(
        _diagnosis_measures("copies"), "diagnoses_icd"
    ),
    "admission_lab_summary": _lab_summary_sql(missing_without_labs=1),
    "admissions_summary": _admissions_summary_sql(missing_without_labs=1),
    "diagnosis_profile": f"""
        SELECT icd_code, icd_version, long_title, events * coalesce(copies, 1) AS diagnosis_rows,
               distinct_admissions, distinct_patients
        FROM ({_totals_with_distinct_counts_sql("diagnoses_icd", "icd_code, icd_version", events="count(*)")})
        LEFT JOIN (SELECT icd_code, icd_version, long_title, count(*) AS copies FROM {{d_icd_diagnoses}} GROUP BY ALL)
        USING (icd_code, icd_version)
    """,
    "lab_item_summary": f"""
        SELECT itemid, label, fluid, category, events * coalesce(copies, 1) AS lab_event_count,
               distinct_admissions, distinct_patients, abnormal * coalesce(copies, 1) AS abnormal_count,
               no_value * coalesce(copies, 1) AS missing_numeric_value_count
        FROM ({_totals_with_distinct_counts_sql("labevents", "itemid", events="count(*)", abnormal=_ABNORMAL_COUNT_SQL, no_value=_MISSING_VALUE_COUNT_SQL)})
        LEFT JOIN (SELECT itemid, label, fluid, category, count(*) AS copies FROM {{d_labitems}} GROUP BY ALL)
        USING (itemid)
    """,
    "data_quality_checks": " UNION ALL ".join(
        f"SELECT '{check}' AS check_name, '{table}' AS table_name, issues AS issue_count, '{details}' AS details "
        f"FROM ({count_sql})"
        for check, table, details, count_sql in VIEW_CHECKS
    ),
}

CORRECTED_VIEWS = VIEWS | {
    "admission_lab_summary": _lab_summary_sql(missing_without_labs=0),
    "admissions_summary": _admissions_summary_sql(missing_without_labs=0),
}
"""Like `VIEWS`, but an admission with no lab results reports zero missing values instead of one."""
