"""Publish the nine analytics views for SQL users."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.joins import union_by_name
from wardlight.plans.views.frames import get_view_dependencies
from wardlight.plans.views.statements import CORRECTED_VIEWS, VIEWS
from wardlight.sources.catalog import Namespaces, attach_tables, create_namespaces

_PUBLISHING = Lock()


def publish_views(
    spark: SparkSession, namespaces: Namespaces = Namespaces(), corrected: bool = False
) -> None:
    """Create or replace the views. They are not materialized, so changes to the base tables are visible immediately."""
    create_namespaces(spark, namespaces.analytics)
    for name, statement in (CORRECTED_VIEWS if corrected else VIEWS).items():
        qualified_sql = statement.format_map(
            {
                source: namespaces.qualify(source)
                for source in get_view_dependencies(name)
            }
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {namespaces.qualify(name)} AS {qualified_sql}"
        )


def describe_views(
    spark: SparkSession, namespaces: Namespaces = Namespaces()
) -> DataFrame:
    """Return each view's row count and column names, as a SQL user sees them."""

    def describe_view(name: str) -> DataFrame:
        view = spark.table(namespaces.qualify(name))
        header = F.lit(",".join(view.columns)).alias("header")
        return view.agg(
            F.lit(name).alias("view_name"), F.count("*").alias("row_count"), header
        )

    return union_by_name(map(describe_view, VIEWS))


def publish_analytics_views(
    spark: SparkSession, data_dir: str, namespaces: Namespaces = Namespaces()
) -> DataFrame:
    """Publish the views over a folder of Parquet tables, by default as `analytics.<view>`, and describe them."""
    with _locked_views(spark, data_dir, namespaces):
        return describe_views(spark, namespaces)


def query_published_view(
    spark: SparkSession,
    data_dir: str,
    view: str = "admissions_summary",
    namespaces: Namespaces = Namespaces(),
) -> DataFrame:
    """Publish the views over a folder of Parquet tables, and read one of them by name."""
    with _locked_views(spark, data_dir, namespaces):
        return spark.table(namespaces.qualify(view))


@contextmanager
def _locked_views(
    spark: SparkSession, data_dir: str, namespaces: Namespaces
) -> Iterator[None]:
    """Publish the views and hold a lock, so no other thread can repoint the catalog names to another folder."""
    base_tables = {
        source for view in VIEWS for source in get_view_dependencies(view)
    } - VIEWS.keys()
    with _PUBLISHING:
        attach_tables(spark, data_dir, namespaces, sorted(base_tables))
        publish_views(spark, namespaces)
        yield
