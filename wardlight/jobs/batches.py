"""Split historical data into named batches for incremental loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import day_of


def yearly_batches(
    df: DataFrame, time_column: str, id_column: str
) -> dict[str, DataFrame]:
    """Split `df` into one batch per calendar year of `time_column`, with null timestamps under 'undated'.

    Batches are named `<year>/<row count>/<id checksum>`, so a year that has gained rows gets a new name.
    Each is a range filter on `time_column`, so its scan skips the files and row groups of other years.
    """
    timestamp = F.col(time_column)

    def filter_by_year(year: int | None) -> DataFrame:
        if year is None:
            return df.filter(timestamp.isNull())
        start, end = (
            F.expr(f"make_timestamp_ntz({boundary_year}, 1, 1, 0, 0, 0)")
            for boundary_year in (year, year + 1)
        )
        return df.filter((timestamp >= start) & (timestamp < end))

    checksum_expr = F.sum(F.xxhash64(id_column).cast("decimal(28)"))
    yearly_stats = (
        df.groupBy(F.year(day_of(time_column)))
        .agg(F.count("*"), checksum_expr)
        .collect()
    )
    year_by_name = {
        f"{'undated' if year is None else year}/{count}/{checksum}": year
        for year, count, checksum in yearly_stats
    }
    return {name: filter_by_year(year_by_name[name]) for name in sorted(year_by_name)}


def year_of_batch(name: str) -> str:
    return name.partition("/")[0]
