import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import SCHEMA, make_edge_case_rows
from wardlight.llm.bpe import BytePairCodec, load_codec
from wardlight.llm.inputs import read_corpus_table
from wardlight.sources.literals import create_small_dataframe


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def odd_folder(spark, rows, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    create_small_dataframe(spark, rows, SCHEMA).repartition(3).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    create_small_dataframe(spark, [], SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_dataframe(
        spark, [], "vec_id long, embedding array<float>"
    ).write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


@pytest.fixture
def documents(spark, odd_folder) -> DataFrame:
    return read_corpus_table(spark, odd_folder)


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return load_codec()
