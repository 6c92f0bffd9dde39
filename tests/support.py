"""Helpers for building small test tables and comparing results."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placesieve import schemas

TABLE_SCHEMAS = {
    "posts": schemas.POSTS,
    "payloads": schemas.PAYLOADS,
    "post_lines": schemas.RAW_LINES,
    "payload_lines": schemas.RAW_LINES,
    "post_archives": schemas.ARCHIVES,
    "merged_files": schemas.MERGED_FILES,
    "stage_files": schemas.STAGE_FILES,
}

DAY_1, DAY_2, DAY_3, DAY_4 = (f"en_geo_2020-02-0{day}" for day in (1, 2, 3, 4))


def make_post(
    seq: int,
    batch: str,
    tweet_id: int,
    user_country: str | None = None,
    mentions=("in",),
    **columns,
) -> dict:
    """Build a dump row whose locations contain only country codes, unless overridden by ``columns``."""
    locations = (
        None if mentions is None else [{"country_code": code} for code in mentions]
    )
    row = {
        "seq": seq,
        "file_name": batch,
        "tweet_id": tweet_id,
        "tweet_locations": locations,
    }
    return row | {"user_location": {"country_code": user_country}} | columns


def make_payload(
    batch: str,
    tweet_id: int,
    text: str | None,
    fetched_at=datetime(2020, 2, 5),
    **columns,
) -> dict:
    return {
        "id": tweet_id,
        "file_name": batch,
        "full_text": text,
        "fetched_at": fetched_at,
    } | columns


def make_zip_archive(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def create_arrow_table(schema: StructType, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType, records: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str, **overrides: pa.Table) -> list[tuple]:
    """Run DuckDB SQL against the tables in ``data_dir``, substituting any given in ``overrides``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.register(
                name,
                (
                    overrides[name]
                    if name in overrides
                    else pq.read_table(f"{data_dir}/{name}.parquet")
                ),
            )
        return connection.sql(statement).fetchall()


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, records),
        key=lambda row: repr([v for v in row if not isinstance(v, float)]),
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared approximately."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ), row


def assert_df_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    assert_same_rows(actual_df.collect(), expected)


def get_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Return the mtime of each data file under ``directory``, so tests can check that none was rewritten."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")
    }


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows it read from files, according to Spark's task metrics."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    job_tag = uuid.uuid4().hex
    jvm_context.addJobTag(job_tag)
    try:
        action()
    finally:
        jvm_context.removeJobTag(job_tag)
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in jvm_context.statusTracker().getJobIdsForTag(job_tag)
    ]
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@contextmanager
def sql_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
