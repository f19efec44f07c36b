"""Read an object store as a table of paths and file contents, and parse its CSV objects.

This suits archives of many small files with differing headers: each is parsed using its own header within
the scan, whereas Spark's CSV source would need one scan per header. Use ``landing`` for large deliveries.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import ENTITY_BY_NAME
from tillhouse.functions.sql import any_of, array, case_when, literal, aliased_columns
from tillhouse.operators.columns import with_computed_columns
from tillhouse.sources.files import Location, SharedPath
from tillhouse.sources.tables import create_small_df

RAW_BUCKET = "raw-data"
ARCHIVE_BUCKET = "archive-data"
QUARANTINE_BUCKET = "quarantine-data"
REPORT_BUCKET = "processed-data"
DELIVERY_BUCKETS = (RAW_BUCKET, ARCHIVE_BUCKET)

# MIME types inferred from the file extension.
CONTENT_TYPES = {".csv": "text/csv", ".json": "application/json"}

# Above this size, the reading task only splits an object into records, which are then repartitioned for parsing.
LARGE_OBJECT_BYTES = 4 << 20

IS_CSV = r"object_path RLIKE r'(?i)\.csv\z'"

# Matches the object name of a batch file: <entity>/<entity>_<batch stamp>.csv.
_BATCH_FILE_PATTERN = (
    rf"\A({'|'.join(ENTITY_BY_NAME)})/\1_([0-9]{{8}}_[0-9]{{6}})\.csv\z"
)

# Patterns for a CSV field and a non-empty record. A quote opens a quoted value only at the start of a field.
# Possessive quantifiers keep matching linear and avoid stack overflows.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+[^,]*+"
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'


def scan_objects(
    spark: SparkSession, root: Location, folders: Iterable[str]
) -> DataFrame:
    """Scan the given folders of a store, such as its buckets, into the ``store_objects`` schema.

    Files are opened only by queries that use their content.
    """
    store = SharedPath(spark, root)
    existing_uris = [
        (store / folder).uri for folder in folders if (store / folder).exists()
    ]
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing_uris)
    )
    files = files.unionByName(_find_empty_files(files), allowMissingColumns=True)
    content_type_cases = (
        (f"endswith(lower(path), '{suffix}')", mime_type)
        for suffix, mime_type in CONTENT_TYPES.items()
    )
    return files.select(
        *aliased_columns(
            object_path=f"substr(path, {len(store.qualified()) + 2})",
            last_modified="convert_timezone('UTC', cast(modificationTime AS timestamp_ntz))",
            content_type=case_when(content_type_cases, "application/octet-stream"),
            content="string(content)",
        )
    )


def _find_empty_files(scanned_df: DataFrame) -> DataFrame:
    """Return the zero-byte files that Spark lists but omits from the scan."""
    spark = scanned_df.sparkSession
    # inputFiles() returns percent-encoded URIs, while the scan returns decoded paths without "//" for an empty host.
    listed_paths = (
        unquote(uri).replace(":///", ":/", 1) for uri in scanned_df.inputFiles()
    )
    skipped_df = create_small_df(spark, zip(listed_paths), "path string").join(
        scanned_df.select("path"), "path", "left_anti"
    )
    modification_times = [
        (path, SharedPath(spark, path).size_and_time()[1])
        for (path,) in skipped_df.collect()
    ]
    empty_files_df = create_small_df(
        spark, modification_times, "path string, changed bigint"
    )
    return empty_files_df.select(
        "path",
        *aliased_columns(
            modificationTime="timestamp_millis(changed)", content="binary('')"
        ),
    )


def add_object_metadata(objects_df: DataFrame) -> DataFrame:
    """Add ``bucket``, ``object_name``, ``entity`` and ``batch_stamp``. The last two are null for non-batch files."""
    return objects_df.select(
        "*",
        *aliased_columns(
            bucket="if(contains(object_path, '/'), substring_index(object_path, '/', 1), NULL)",
            object_name="substr(object_path, instr(object_path, '/') + 1)",
            entity=f"nullif(regexp_extract(object_name, {literal(_BATCH_FILE_PATTERN)}, 1), '')",
            batch_stamp=f"nullif(regexp_extract(object_name, {literal(_BATCH_FILE_PATTERN)}, 2), '')",
        ),
    )


def filter_by_folders(objects_df: DataFrame, folders: Iterable[str]) -> DataFrame:
    """Return the objects under the given folders. Prefix predicates let the scan skip all other objects."""
    return objects_df.where(
        any_of(
            f"startswith(object_path, {literal(f'{folder}/')})" for folder in folders
        )
    )


def filter_batch_files(
    objects_df: DataFrame,
    buckets: Iterable[str] = DELIVERY_BUCKETS,
    entities: Iterable[str] = ENTITY_BY_NAME,
) -> DataFrame:
    """Return the batch files for the given buckets and entities."""
    folders = (f"{bucket}/{entity}" for bucket in buckets for entity in entities)
    return add_object_metadata(filter_by_folders(objects_df, folders)).where(
        "entity IS NOT NULL"
    )


def _cells(record: str) -> str:
    """Return SQL that splits a CSV record into fields without unquoting them."""
    quoted_split_sql = (
        f"regexp_extract_all({record} || ',', {literal(f'({_FIELD_PATTERN}),')}, 1)"
    )
    return (
        f"""if(contains({record}, '"'), {quoted_split_sql}, split({record}, ',', -1))"""
    )


def _unquote_sql(cell: str) -> str:
    return f"""if({cell} LIKE '"%"', replace(substr({cell}, 2, length({cell}) - 2), '""', '"'), {cell})"""


def with_header(files: DataFrame) -> DataFrame:
    """Add a ``header`` array with each CSV file's column names, and a ``has_records`` flag."""
    line_exprs = {
        "_first_line": f"regexp_extract(content, {literal(_RECORD_PATTERN)}, 0)",
        "has_records": "content RLIKE "
        + literal(rf"\A(?:\r?\n)*+{_RECORD_PATTERN}(?:\r?\n)++(?!\z)"),
    }
    header_sql = f"transform({_cells('_first_line')}, cell -> {_unquote_sql('cell')})"
    return with_computed_columns(
        with_computed_columns(files, line_exprs), {"header": header_sql}
    ).drop("_first_line")


def parse_csv_records(
    files: DataFrame, columns: Iterable[str], keep: Iterable[str], first_record: int = 1
) -> DataFrame:
    """Parse the output of :func:`with_header` into one row per CSV record.

    The result has the ``keep`` columns, a 1-based ``record_no`` and the requested ``columns`` as strings.
    Columns are matched by exact name, using the last occurrence of a duplicate. A value is null if it is empty,
    its column is missing from the header, or the record has too few fields.
    """
    columns, keep = list(columns), list(keep)
    indexes_sql = array(
        f"int(size(header) - nullif(array_position(reverse(header), {literal(c)}), 0))"
        for c in columns
    )

    def explode_records(size_condition: str) -> DataFrame:
        indexed_df = with_computed_columns(
            files.where(f"octet_length(content) {size_condition}"),
            {"_places": indexes_sql},
        )
        explode_sql = f"posexplode(regexp_extract_all(content, {literal(_RECORD_PATTERN)}, 0)) AS (record_no, _record)"
        return indexed_df.selectExpr(*keep, "_places", explode_sql).where(
            f"record_no >= {first_record}"
        )

    repartitioned_df = explode_records(f"> {LARGE_OBJECT_BYTES}").repartition(
        *keep, "record_no"
    )
    records_df = explode_records(f"<= {LARGE_OBJECT_BYTES}").union(repartitioned_df)
    cells_df = with_computed_columns(
        with_computed_columns(records_df, {"_cells": _cells("_record")}),
        {f"_cell_{i}": f"get(_cells, _places[{i}])" for i in range(len(columns))},
    )
    value_exprs = {
        column: f"""if(_cell_{i} IN ('', '""'), NULL, {_unquote_sql(f"_cell_{i}")})"""
        for i, column in enumerate(columns)
    }
    return with_computed_columns(cells_df, value_exprs).select(
        *keep, *aliased_columns(record_no="bigint(record_no)"), *columns
    )
