"""Tests for CSV and report file I/O. All file contents are synthetic, and some are deliberately malformed."""

import gzip
import itertools
import logging
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, find_executed_plan_nodes
from tests.ward import (
    EDGE_CASE_TEXTS,
    make_timestamp,
    create_df_from_columns,
    collect_sorted_rows,
)
from wardlink.errors import MissingInputError
from wardlink.sources.csv_files import read_csv, write_csv
from wardlink.sources.delivery import load_ecg_files, load_note_files, read_class_files
from wardlink.sources.report_tree import attach_report_text
from wardlink.sources.schemas import ECG_READINGS


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '﻿study_id,extra,Study Date\n9007199254740993.0,x,2150-01-05\n1.5,,"a,b"\n'
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b"StudyDate,,STUDY_ID,\r\n2150-01-06 07:00:00,,-3,\r\n")
    )
    (tmp_path / "empty.csv").touch()
    (tmp_path / "_SUCCESS").write_text("not,a,table\n")
    df = read_csv(
        spark, str(tmp_path), {"study_id": "bigint", "study_date": "timestamp_ntz"}
    )
    assert collect_sorted_rows(df) == [
        (-3, make_timestamp("01-06 07:00")),
        (9007199254740993, make_timestamp("01-05")),
        (None, None),
    ]


def test_null_tokens_are_opt_in(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code\nNA\n007\n")
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), {"code": "string"})) == [
        ("007",),
        ("NA",),
    ]
    with_tokens_df = read_csv(
        spark, str(tmp_path), {"code": "string"}, null_tokens=["NA"], multiline=False
    )
    assert collect_sorted_rows(with_tokens_df) == [("007",), (None,)]


def test_error_names_missing_file_or_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("study_id\n1\n")
    with pytest.raises(MissingInputError, match=r"a\.csv lacks column\(s\) cart_id"):
        read_csv(spark, str(tmp_path), {"study_id": "bigint", "cart_id": "bigint"})
    with pytest.raises(MissingInputError, match="absent.csv"):
        read_csv(spark, str(tmp_path / "absent.csv"), {"study_id": "bigint"})


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    char_sequences = (
        chars
        for length in range(1, 5)
        for chars in itertools.product('",\\\r\n\t #é\0', repeat=length)
    )
    texts = [*map("".join, char_sequences), *EDGE_CASE_TEXTS, "long " * 50_000]
    df = create_df_from_columns(
        spark,
        first=texts,
        listed=[[text, None, ""] for text in texts],
        last=texts[::-1],
    )
    path = write_csv(df, str(tmp_path), "table")
    assert_same_rows(read_csv(spark, path, dict(df.dtypes)), df)


def test_typed_arrays_round_trip_and_second_write_overwrites(spark, tmp_path):
    times = [
        [make_timestamp("03-08 02:30:00.000001"), None, make_timestamp("01-01")],
        [],
        None,
    ]
    df = create_df_from_columns(
        spark, ids=[[2**63 - 1, -(2**63)], [], [1, 1]], times=times
    )
    write_csv(df.repartition(3), str(tmp_path), "lists")
    path = write_csv(df, str(tmp_path), "lists")
    assert_same_rows(read_csv(spark, path, dict(df.dtypes)), df)


def test_missing_note_file_is_skipped_with_warning(spark, tmp_path, caplog):
    header = "text,note_id,subject_id,hadm_id,note_type,note_seq,charttime,storetime\n"
    (tmp_path / "discharge.csv.gz").write_bytes(
        gzip.compress(f'{header}"a\r\n""b""",n1,1,2.0,DS,1,,soon\n'.encode())
    )
    files = {
        name: str(tmp_path / f"{name}.csv.gz") for name in ("radiology", "discharge")
    }
    with caplog.at_level(logging.WARNING):
        notes_df = load_note_files(spark, files, str(tmp_path))
    assert collect_sorted_rows(notes_df) == [
        ("n1", 1, 2, "discharge", "DS", 1, None, "soon", 'a\r\n"b"')
    ]
    assert "'radiology' is missing" in caplog.text
    assert (tmp_path / "notes.parquet").is_dir()


def test_embedded_newlines_are_preserved_for_lf_and_crlf_files(spark, tmp_path):
    texts = ["a\r\nb", "a\nb", "ends in\r", "\r\n"]
    for name, line_end in (("unix", "\n"), ("windows", "\r\n")):
        lines = ["first,last", *(f'"{text}","{text}"' for text in texts), "plain,plain"]
        (tmp_path / f"{name}.csv").write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    df = read_csv(spark, str(tmp_path), {"first": "string", "last": "string"})
    assert collect_sorted_rows(df) == sorted(
        [(text, text) for text in (*texts, "plain")] * 2, key=repr
    )


def test_class_part_files_are_ordered_by_name_not_size(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text(
        "InternalCode,ICD9_Code,ICD10_Code\nFIRST,410,\n"
    )
    (tmp_path / "part-1.csv").write_text(
        "InternalCode,ICD9_Code,ICD10_Code\nSECOND,410-459,I00-I99\nTHIRD,1,2\n"
    )
    classes_df = read_class_files(spark, {"coarse": str(tmp_path)})
    assert collect_sorted_rows(classes_df, "line_no", "internal_code") == [
        (1, "FIRST"),
        (2, "SECOND"),
        (3, "THIRD"),
    ]


def test_only_malformed_ecg_fields_become_null(spark, tmp_path):
    empty_fields = "," * (len(ECG_READINGS) - 1)
    lines = [
        f"subject_id,study_id,cart_id,ecg_time,{','.join(ECG_READINGS)}",
        f"1,2,x,2150-01-05,{empty_fields}-7.0",
    ]
    (tmp_path / "ecg.csv").write_text("\n".join(lines))
    ecgs_df = load_ecg_files(spark, [str(tmp_path / "ecg.csv")])
    assert collect_sorted_rows(
        ecgs_df, "study_id", "cart_id", "ecg_time", "t_axis"
    ) == [(2, None, None, -7)]


def test_class_priority_follows_line_order(spark, tmp_path):
    (tmp_path / "coarse.csv").write_text(
        "InternalCode,ICD9_Code,ICD10_Code\nZ,410,\nA,,I21\n"
    )
    (tmp_path / "fine.csv").write_text("ICD10_Code,ICD9_Code,InternalCode\nI21,041,M\n")
    classes_df = read_class_files(
        spark, {tier: str(tmp_path / f"{tier}.csv") for tier in ("coarse", "fine")}
    )
    assert collect_sorted_rows(
        classes_df, "line_no", "tier", "internal_code", "icd9_code"
    ) == [
        (1, "coarse", "Z", "410"),
        (2, "coarse", "A", None),
        (3, "fine", "M", "041"),
    ]


def test_report_reads_are_restricted_to_root_directory(spark, tmp_path):
    root = tmp_path / "report tree"
    (root / "files").mkdir(parents=True)
    (tmp_path / "outside.txt").write_text("must not be read")
    (root / "files" / "escape.txt").symlink_to(tmp_path / "outside.txt")
    for name, content in {
        "good": " é\r\nb\rc\n".encode(),
        "empty": b"",
        "latin": b"caf\xe9",
    }.items():
        (root / "files" / f"{name}.txt").write_bytes(content)
    invalid_paths = [
        "files/absent.txt",
        "files",
        "../outside.txt",
        str(tmp_path / "outside.txt"),
        "files/escape.txt",
    ]
    expected = {
        "files/good.txt": ("ok", " é\nb\nc\n"),
        "files/empty.txt": ("empty", None),
        "files/latin.txt": ("bad_encoding", None),
        **dict.fromkeys([None, ""], ("no_path", None)),
        **dict.fromkeys(
            [*invalid_paths, "files//good.txt", "./files/good.txt", "files/good.txt\0"],
            ("missing", None),
        ),
    }
    result_df = attach_report_text(
        create_df_from_columns(spark, report_path=list(expected)), str(root)
    )
    assert {
        path: (status, text) for path, text, status, _ in collect_sorted_rows(result_df)
    } == expected
    assert collect_sorted_rows(result_df.select("read_error").distinct()) == [(None,)]


def test_duplicate_report_paths_are_read_once(spark, tmp_path):
    studies_df = create_df_from_columns(spark, report_path=["a.txt", "b.txt"] * 10)
    result_df = attach_report_text(
        studies_df,
        str(tmp_path),
        connect=lambda: lambda path: uuid.uuid4().hex.encode(),
    )
    assert (
        len(collect_sorted_rows(result_df)) == 20
        and len(set(collect_sorted_rows(result_df))) == 2
    )


def test_transient_storage_errors_are_retried_and_persistent_errors_are_counted(
    spark, tmp_path, caplog
):
    def increment_attempt_count(name: str) -> int:
        with open(tmp_path / name, "a") as counter_file:
            counter_file.write("x")
            return counter_file.tell()

    def connect():
        """Simulate flaky storage: fail each worker's first connection, and the first N reads of a path starting with N."""
        if increment_attempt_count(f"worker-{os.getpid()}") == 1:
            raise OSError("no route")
        return read

    def read(path: str) -> bytes:
        if increment_attempt_count(path) <= int(path[0]):
            raise OSError("slow down")
        if "absent" in path:
            raise FileNotFoundError(path)
        return b"clear"

    studies_df = create_df_from_columns(
        spark, report_path=["0", "1", "2", "9", "9", "9b", "0-absent"]
    )
    with caplog.at_level(logging.WARNING):
        result_df = attach_report_text(
            studies_df, str(tmp_path), retry_waits=[0.01] * 3, connect=connect
        )
    failed_read = (None, "missing", "OSError('slow down')")
    assert {
        path: tuple(outcome) for path, *outcome in collect_sorted_rows(result_df)
    } == {
        **dict.fromkeys("012", ("clear", "ok", None)),
        **{"9": failed_read, "9b": failed_read, "0-absent": (None, "missing", None)},
    }
    assert (
        "2 report file(s)" in caplog.text and "9: OSError('slow down')" in caplog.text
    )
    assert [(tmp_path / name).stat().st_size for name in ("0", "0-absent", "2")] == [
        1,
        1,
        3,
    ]


def test_filesystem_requiring_session_config_is_read_through_spark(
    spark, tmp_path, no_broadcast
):
    (tmp_path / "a folder").mkdir()
    for name in ("named", "unnamed"):
        (tmp_path / "a folder" / f"{name}.txt").write_text(name)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.ward.link./reports", tmp_path.as_uri()
    )
    studies_df = create_df_from_columns(
        spark, report_path=["a folder/named.txt", "absent.txt"]
    )
    result_df = attach_report_text(studies_df, "viewfs://ward/reports")
    assert collect_sorted_rows(result_df, "report_text", "read_status") == [
        ("named", "ok"),
        (None, "missing"),
    ]


@pytest.fixture
def small_splits(spark):
    """Lower the input split size so that a file of a few kilobytes is treated as large."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


NUMBERED_SCHEMA = {"number": "bigint", "text": "string"}


def build_numbered_csv(fields: list[str], line_end: str = "\n") -> bytes:
    return line_end.join(
        ["number,text", *(f"{i}.0,{field}" for i, field in enumerate(fields))]
    ).encode()


def get_task_and_shuffle_stats(table) -> tuple[int, list[str]]:
    """Return the number of non-empty output partitions and the schema of each shuffle in the executed plan."""
    with_partition_id_df = table.select(F.spark_partition_id(), "*")
    partition_ids = {row[0] for row in with_partition_id_df.collect()}
    return len(partition_ids), [
        node.schema().simpleString()
        for node in find_executed_plan_nodes(with_partition_id_df, "Exchange")
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_uncompressed_file_is_parsed_in_parallel(
    spark, tmp_path, small_splits, line_end
):
    fields = [
        '"say ""no"", twice"',
        '5" tall',
        ' "padded" ',
        '""',
        "",
        "back\\slash\\",
        '"\\"',
        "NA",
        "疲れ",
        "#1",
        "\0",
    ]
    (tmp_path / "a list.csv").write_bytes(
        build_numbered_csv(fields * 400, line_end) + line_end.encode() * 2
    )
    df = read_csv(spark, str(tmp_path), NUMBERED_SCHEMA)
    task_count, shuffle_schemas = get_task_and_shuffle_stats(df)
    assert task_count > 10 and not shuffle_schemas and df.count() == 400 * len(fields)
    assert_same_rows(df, read_csv(spark, str(tmp_path), NUMBERED_SCHEMA, in_order=True))


def test_malformed_fields_in_large_files_match_sequential_read(
    spark, tmp_path, small_splits
):
    rng = random.Random(1)
    fields = ['"a\nb"', 'a"b,"c\nd"', '"a\rb"', '"a\n7,b"', "a\n \n", '"never closed']
    fields += [
        "".join(rng.choices('""",,\n\r a\\', k=rng.randint(1, 6))) for _ in range(60)
    ]
    for i, field in enumerate(fields):
        (tmp_path / f"list {i}.csv").write_bytes(
            build_numbered_csv(["x" * 200] * 25 + [field] + ['"y"'] * 500)
        )
    assert_same_rows(
        read_csv(spark, str(tmp_path), NUMBERED_SCHEMA),
        read_csv(spark, str(tmp_path), NUMBERED_SCHEMA, in_order=True),
    )


@pytest.mark.parametrize("name", ["notes.csv", "notes.csv.gz"])
def test_unsplittable_file_is_repartitioned_before_casting(
    spark, tmp_path, small_splits, name
):
    texts = [
        f"{random.Random(seed).randbytes(8).hex()}\r\nsecond line"
        for seed in range(3_000)
    ]
    content = build_numbered_csv([f'"{text}"' for text in texts])
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    (tmp_path / "small.csv").write_bytes(build_numbered_csv(["alone"]))
    df = read_csv(spark, str(tmp_path), NUMBERED_SCHEMA)
    task_count, shuffle_schemas = get_task_and_shuffle_stats(df)
    assert (
        task_count > 10
        and len(shuffle_schemas) == 1
        and "number:string" in shuffle_schemas[0]
    )
    assert collect_sorted_rows(df) == sorted(
        [*enumerate(texts), (0, "alone")], key=repr
    )


def test_export_compression_is_comparable_to_standard_gzip(spark, tmp_path):
    text_expr = "array_join(transform(sequence(1, 50), place -> 'word' || pmod(xxhash64(id, place), 40)), ' ') AS text"
    write_csv(
        spark.range(2_000, numPartitions=1).selectExpr(text_expr),
        str(tmp_path),
        "words",
    )
    (compressed,) = (
        part.read_bytes() for part in (tmp_path / "words.csv.gz").glob("part-*")
    )
    assert len(compressed) < 1.05 * len(
        gzip.compress(gzip.decompress(compressed), compresslevel=6)
    )
