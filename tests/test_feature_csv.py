"""Tests for the CSV reader against a character-by-character reference parser. All malformed files are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest

from posewright.functions import csv_text
from posewright.functions.csv_text import MISSING_MARKERS
from posewright.plans.comparison import assign
from posewright.plans.loading import load_feature_files
from posewright.queries import feature_files as queries
from posewright.queries.preparation import FEATURE_VECTORS_SQL
from posewright.skeleton import FEATURES, IDENTITY_COLUMNS
from posewright.sources import csv_pieces, feature_csv
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_tuples

NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")

EXPECTED_STATUSES = {
    None: "not_found",
    "": "empty",
    "\ufeff\r\n\n": "empty",
    "Label,a\n": "no_label",
    " label,a\n1,2,3": "no_label",
    "filename,label\nx,y,z": "no_features",
    "label,a,a\n": "malformed",
    'label,a\nx,"1': "malformed",
    "label,a\nx,1,\n": "malformed",
    "label,a\nx,1.5d": "malformed",
    'label,a\nx,"1,25"': "malformed",
    "label,a\nx,inf": "malformed",
    "label,a\nx, NA": "malformed",
    'label,a\nx,"1\n"': "malformed",
    '\ufeff"label",a': "ok",
    'label,a,b\r\n\r\n5" tall, -.5e+3 ,"N/A"\r\n"two\r\n""lines""",1.\r\nshort': "ok",
}


def split_records(content: str) -> tuple[list[list[str]], bool]:
    """Return the parsed CSV records and whether the text ends inside a quoted field."""
    records, cells, state = [], [""], "start"
    for token in re.findall(r"\r\n|.", content.removeprefix("\ufeff"), re.DOTALL) + [
        None
    ]:
        if state == "quoted" and token is not None:
            state = "closed" if token == '"' else state
            cells[-1] += "" if token == '"' else token
        elif token == '"' and state != "plain":
            cells[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif token == ",":
            cells, state = [*cells, ""], "start"
        elif token in ("\n", "\r\n", None):
            records += [] if cells == [""] and state == "start" else [cells]
            cells = [""]
            state = state if token is None else "start"
        else:
            cells[-1], state = cells[-1] + token, "plain"
    return records, state == "quoted"


def reference_parse(files: dict) -> tuple[list[tuple], list[tuple]]:
    """Return the expected validation report and typed cells for the given files."""
    report, cells = [], []
    for path, content in files.items():
        records, has_unclosed_quote = split_records(content or "")
        header, *body = records or [[]]
        features = [name for name in header if name not in IDENTITY_COLUMNS]
        rows = [
            {
                name: cell
                for name, cell in zip(header, record)
                if cell not in MISSING_MARKERS
            }
            for record in body
        ]
        all_numeric = all(
            NUMBER_PATTERN.fullmatch(row.get(name, "0"))
            for row in rows
            for name in features
        )
        has_extra_fields = any(len(record) > len(header) for record in body)
        failure_conditions = {
            "not_found": content is None,
            "empty": not records,
            "no_label": "label" not in header,
            "no_features": not features,
            "malformed": has_unclosed_quote
            or has_extra_fields
            or len(set(header)) < len(header)
            or not all_numeric,
        }
        status = next(
            (name for name, applies in failure_conditions.items() if applies), "ok"
        )
        report.append(
            (
                path,
                status,
                *((len(rows), len(features)) if status == "ok" else (None, None)),
            )
        )
        for row_number, row in enumerate(rows if status == "ok" else [], 1):
            for feature_index, name in enumerate(features):
                value = float(row[name]) if name in row else None
                cells.append(
                    (
                        path,
                        row_number,
                        feature_index,
                        name,
                        *map(row.get, IDENTITY_COLUMNS),
                        value,
                    )
                )
    return report, cells


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(7)
    strings = ["x", "", "NA", '"a,b"', '"a\nb"', '"\n\n\n"', '"\r\n""\n"']
    strings += ['a"b', '"a"b', '""', " ", "é\\", "a\rb", '"\n,"']
    numbers = ["1", " 2.5 ", "", "nan", '"3e2"', "-.5"] * 12 + ["1x", '"', "1,2,3"]

    def generate_text() -> str:
        lines = [
            ",".join(
                [rng.choice(strings), rng.choice(numbers), rng.choice(strings)][
                    : rng.choice([0, 1, 3, 3, 3])
                ]
            )
            for _ in range(rng.randrange(12))
        ]
        line_ending = rng.choice(["\n", "\r\n"])
        prefix = rng.choice(["", "\ufeff", "\n\n\n"])
        return (
            prefix
            + line_ending.join(["label,a.b,filename", *lines])
            + rng.choice(["", line_ending])
        )

    return [generate_text() for _ in range(count)]


def assert_read_correctly(parsed_df, files: dict) -> None:
    report, cells = reference_parse(files)
    assert_rows(feature_csv.validation_report(parsed_df), report)
    assert_rows(feature_csv.typed_cells(parsed_df), cells, 0)


def parse(spark, files: dict):
    return feature_csv.parse_contents(
        spark.createDataFrame(list(files.items()), "csv_path string, content string")
    )


def test_each_file_gets_first_matching_status(spark):
    report_df = feature_csv.validation_report(
        parse(spark, {repr(content): content for content in EXPECTED_STATUSES})
    )
    assert {row[0]: row[1] for row in collect_sorted_tuples(report_df)} == {
        repr(text): status for text, status in EXPECTED_STATUSES.items()
    }


def test_parse_contents_matches_reference_on_random_files(spark):
    files = {
        str(index): content
        for index, content in enumerate(
            [*EXPECTED_STATUSES, *generate_random_texts(400)]
        )
    }
    assert_read_correctly(parse(spark, files), files)


@pytest.mark.parametrize(
    ("whole_file_bytes", "chunk_lines"), [(1 << 20, 100), (0, 1), (60, 3)]
)
def test_whole_file_and_chunked_reads_match_reference(
    spark, tmp_path, monkeypatch, whole_file_bytes, chunk_lines
):
    monkeypatch.setattr(feature_csv, "WHOLE_FILE_BYTES", whole_file_bytes)
    monkeypatch.setattr(csv_pieces, "CHUNK_LINES", chunk_lines)
    files = {
        f"{tmp_path}/é +%20[{n}].csv": content
        for n, content in enumerate([*EXPECTED_STATUSES, *generate_random_texts(80)])
    }
    for path, content in files.items():
        if content is not None:
            with open(path, "w", encoding="utf-8", newline="") as file:
                file.write(content)
    assert_read_correctly(feature_csv.parse_paths(spark, list(files)), files)


def test_reads_hidden_and_empty_csv_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_pieces, "BLOCK_BYTES", 40)
    names = ["_f.csv", ".g.csv", "plain.csv", "_h.csv", "_i.csv"]
    files = {
        f"{tmp_path}/{name}": content
        for name, content in zip(names, generate_random_texts(5))
    }
    files |= {
        f"{tmp_path}/empty.csv": "",
        f"{tmp_path}/_empty.csv": "",
        f"{tmp_path}/_one.csv": "label,a\nx,1\ny,2",
    }
    for path, content in (
        files | {f"{tmp_path}/_SUCCESS": "", f"{tmp_path}/.note": "no table"}
    ).items():
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(content)
    assert_read_correctly(feature_csv.parse_paths(spark, str(tmp_path)), files)
    assert (
        feature_csv.read_training_data(spark, f"{tmp_path}/_one.csv").sample_count == 2
    )


def test_feature_file_queries_match_reference(spark, data_dir):
    files = dict(
        zip(
            *pq.read_table(f"{data_dir}/feature_csv_files.parquet").to_pydict().values()
        )
    )
    report, cells = reference_parse(files)
    assert_rows(queries.validate_feature_files(spark, data_dir), report)
    assert_rows(queries.read_features_csv(spark, data_dir), cells, 0)
    records = {}
    for path, row_number, _, name, *identity, value in cells:
        records.setdefault((path, row_number, *identity), {})[name] = value
    expected = [
        (*key, [values.get(name) for name in FEATURES])
        for key, values in records.items()
    ]
    assert_rows(queries.load_feature_table(spark, data_dir), expected, 0)


def test_reload_adds_only_repaired_files(spark, tmp_path):
    def load(files):
        loaded_df = load_feature_files(
            parse(spark, files), f"{tmp_path}/table", f"{tmp_path}/refused", ["a", "b"]
        )
        rejected_df = spark.read.csv(f"{tmp_path}/refused", header=True)
        return collect_sorted_tuples(
            loaded_df.drop("filename", "filepath")
        ), collect_sorted_tuples(rejected_df)

    first_row = ("one", 1, "x", 2.0, 1.0)
    assert load({"one": "b,label,c,a\n1,x,9,2", "two": "label,a\ny,3\nz,?"}) == (
        [first_row],
        [("two", "malformed")],
    )
    assert load({"one": "b,label,c,a\n1,x,9,2", "two": "label,a\ny,3"}) == (
        [first_row, ("two", 1, "y", 3.0, None)],
        [],
    )


@pytest.mark.parametrize(
    ("content", "error", "message"),
    [
        (None, FileNotFoundError, "does not exist"),
        ("a,b\n1,2", ValueError, "no 'label'"),
        ("filename,filepath,label\n", ValueError, "no feature"),
        ("label,a\nx,word", ValueError, "no number"),
    ],
)
def test_read_training_data_rejects_invalid_file(
    spark, tmp_path, content, error, message
):
    if content is not None:
        (tmp_path / "features.csv").write_text(content)
    with pytest.raises(error, match=message):
        feature_csv.read_training_data(spark, f"{tmp_path}/features.csv")


def test_rejects_part_files_with_mismatched_feature_columns(spark, tmp_path):
    (tmp_path / "one.csv").write_text("label,a,b\nx,1,2\n")
    (tmp_path / "two.csv").write_text("label,b,a\nx,1,2\n")
    with pytest.raises(ValueError, match="different feature columns"):
        feature_csv.read_training_data(spark, str(tmp_path))


def test_samples_with_duplicate_paths_get_unique_ids(spark, tmp_path):
    (tmp_path / "f.csv").write_text(
        "filepath,label,a`b\np,10,1\np,10,1\nq,2,NA\nr,,3\n"
    )
    data = feature_csv.read_training_data(spark, f"{tmp_path}/f.csv")
    assert (data.features, data.sample_count) == (["a`b"], 4)
    assert [row[1:] for row in collect_sorted_tuples(data.samples)] == [
        (10, [1]),
        (10, [1]),
        (2, [None]),
        (None, [3]),
    ]
    assert data.samples.select("sample_id").distinct().count() == 4


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_csv_round_trip_is_lossless(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    sql = f"SELECT filename, v.* FROM ({FEATURE_VECTORS_SQL}) v JOIN pose_features USING (filepath)"
    assert_matches_sql(queries.write_features_csv(spark, input_dir), sql, input_dir, 0)


def test_cells_parse_to_nearest_double_without_higher_order_functions(spark, capsys):
    rng = random.Random(3)
    cells = [
        f"{rng.uniform(-1, 1) * 10 ** rng.randrange(12):.{rng.randrange(20)}f}"
        for _ in range(3000)
    ]
    cells += [
        "-0",
        "-0.0",
        "+.5",
        "1.",
        " 7 ",
        "1e999",
        "4.9E-324",
        "9007199254740993",
        "0." + "0" * 30 + "1",
    ]
    typed_df = feature_csv.typed_cells(
        parse(spark, {"f": "a,label\n" + "\n".join(cells)})
    )
    typed_df.explain()
    assert "lambda" not in capsys.readouterr().out
    assert [repr(row.value) for row in sorted(typed_df.collect())] == [
        repr(float(cell)) for cell in cells
    ]
    invalid_cells = ".", "-", " ", "1e", "e1", "1e+", "1..2", "1 2", "0x1p3", "٣", "1\0"
    rejected_df = parse(spark, {cell: f"a,label\n{cell}" for cell in invalid_cells})
    assert {row.status for row in rejected_df.collect()} == {"malformed"}


def test_first_record_and_unclosed_quote_check_match_full_parse(spark):
    rng = random.Random(5)
    contents = [
        "".join(rng.choices('""",\n\ra', k=rng.randrange(12))) for _ in range(3000)
    ]
    result_df = spark.createDataFrame(
        [(content,) for content in contents], "content string"
    ).selectExpr(
        f"{csv_text.first_record('content')} <=> get({csv_text.records('content')}, 0)",
        csv_text.has_unclosed_quote("content"),
    )
    assert list(map(tuple, result_df.collect())) == [
        (True, split_records(content)[1]) for content in contents
    ]
