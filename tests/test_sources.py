"""Test source file readers. The malformed lines and edge-case values are synthetic."""

from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from doorgrid.plans import ingest, registers
from doorgrid.registers import CENSUS_ADDRESS, ESTABLISHMENT, FAMILY, PERSON, SCHOOL
from doorgrid.sources.columns import MissingColumnsError
from doorgrid.sources.schemas import SCHEMAS
from doorgrid.sources.schools import parse_school_lines
from doorgrid.sources.text_files import read_csv, read_numbered_csv, write_csv
from doorgrid.workspace import Workspace
from tests import village
from tests.support import assert_same_rows, make_df


def test_csv_values_round_trip(spark, tmp_path):
    values = [
        "007",
        " a ",
        "\tb",
        'say "hi", ok',
        '"',
        "back\\",
        '\\"',
        "#1",
        "São;x",
        "NULL",
        " ",
    ]
    normalized = {"": None, None: None, "two\r\nlines": "two  lines"}
    df = make_df(
        spark,
        "a string, b string",
        [(value, value) for value in [*values, *normalized]],
    )
    write_csv(df, f"{tmp_path}/rows.csv")
    expected = [(value, value) for value in [*values, *normalized.values()]]
    assert_same_rows(read_csv(spark, f"{tmp_path}/rows.csv", ["b", "a"]), expected)


def test_row_numbers_are_sequential_across_splits_and_files_with_different_headers(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.files.maxPartitionBytes", "500")
    layouts = {
        "part-1.csv": ("\N{ZERO WIDTH NO-BREAK SPACE}id,name", "{},ana"),
        "part-2.csv": ("extra;Name;ID", "x;ana;{}"),
        "part-10.csv": ("id,name", "{},ana"),
    }
    for n, (name, (header, template)) in enumerate(layouts.items()):
        lines = [
            template.format(number) for number in range(300 * n + 1, 300 * n + 301)
        ]
        (tmp_path / name).write_text("\r\n".join([header, *lines]))
    expected = [(number, 900, str(number), "ana") for number in range(1, 901)]
    assert_same_rows(read_numbered_csv(spark, str(tmp_path), ["id", "name"]), expected)


def test_malformed_lines_are_quarantined_without_adding_or_shifting_rows(
    spark, tmp_path, caplog
):
    data_dir = village.write_source_files(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    lines = {
        '1,NO,,,,RUA,"A, ""B""",10': None,
        '2,NO,,,,RUA,"DO': "bad_quoting",
        'NOVO",20': "bad_quoting",
        "3,NO,,,,RUA,A, FUNDOS,30": "field_count",
        "": "field_count",
        '4,NO,,,,RUA,D"AGUA,40': "bad_quoting",
        "5,NO,,,,RUA,C,50": None,
    }
    header = "cpf,uf_dom,codmun_dom,cep,bairro,tipologradouro,logradouro,nrologradouro"
    (tmp_path / "in/person/cpf.csv").write_text("\n".join([header, *lines, ""]))
    with (tmp_path / "in/establishment/estab2019.csv").open("a") as file:
        file.write("cut,short\n")
    malformed_persons = [(line, reason) for line, reason in lines.items() if reason]
    malformed = {
        "person": malformed_persons,
        "establishment": [("cut,short", "field_count")],
    }

    df = ingest.read_person_file(spark, f"{data_dir}/person/cpf.csv")
    expected = [(1, "01", "1", 'A, "B"', "10"), (2, "02", "5", "C", "50")]
    assert_same_rows(
        df.select("row_no", "lote", "cpf", "logradouro", "nrologradouro"), expected
    )

    checked = ingest.checked_csv_lines(spark, data_dir, out_dir)
    valid = checked.filter("status = 'ok'").select("ano", "line_no", "id")
    establishments = [(2008, None, "007"), (2019, None, None)]
    assert_same_rows(valid, [(None, 1, "1"), (None, 7, "5"), *establishments])
    quarantine = Workspace(spark, data_dir, out_dir).versioned("csv_quarantine").read()
    assert_same_rows(
        quarantine.select("raw_line", "reason"), sum(malformed.values(), [])
    )
    assert checked.count() == valid.count() + quarantine.count()

    assert registers.treat_person(spark, data_dir, out_dir).count() == 2
    assert registers.treat_establishment(spark, data_dir, out_dir).count() == 4
    for register, expected_lines in malformed.items():
        stored = spark.read.parquet(f"{out_dir}/{register}/malformed_lines")
        assert_same_rows(stored.select("raw_line", "reason"), expected_lines)
    assert "5 malformed lines" in caplog.text


def test_establishment_files_are_read_with_per_year_format_and_schema(spark, tmp_path):
    expected = []
    for year in ESTABLISHMENT.years:
        row = {
            "cep": "001",
            "endereco": "old",
            "logradouro": "new",
            "bairro": "b",
            "codemun": "",
        }
        is_csv = year == 2008 or year >= 2016
        path = (
            tmp_path / f"establishment/estab{year}{'.csv' if is_csv else '/0.parquet'}"
        )
        village.write_file(
            path, pa.Table.from_pylist([row | {"uf": " 1", "id_estab": "07"}])
        )
        street = "new" if is_csv or year >= 2011 else "old"
        bairro = "b" if year >= 2011 else None
        expected.append(
            ("07", year, " 1", None if is_csv else "", street, bairro, "001")
        )
    assert_same_rows(ingest.read_establishment_files(spark, str(tmp_path)), expected)


def test_reads_latin1_csv(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("município;n\nSão João;1".encode("latin-1"))
    df = read_csv(spark, f"{tmp_path}/a.csv", ["MUNICÍPIO"], "ISO-8859-1")
    assert_same_rows(df, [("São João",)])


def test_missing_column_error_includes_file_and_column_names(spark, tmp_path):
    work = Workspace(spark, village.write_source_files(tmp_path))
    (tmp_path / "establishment/estab2019.csv").write_text(
        "id_estab,uf,codemun,cep,logradouro\n"
    )
    pq.write_table(pa.table({"ano": [2011]}), tmp_path / "families.parquet")
    with pytest.raises(
        MissingColumnsError, match=r"estab2019.csv lacks the columns \['bairro'\]"
    ):
        work.treated(ESTABLISHMENT)
    with pytest.raises(
        MissingColumnsError, match="families.parquet lacks .*co_familiar_fam"
    ):
        work.treated(FAMILY)


@pytest.mark.parametrize(
    "register",
    [FAMILY, ESTABLISHMENT, PERSON, SCHOOL, CENSUS_ADDRESS],
    ids=lambda r: r.name,
)
def test_source_files_and_tables_produce_same_rows(spark, work, tmp_path, register):
    file_workspace = Workspace(spark, village.write_source_files(tmp_path))
    assert_same_rows(file_workspace.treated(register), work.treated(register))


def test_school_lines_are_parsed_with_per_file_headers(spark):
    header = "CO_CEP;NO_BAIRRO;NU_ENDERECO;DS_ENDERECO;CO_MUNICIPIO;CO_UF"
    files = {
        1: [
            f'{header};"CO_ENTIDADE";CO_CEP',
            '1;"";;" a;b ";;;é;2',
            '1;;;a"b;;;;2',
            "1;;;;;;;2;3",
        ],
        2: [header, ";;;;;"],
        3: [f'{header};CO_ENTIDADE;"', ";;;;;;;"],
    }
    lines = [
        (file_id, 2007, n + 1, line.encode("latin-1"))
        for file_id, file_lines in files.items()
        for n, line in enumerate(file_lines)
    ]
    parsed = parse_school_lines(
        make_df(spark, SCHEMAS["school_lines"], [*lines, (4, 2007, 2, b"x")])
    )
    rejected = [(1, "malformed")] * 2 + [
        (file_id, "bad_header") for file_id in (2, 3, 4)
    ]
    expected = [(1, "ok", "é", None, None, " a;b ", None, None, "1")]
    expected += [(*row, *[None] * 7) for row in rejected]
    assert_same_rows(parsed.drop("line_no", "ano", "raw_line"), expected)


def test_invalid_rows_are_quarantined(spark, village_dir, tmp_path):
    for job in (
        ingest.read_school_csv,
        ingest.validate_person_rows,
        ingest.preprocess_facility,
    ):
        job(spark, village_dir, str(tmp_path))
    work = Workspace(spark, village_dir, str(tmp_path))
    lines, sheets, valid, invalid = (
        work.versioned(name).read()
        for name in (
            "school/quarantine",
            "facility/unreadable_sheets",
            "person/clean",
            "person/quarantine",
        )
    )
    assert_same_rows(lines, [(1, 4, 2007, "malformed", b"03;11;cut short")])
    assert_same_rows(
        sheets.drop("missing"), [(2, "incomplete_header", 1), (3, "no_header", 1)]
    )
    assert_same_rows(valid.union(invalid.drop("reasons")), village.TABLES["persons"])
    reasons = "bad_id,unknown_state,unknown_muni,bad_cep,no_street"
    assert_same_rows(invalid.filter("cpf = '3'").select("reasons"), [(reasons,)])


def write_workbook(path: Path) -> None:
    namespace = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    columns = ["UF", "MUNICÍPIO", "LOGRADOURO", "NUMERO", "BAIRRO", "CEP"]
    header = "".join(f'<c t="s"><v>{n}</v></c>' for n in range(len(columns)))
    body = '<c r="C17" t="inlineStr"><is><t>Rua A</t></is></c><c r="D17"><v>12</v></c><c r="E17"/>'
    rows = f'<row r="1"><c t="s"><v>0</v></c></row><row r="16">{header}</row><row>{body}</row>'
    shared_strings = "".join(f"<si><t>{name}</t></si>" for name in columns)
    path.parent.mkdir()
    with ZipFile(path, "w") as workbook:
        workbook.writestr(
            "xl/sharedStrings.xml", f"<sst {namespace}>{shared_strings}</sst>"
        )
        sheet = f"<worksheet {namespace}><sheetData>{rows}</sheetData></worksheet>"
        workbook.writestr("xl/worksheets/sheet1.xml", sheet)


def test_reads_facilities_from_workbook(spark, tmp_path):
    write_workbook(tmp_path / "facility" / "units.xlsx")
    facilities = ingest.preprocess_facility(spark, str(tmp_path))
    assert_same_rows(
        facilities.drop("sheet_id"), [(17, None, None, "Rua A 12", None, None)]
    )


def test_detects_source_changes_between_listings(spark, tmp_path):
    def make_listing_row(path: str, week: int, size: int = 1, hour: int = 0) -> tuple:
        scanned_at = village.moment(168 * week)
        modified_at = village.moment(hour)
        return (f"establishment/estab{path}", scanned_at, size, modified_at)

    files = [
        *(make_listing_row("2002/a/part", week) for week in (1, 2)),
        *(make_listing_row("2003/part", week, size=week) for week in (1, 2)),
        *(make_listing_row("2004/part", week, hour=week) for week in (1, 2)),
        *(make_listing_row(f"2005/part{week}", week) for week in (1, 2)),
        make_listing_row("2006/part", 1),
        make_listing_row("2007/part", 0),
        make_listing_row("2007.bak/part", 2),
        make_listing_row("2008.csv", 2),
    ]
    changes = ingest.changed_sources(spark, village.write(tmp_path, source_files=files))
    statuses = [
        "unchanged",
        "changed",
        "changed",
        "changed",
        "removed",
        "missing",
        "added",
    ]
    early_years = changes.filter("register = 'establishment' and ano <= 2008")
    assert_same_rows(
        early_years.select("ano", "status"), zip(range(2002, 2009), statuses)
    )
