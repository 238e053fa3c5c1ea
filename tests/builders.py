"""Helpers for building small test inputs. All data built with them is synthetic."""

import io
import json
import zipfile
from datetime import date, datetime, timezone
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from casewright import columns

TEXT = pa.string()
LONG = pa.int64()
MOMENT = pa.timestamp("us", "UTC")
SECTION_TYPE = pa.struct(
    {"id": TEXT, "title": TEXT, "evidence_keys": pa.list_(TEXT), "instructions": TEXT}
)
SHEET_COLUMNS = [
    *columns.CORE_COLUMNS,
    "safetyreportversion",
    "receiptdate",
    "transmissiondate",
    "duplicate_of",
]
SHEET_COLUMNS += [columns.AGE_UNIT]
FILE_SCHEMA = {
    "file_id": LONG,
    "product": TEXT,
    "file_name": TEXT,
    "arrived_at": MOMENT,
    "content": pa.binary(),
}
SCHEMAS = {
    "icsr_rows": {"row_seq": LONG, "product": TEXT, "loaded_at": MOMENT}
    | dict.fromkeys(SHEET_COLUMNS, TEXT),
    "workbook_files": FILE_SCHEMA,
    "csv_files": FILE_SCHEMA,
    "report_specs": {
        "report_id": TEXT,
        "title": TEXT,
        "system_prompt": TEXT,
        "sections": pa.list_(SECTION_TYPE),
    },
    "report_requests": {
        "request_id": LONG,
        "product": TEXT,
        "report_id": TEXT,
        "requested_at": MOMENT,
    },
    "reporting_windows": {
        "window_id": LONG,
        "product": TEXT,
        "start_date": pa.date32(),
        "end_date": pa.date32(),
    },
    "draft_sections": {
        "draft_id": LONG,
        "run_id": LONG,
        "section_ord": pa.int32(),
        "generated_at": MOMENT,
        "stored_at": MOMENT,
    }
    | dict.fromkeys(
        [
            "report_id",
            "product",
            "section_id",
            "model_name",
            "evidence_packet",
            "generated_text",
        ],
        TEXT,
    ),
    "retry_calls": {
        "call_id": LONG,
        "draft_id": LONG,
        "called_at": MOMENT,
        "logged_at": MOMENT,
    }
    | {
        "model_name": TEXT,
        "status_code": pa.int32(),
        "reply_text": TEXT,
        "error_message": TEXT,
    },
    "review_decisions": {
        "review_id": LONG,
        "draft_id": LONG,
        "reviewer": TEXT,
        "decided_at": MOMENT,
        "decision": TEXT,
    },
    "reaction_terms": {
        "term_code": LONG,
        "term_name": TEXT,
        "term_kind": TEXT,
        "parent_code": LONG,
    },
}
COLUMN_ALIASES = {
    "id": columns.CASE_ID,
    "age": columns.AGE,
    "unit": columns.AGE_UNIT,
    "sex": columns.SEX,
    "country": columns.COUNTRY,
    "reaction": columns.REACTION,
    "outcome": columns.OUTCOME,
    "text": "generated_text",
    "packet": "evidence_packet",
}
DEFAULTS = {
    "product": "P",
    "run_id": 1,
    "report_id": "PERIODIC",
    "section_ord": 1,
    "section_id": "s",
    "file_name": "f",
}


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build a table from partial rows, filling in required columns. The first column defaults to the row number."""
    schema = pa.schema(SCHEMAS[name])
    defaults = DEFAULTS | {
        field.name: utc_datetime(2024, 6, 1) for field in schema if field.type == MOMENT
    }
    resolved_rows = [
        {COLUMN_ALIASES.get(key, key): value for key, value in row.items()}
        for row in rows
    ]
    assert all(set(row) <= set(schema.names) for row in resolved_rows)
    return pa.Table.from_pylist(
        [
            defaults | {schema.names[0]: i} | row
            for i, row in enumerate(resolved_rows, 1)
        ],
        schema,
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_string_df(spark: SparkSession, **values: list) -> DataFrame:
    """Build a DataFrame of string columns, preserving row order."""
    return spark.createDataFrame(
        pa.table({name: pa.array(column, TEXT) for name, column in values.items()})
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def make_report_spec(report_id: str, *key_lists: list[str]) -> dict:
    """Build a report spec with one section for each list of evidence keys."""
    sections = [
        {
            "id": f"s{position}",
            "title": f"Part {position}",
            "evidence_keys": keys,
            "instructions": f"Write part {position}.",
        }
        for position, keys in enumerate(key_lists, 1)
    ]
    return {
        "report_id": report_id,
        "title": report_id.title(),
        "system_prompt": "Be exact.",
        "sections": sections,
    }


def read_json_lines(folder) -> list[dict]:
    return [
        json.loads(line)
        for path in sorted(folder.glob("*.json"))
        for line in path.read_bytes().splitlines()
    ]


class RawCell(str):
    """Raw XML for the attributes and body of a workbook cell."""


def workbook(rows: list[list], parts: dict[str, str] | None = None) -> bytes:
    """Build an .xlsx file with the rows in its first tab, stored as sheet2.xml. ``parts`` overrides archive entries."""
    shared_strings = []

    def render_cell(value: object) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, date):
            return f's="1"><v>{(value - date(1899, 12, 30)).days}</v>'
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f't="s"><v>{len(shared_strings) - 1}</v>'
        return f"><v>{value}</v>"

    def to_column_letters(index: int) -> str:
        return (to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
            ord("A") + index % 26
        )

    def render_row(row_number: int, row: list) -> str:
        cells = [
            f'<c r="{to_column_letters(i)}{row_number}" {render_cell(value)}</c>'
            for i, value in enumerate(row)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    base_uri = "http://schemas.openxmlformats.org"
    main_xmlns = f'xmlns="{base_uri}/spreadsheetml/2006/main"'
    rels_uri = f"{base_uri}/officeDocument/2006/relationships"

    def render_relationships(*targets: tuple[str, str]) -> str:
        items = [
            f'<Relationship Id="r{i}" Type="{rels_uri}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        ]
        return f'<Relationships xmlns="{base_uri}/package/2006/relationships">{"".join(items)}</Relationships>'

    def render_sheet(sheet_rows: list[list]) -> str:
        body = "".join(
            render_row(row_number, row) for row_number, row in enumerate(sheet_rows, 1)
        )
        return f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>"

    default_parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_uri}"><sheets><sheet r:id="r1"/><sheet r:id="r0"/></sheets>'
        "</workbook>",
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet(
            [["safetyreportid"], ["from the second tab"]]
        ),
        "xl/worksheets/sheet2.xml": render_sheet(rows),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>",
        "xl/styles.xml": f'<styleSheet {main_xmlns}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0&quot; days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in (default_parts | (parts or {})).items():
            archive.writestr(path, xml)
    return buffer.getvalue()
