"""Reference implementations of the jobs that process delivered files."""

import csv
import io
import json
import re
import zipfile
import zlib
from collections import Counter
from datetime import date, datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

ID = "safetyreportid"
AGE = "patient_patientonsetage"
SEX = "patient_patientsex"
COUNTRY = "occurcountry"
TERM = "patient_reaction_reactionmeddrapt"
OUTCOME = "patient_reaction_reactionoutcome"
SERIOUSNESS_CRITERIA = (
    "death",
    "lifethreatening",
    "hospitalization",
    "disabling",
    "congenitalanomali",
    "other",
)
SERIOUSNESS_COLUMNS = [f"seriousness{criterion}" for criterion in SERIOUSNESS_CRITERIA]
CORE_COLUMNS = [
    ID,
    "receivedate",
    "serious",
    AGE,
    SEX,
    COUNTRY,
    TERM,
    OUTCOME,
    *SERIOUSNESS_COLUMNS,
]
NULL_VALUE_PATTERN = re.compile(
    r"|#N/A|#N/A N/A|#NA|-?1\.#(IND|QNAN)|-?NaN|-?nan|<NA>|N/A|NA|NULL|None|n/a|null"
)


def _read_workbook_rows(content):
    """Return the first sheet as ``{row number: {column letters: text}}``."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def get_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    rel_id = get_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    (sheet_rel,) = [
        r
        for r in get_elements("_rels/workbook.xml.rels", "Relationship")
        if r.getAttribute("Id") == rel_id
    ]
    shared_strings = (
        get_elements("sharedStrings.xml", "si")
        if "xl/sharedStrings.xml" in archive.namelist()
        else []
    )
    format_ids = [
        style.getAttribute("numFmtId")
        for style in get_elements("styles.xml", "cellXfs")[0].childNodes
    ]
    rows = {}
    for cell in get_elements(sheet_rel.getAttribute("Target"), "c"):
        cell_type = cell.getAttribute("t")
        value = get_text(cell, "v")
        if not cell.childNodes:
            continue
        if cell_type in ("s", "inlineStr", "e"):
            value = get_text(
                shared_strings[int(value)] if cell_type == "s" else cell, "t"
            )
        elif format_ids[int(cell.getAttribute("s") or 0)] in ("14", "164"):
            value = str(date(1899, 12, 30) + timedelta(int(float(value))))
        column, row_number = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        rows.setdefault(int(row_number), {})[column] = value
    return rows


def _read_csv_rows(content):
    records = csv.reader(
        io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
    )
    return {
        row_number: dict(enumerate(record))
        for row_number, record in enumerate(filter(None, records), 1)
    }


def _parse_file(file, file_format):
    """Parse and validate a file, returning ``(status, column names, {row_no: row})``."""
    try:
        raw_rows = (_read_workbook_rows if file_format == "xlsx" else _read_csv_rows)(
            file["content"]
        )
    except (
        zipfile.BadZipFile,
        zlib.error,
        ExpatError,
        KeyError,
        UnicodeDecodeError,
        csv.Error,
    ):
        raw_rows = None
    if raw_rows is None or not file["content"]:
        return "unreadable", None, {}
    header = {
        position: name.strip().lower() for position, name in raw_rows.pop(1, {}).items()
    }
    columns = list(filter(None, header.values()))
    if len(set(columns)) < len(columns) or ID not in columns:
        return (
            "header_clash" if len(set(columns)) < len(columns) else "no_case_id",
            columns,
            {},
        )
    rows = {
        row_number
        - 1: {
            header.get(position): cell
            for position, cell in cells.items()
            if not NULL_VALUE_PATTERN.fullmatch(cell)
        }
        for row_number, cells in raw_rows.items()
        if file_format == "xlsx" or len(cells) <= len(header)
    }
    return "ok", columns, rows


def _day(text):
    for date_format in ("%Y%m%d", "%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
        try:
            parsed = datetime.strptime(text or "", date_format)
        except ValueError:
            continue
        if parsed.strftime(date_format.replace("%Y", f"{parsed.year:04d}")) == text:
            return parsed.date()
    return None


def _get_age_band(text):
    age = (
        float(text)
        if re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text or "", re.A | re.I
        )
        else 0
    )
    return (
        None
        if not 0 < age <= 120
        else "0-17" if age <= 17 else "18-64" if age <= 64 else "65+"
    )


def _column_equals(row, column, value):
    return row.get(column, "").lower() == value


def _count_top_labels(labels, top=None, keep_null=False, always=()):
    counts = dict.fromkeys(always, 0) | Counter(
        label for label in labels if keep_null or label is not None
    )
    ranked = sorted(
        counts, key=lambda label: (-counts[label], label is None, label or "")
    )
    return {"NaN" if label is None else label: counts[label] for label in ranked[:top]}


def _facts(columns, rows, top):
    cases = list({row.get(ID): row for row in reversed(rows)}.values())
    dates = sorted(filter(None, (_day(row.get("receivedate")) for row in rows)))
    start, end = (
        (f"{dates[0]:%B %d, %Y}", f"{dates[-1]:%B %d, %Y}")
        if dates
        else ("Unknown", "Unknown")
    )
    num_serious = sum(_column_equals(case, "serious", "serious") for case in cases)
    age_counts = _count_top_labels(
        [_get_age_band(case.get(AGE)) for case in cases],
        keep_null=True,
        always=("0-17", "18-64", "65+"),
    )
    return {
        "reporting_period": {"start_date": start, "end_date": end},
        "case_volume": {
            "total_cases": len(cases),
            "serious_cases": num_serious,
            "non_serious_cases": len(cases) - num_serious,
        },
        "demographics": {
            "age_groups": age_counts if AGE in columns else {},
            "sex": _count_top_labels(
                [case.get(SEX) for case in cases], keep_null=SEX in columns
            ),
            "top_countries": _count_top_labels(
                [case.get(COUNTRY) for case in cases], 5
            ),
        },
        "top_reactions": _count_top_labels([row.get(TERM) for row in rows], top),
        "top_serious_reactions": _count_top_labels(
            [
                row.get(TERM)
                for row in rows
                if _column_equals(row, "serious", "serious")
            ],
            top,
        ),
        "outcomes": (
            {"outcomes": _count_top_labels([row.get(OUTCOME) for row in rows])}
            if OUTCOME in columns
            else {}
        ),
        "serious_cases_count": num_serious,
        "serious_criteria": {
            name: sum(_column_equals(c, name, "yes") for c in cases)
            for name in SERIOUSNESS_COLUMNS
            if name in columns
        },
    }


def _iter_valid_workbook_facts(read_table, top):
    for file in read_table("workbook_files"):
        status, columns, rows = _parse_file(file, "xlsx")
        if status == "ok":
            yield (file["file_id"], file["product"]), _facts(
                columns, list(rows.values()), top
            )


def _ingest(files, file_format):
    for file in files:
        for row_no, row in _parse_file(file, file_format)[2].items():
            yield file["file_id"], file["product"], row_no, *map(row.get, CORE_COLUMNS)


def workbook_ingest(read_table):
    return _ingest(read_table("workbook_files"), "xlsx")


def csv_ingest(read_table):
    return _ingest(read_table("csv_files"), "csv")


def file_schema_check(read_table):
    for file_format, table_name in (("xlsx", "workbook_files"), ("csv", "csv_files")):
        for file in read_table(table_name):
            status, columns, _ = _parse_file(file, file_format)
            found_and_missing = (
                (None, None)
                if columns is None
                else (
                    ",".join(columns),
                    ",".join(sorted(set(CORE_COLUMNS) - set(columns))),
                )
            )
            yield file_format, file["file_id"], file[
                "product"
            ], status, *found_and_missing


def stream_workbook_intake(read_table):
    for file in read_table("workbook_files"):
        status, _, rows = _parse_file(file, "xlsx")
        yield file["file_id"], file["product"], status, len(rows), len(
            {row.get(ID) for row in rows.values()}
        )


def workbook_quick_analysis(read_table):
    for key, facts in _iter_valid_workbook_facts(read_table, top=3):
        reaction_counts = [facts["top_reactions"], facts["top_serious_reactions"]]
        formatted = [
            "; ".join(f"{term}={n}" for term, n in counts.items())
            for counts in reaction_counts
        ]
        yield *key, *facts["reporting_period"].values(), *facts[
            "case_volume"
        ].values(), *formatted


def workbook_periodic_report(read_table):
    """Yield the expected rows, omitting the generated text column."""
    sections = [
        section
        for spec in read_table("report_specs")
        if spec["report_id"] == "PERIODIC"
        for section in spec["sections"]
    ]
    for key, facts in _iter_valid_workbook_facts(read_table, top=5):
        for section_ord, section in enumerate(sections, 1):
            packet = {name: facts[name] for name in section["evidence_keys"]}
            yield *key, section_ord, section["id"], json.dumps(
                packet, separators=(",", ":"), ensure_ascii=False
            ), True


def delivery_case_merge(read_table):
    def get_version(row):
        receipt_date = _day(row.get("receiptdate"))
        return receipt_date.toordinal() if receipt_date else 0

    existing = sorted(
        read_table("icsr_rows"), key=lambda row: (get_version(row), row["row_seq"])
    )
    merged = {(row["product"], row[ID]): ("untouched", row, None) for row in existing}
    incoming = [
        (get_version(row), file["file_id"], row_no, file["product"], row)
        for file in read_table("csv_files")
        for row_no, row in _parse_file(file, "csv")[2].items()
        if ID in row
    ]
    latest_incoming = {
        (product, row[ID]): (row, file_id)
        for _, file_id, _, product, row in sorted(incoming)
    }
    for key, (row, file_id) in latest_incoming.items():
        if key in merged and get_version(row) < get_version(merged[key][1]):
            merged[key] = ("stale", merged[key][1], None)
        else:
            merged[key] = ("updated" if key in merged else "inserted", row, file_id)
    for key, (action, row, file_id) in merged.items():
        yield *key, action, _day(row.get("receiptdate")), row.get("serious"), row.get(
            TERM
        ), file_id


def split_reaction_cells(read_table):
    sorted_terms = sorted(
        read_table("reaction_terms"), key=lambda term: -term["term_code"]
    )
    term_lookup = {
        term["term_name"].strip(" ").lower(): (term["term_code"], term["term_name"])
        for term in sorted_terms
        if term["term_kind"] in ("preferred", "synonym")
    }
    for row in read_table("icsr_rows"):
        tokens, items = (row[TERM] or "").split(","), []
        while tokens:
            prefixes = {
                length: ",".join(tokens[:length]).strip(" ")
                for length in range(1, len(tokens) + 1)
            }
            length = max(
                (
                    n
                    for n, prefix in prefixes.items()
                    if prefixes[1] and prefix.lower() in term_lookup
                ),
                default=1,
            )
            items += [prefixes[length]] if prefixes[1] else []
            tokens = tokens[length:]
        for position, item in enumerate(items, 1):
            yield row["row_seq"], row["product"], position, item, *term_lookup.get(
                item.lower(), (None, None)
            )
