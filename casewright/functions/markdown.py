"""Markdown rendering for reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, format_string, lit, nvl, transform

from casewright.functions.common import ColumnOrName

# Templates for document blocks, which are joined with a single newline.
TITLE_TEMPLATE = "# %s\n"
PERIODIC_TITLE_TEMPLATE = "# %s\n**Reporting Period**: %s to %s\n\n---\n"
SECTION_TEMPLATE = "## %s\n%s\n"

# Static (title, body) pairs, which are neither generated nor audited.
FixedSections = Sequence[tuple[str, str]]

# Default closing sections of a periodic report; callers can override them.
CLOSING_SECTIONS: FixedSections = (
    (
        "7. History of Actions",
        "Actions taken for safety reasons are not part of the data behind this report.",
    ),
    (
        "8. Case Index / Listing",
        "The line listing of the cases counted here is issued as a separate table.",
    ),
)


def _render_sections(sections: ColumnOrName) -> Column:
    return transform(
        sections,
        lambda s: format_string(
            SECTION_TEMPLATE, s["section_title"], nvl(s["generated_text"], lit(""))
        ),
    )


def render_plain_document(title: ColumnOrName, sections: ColumnOrName) -> Column:
    """Render a title and ``sections``, an ordered array of structs with ``section_title`` and ``generated_text``."""
    return concat_ws(
        "\n", format_string(TITLE_TEMPLATE, title), _render_sections(sections)
    )


def render_periodic_document(
    title: ColumnOrName,
    start: ColumnOrName,
    end: ColumnOrName,
    sections: ColumnOrName,
    closing_sections: FixedSections = CLOSING_SECTIONS,
) -> Column:
    """Render like ``render_plain_document``, adding the reporting period under the title and the closing sections."""
    header = format_string(PERIODIC_TITLE_TEMPLATE, title, start, end)
    closing_blocks = [
        lit(SECTION_TEMPLATE % (heading, body)) for heading, body in closing_sections
    ]
    return concat_ws("\n", header, _render_sections(sections), *closing_blocks)
