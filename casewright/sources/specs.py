"""Load report specs from a YAML or JSON file."""

from collections.abc import Mapping

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from casewright.functions.common import typed_literal
from casewright.sources.tables import SCHEMAS


def specs_from_mapping(
    spark: SparkSession, reports: Mapping[str, Mapping]
) -> DataFrame:
    """Build the spec table from a mapping of ``{report_id: {title, system_prompt, sections}}``.

    Each section has the fields ``id``, ``title``, ``evidence_keys`` and ``instructions``.
    """
    specs = [
        {
            "report_id": report_id,
            "title": spec["title"],
            "system_prompt": spec["system_prompt"],
            "sections": [_parse_section(section) for section in spec["sections"] or ()],
        }
        for report_id, spec in reports.items()
    ]
    row_type = StructType.fromDDL(SCHEMAS["report_specs"]).simpleString()
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(specs, f"array<{row_type}>"))
    )


def _parse_section(section: Mapping) -> dict:
    keys = section.get("evidence_keys") or []
    if isinstance(keys, str):
        raise ValueError(
            f"The evidence_keys of section {section['id']!r} must be a list"
        )
    instructions = section.get("instructions") or ""
    return {
        "id": section["id"],
        "title": section["title"],
        "evidence_keys": list(keys),
        "instructions": instructions,
    }


def read_specs(spark: SparkSession, path: str) -> DataFrame:
    """Read the spec table from a config file whose top-level ``reports`` key maps report IDs to specs."""
    text = spark.read.text(path, wholetext=True).first()["value"]
    return specs_from_mapping(spark, yaml.safe_load(text)["reports"])
